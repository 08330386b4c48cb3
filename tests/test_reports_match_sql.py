"""Reports agree with plain SQL over the same tables, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from eventflat.plans import flat_reports, queue_reports, raw_reports, shopper_reports
from eventflat.plans.reference_sql import ORACLE_SQL

from .compare import assert_same, duck
from .conftest import data_dir

REPORTS = {
    **{name: getattr(queue_reports, name) for name in [
        "stamp_received_at", "redelivery_summary", "delivery_latency_by_day", "top_message_groups",
        "exact_duplicate_deliveries", "new_message_ids", "count_new_message_ids", "new_messages_per_day",
        "stale_copies_ignored", "conflicting_versions", "read_message_batches",
    ]},
    **{name: getattr(raw_reports, name) for name in [
        "project_event", "explode_items", "surrogate_key", "duplicate_item_ids", "items_per_message",
        "explode_params", "param_key_inventory",
    ]},
    **{name: getattr(flat_reports, name) for name in [
        "count_by_event_name", "top_event_names", "count_by_platform", "flat_rows_per_user",
        "purchase_revenue_by_category",
    ]},
    **{name: getattr(shopper_reports, name) for name in [
        "purchase_funnel", "user_sessions", "items_bought_together", "revenue_by_item_list",
    ]},
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, scale, name):
    tables_dir = os.path.join(data_dir(), scale)
    cols, rows = duck(tables_dir, ORACLE_SQL[name])
    assert_same(REPORTS[name](spark, tables_dir), cols, rows)

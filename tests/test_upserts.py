"""Latest-wins upserts: brute-force check, idempotence, streaming and restart."""

from __future__ import annotations

import datetime as dt
import os
from eventflat.sources.tables import SnapshotTable


def _instant(text):
    return dt.datetime.fromisoformat(text)


def _aware(ts):
    # Collected timestamps are naive local times; the test process runs in UTC.
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def _iso(ts):
    return _aware(ts).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def _raw_map(df):
    return {r["message_id"]: (r["received_at"], r["body"], r["corrupt_body"]) for r in df.collect()}


def _delivery(message_id, minute, name):
    """A made-up delivery."""
    at = dt.datetime(2026, 3, 2, 8, minute, tzinfo=dt.timezone.utc)
    return message_id, at, f'{{"event_name": "{name}", "items": []}}'


def _exchanges(df):
    """(reads buckets, shuffles) of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Bucketed: true" in plan, plan.count("Exchange hashpartitioning")


def test_snapshots_can_be_registered_again_and_old_ones_go(spark, work_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "`the id` string, `x.y` int")
    table = SnapshotTable(spark, f"{work_dir}/t", key="the id", buckets=3, keep=2)
    for _ in range(4):
        table.write(rows)
    assert table.complete_versions() == [3, 4]
    spark.sql(f"DROP TABLE {table._catalog_name(4)}")
    again = SnapshotTable(spark, f"{work_dir}/t", key="the id")
    assert sorted(map(tuple, again.read().collect())) == [("a", 1), ("b", 2)] and again.buckets() == 3

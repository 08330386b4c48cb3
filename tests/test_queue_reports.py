"""Reports over queued deliveries, on made-up bodies with awkward values."""

from __future__ import annotations

import datetime as dt
import hashlib

from eventflat.plans import queue_reports
from eventflat.sources.tables import SnapshotTable

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def queue(spark, path, rows):
    """Store (message_id, minutes until receipt, body) as queued deliveries, all sent at one time."""
    sent = [(m, T0 + dt.timedelta(minutes=after), body, T0, 1, "g") for m, after, body in rows]
    schema = "message_id string, received_at timestamp, body string, sent_at timestamp, receive_count int, group_id string"
    spark.createDataFrame(sent, schema).write.parquet(f"{path}/queue_messages.parquet")


def test_numbers_in_text_fields_keep_their_digits(spark, work_dir):
    want = {
        '{"user_id": 1.50, "event_name": "a 2.50 b", "platform": -0}': (None, "1.50", "a 2.50 b", "-0", None),
        '{"user_id": 12345678.5, "items": [{"price": 1.0}, null], "platform": 7}': (None, "12345678.5", None, "7", 2),
        '{"user_id":1E+2,"event_timestamp":1.5,"platform":"\\"3.10","items":[1.5]}': (None, "1E+2", None, '"3.10', None),
        '{"event_timestamp": 15, "user_id": "0.10"} 2.50 "': (15, "0.10", None, None, None),
        "[1.50": (None, None, None, None, None),
        '{"user_id": "' + "x\\n" * 50_000 + '", "platform": 2.0}': (None, "x\n" * 50_000, None, "2.0", None),
    }
    queue(spark, work_dir, [(str(i), i, body) for i, body in enumerate([*want, *want])])
    got = {
        r["body_sha256"]: (r["event_timestamp"], r["user_id"], r["event_name"], r["platform"], r["item_count"])
        for r in queue_reports.json_scan_declared_schema(spark, work_dir).collect()
    }
    assert got == {hashlib.sha256(body.encode()).hexdigest(): fields for body, fields in want.items()}


def test_delays_count_for_the_latest_platform(spark, work_dir):
    web, app = '{"platform": "web"}', '{"platform": "app"}'
    queue(spark, work_dir, [("a", 1, web), ("a", 3, app), ("b", 2, web), ("c", 4, web), ("c", 5, "{"), ("a", 2, web)])
    got = {r["platform"]: (r["deliveries"], r["p50"]) for r in queue_reports.approx_latency_quantiles(spark, work_dir).collect()}
    assert got == {"app": (3, 120.0), "web": (1, 120.0), None: (2, 240.0)}


def test_late_events_once_each(spark, work_dir):
    sent = int(T0.timestamp() * 1e6)
    late, fresh = (f'{{"event_timestamp": {sent - hours * 3_600_000_000}}}' for hours in (30, 24))
    queue(spark, work_dir, [("a", 1, late), ("a", 1, late), ("a", 2, late), ("b", 1, fresh), ("c", 1, "{}")])
    got = queue_reports.late_events(spark, work_dir).collect()
    assert sorted((r["message_id"], r["lag_hours"]) for r in got) == [("a", 30.0), ("a", 30.0)]


def test_quarantine_lies_beside_the_raw_table(spark, work_dir):
    # The corrupt version is superseded, so only the quarantine still shows it.
    queue(spark, f"{work_dir}/in", [("a", 1, '{"items": ['), ("a", 2, "{}"), ("b", 1, "{}")])
    rows = queue_reports.quarantine_corrupt_bodies(spark, f"{work_dir}/in", f"{work_dir}/out").collect()
    assert [(r["message_id"], r["reason"]) for r in rows] == [("a", "not_json")]
    raw = SnapshotTable(spark, f"{work_dir}/out/raw", key="message_id").read()
    assert {(r["message_id"], r["corrupt_body"]) for r in raw.collect()} == {("a", None), ("b", None)}

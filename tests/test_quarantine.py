"""Quarantine reasons for corrupt deliveries, on made-up broken bodies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflat.plans import queue_reports

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_reasons(spark, work_dir):
    # Made-up deliveries with deliberately broken bodies.
    bodies = {
        "truncated": '{"event_name": "x", "items": [',
        "single_quotes": "{'event_name': 'x'}",
        "array": "[1, 2]",
        "number": "  42 trailing",
        "object_then_text": '{"event_name": "x"} junk',
        "bad_items": '{"event_name": "x", "items": "oops"}',
        "object_items_text": '{"event_name": "x", "items": "{item_id=A1}"}',
        "null_items_text": '{"event_name": "x", "items": "(not set)"}',
        "good": '{"event_name": "x", "items": "[{item_id=A1}]"}',
    }
    rows = [(mid, T0, body, T0, 1, "g") for mid, body in bodies.items()]
    rows.append(("truncated", T0, bodies["truncated"], T0, 1, "g"))  # an exact repeat
    schema = "message_id string, received_at timestamp, body string, sent_at timestamp, receive_count int, group_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{work_dir}/tables/queue_messages.parquet")
    out = queue_reports.quarantine_corrupt_bodies(spark, f"{work_dir}/tables", work_dir=f"{work_dir}/raw")
    got = {r["message_id"]: r["reason"] for r in out.collect()}
    assert got == {
        "truncated": "not_json",
        "single_quotes": "not_json",
        "array": "not_object",
        "number": "not_object",
        "bad_items": "items_invalid",
        "object_items_text": "items_invalid",
    }
    kept = {r["message_id"]: r["body"] for r in out.select("message_id", "body").collect()}
    assert kept["number"] == bodies["number"]
    assert out.filter(F.col("message_id") == "truncated").count() == 1

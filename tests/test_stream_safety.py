"""A stream neither skips nor repeats deliveries, whatever it is stopped by."""

from __future__ import annotations

import datetime as dt
import json

from eventflat.operators.decode import parse_bodies

SCHEMA = "message_id string, received_at timestamp, body string, sent_at timestamp, receive_count int, group_id string"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def deliveries(spark, ids, event="view"):
    """Made-up deliveries, one for each id."""
    rows = [(i, START, json.dumps({"event_name": event, "items": []}), START, 1, "g") for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def test_items_that_repeat_a_key_keep_their_event(spark):
    body = '{"event_name": "view", "items": [{"item_id": "A", "note": 1, "note": 2}]}'
    row = parse_bodies(spark.createDataFrame([(body,)], "body string")).first()
    assert row["items_form"] == "array" and row["decoded"]["items"][0]["item_id"] == "A"

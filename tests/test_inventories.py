"""Undeclared fields, and distinct counts over ranges of days, against plain Python on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import json

from eventflat.plans.day_ranges import add_daily_summaries, distinct_in_ranges
from eventflat.plans.undeclared_fields import count_undeclared

START = dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc)


def test_undeclared_fields(spark):
    bodies = [
        {"event_name": "view", "Event_Name": 1, "items": [{"item_id": "a", "colour": "red"}, {"colour": None}, 5]},
        {"user_id": {"a": 1}, "meta": {"tags": [1, [True]], "x.y": {}}, "items": {"colour": 1}},
        {"items": "[{item_id=a, colour=red, size=2}, {colour=blue}]"},
        {"items": [{"item_params": [{"key": "k", "value": {"string_value": "s", "extra": 1.5}, "note": "n"}]}]},
    ]
    texts = [json.dumps(b) for b in bodies] + ['{"meta": 1, "meta": "last"} and more', "[1]", '{"cut": ', None, ""]
    rows = [(t, START + dt.timedelta(hours=i)) for i, t in enumerate(texts)] + [(texts[0], START)]
    found = {tuple(r) for r in count_undeclared(spark.createDataFrame(rows, "body string, received_at timestamp").repartition(3)).collect()}
    one, two = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert found == {
        ("Event_Name", "number", 2, 2, one),
        ("items[].colour", "string", 4, 3, one),
        ("items[].colour", "null", 2, 2, one),
        ("items[].size", "number", 1, 1, two),
        ("items[].item_params[].note", "string", 1, 1, two),
        ("items[].item_params[].value.extra", "number", 1, 1, two),
        ("meta", "object", 1, 1, two), ("meta", "string", 1, 1, two),
        ("meta.tags", "list", 1, 1, two), ("meta.tags[]", "number", 1, 1, two), ("meta.tags[]", "list", 1, 1, two),
        ("meta.tags[][]", "boolean", 1, 1, two), ("meta.x.y", "object", 1, 1, two),
    }


def test_distinct_counts_of_all_ranges(spark, work_dir):
    rows = [(f"m{i % 3000}", f"u{i % 700}" if i % 9 else "anonymous", START + dt.timedelta(hours=i // 100)) for i in range(9000)]
    rows += [("solo", "anonymous", START - dt.timedelta(days=3))]
    table = spark.createDataFrame(rows, "message_id string, group_id string, received_at timestamp")
    # Added in two parts, which share a day.
    late = START + dt.timedelta(hours=30)
    add_daily_summaries(table.where(table.received_at < late), work_dir)
    add_daily_summaries(table.where(table.received_at >= late), work_dir)
    found = {(r["first_day"], r["last_day"]): tuple(r)[2:] for r in distinct_in_ranges(spark.read.parquet(work_dir)).collect()}
    days = sorted({r[2].date() for r in rows})
    assert found.keys() == {(a, b) for a in days for b in days if a <= b}
    for (first, last), (messages, users, deliveries) in found.items():
        inside = [r for r in rows if first <= r[2].date() <= last]
        assert deliveries == len(inside)
        for estimate, exact in ((messages, {r[0] for r in inside}), (users, {r[1] for r in inside} - {"anonymous"})):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)

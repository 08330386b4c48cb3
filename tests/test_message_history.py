"""Versions in force and revenue as known, against a plain walk through made-up deliveries."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eventflat.model import RAW_SCHEMA
from eventflat.plans.message_history import revenue_as_known, times_in_force

T0 = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)


def body(rng):
    """A made-up event: its name, day and revenues, or None for a text that is no event."""
    if rng.random() < 0.1:
        return None
    day = rng.choice([None, 0, 1])
    return rng.choice(["purchase", "purchase", "refund"]), day, [rng.choice([None, 1.5, 2.0]) for _ in range(rng.randrange(3))]


def as_json(event):
    if event is None:
        return "{"
    name, day, revenues = event
    at = None if day is None else int((T0 + dt.timedelta(days=day)).timestamp() * 1e6)
    return json.dumps({"event_name": name, "event_timestamp": at, "items": [{"item_revenue_in_usd": r} for r in revenues]})


def test_revenue_as_known(spark, work_dir):
    rng = random.Random(3)
    queue = [(f"m{min(rng.randrange(12), 6)}", T0 + dt.timedelta(hours=5 * rng.randrange(20)), body(rng)) for _ in range(80)]
    stored = [(f"m{i}", T0 + dt.timedelta(hours=5 * i), ("purchase", 0, [100.0])) for i in range(9)]
    schema = "message_id string, received_at timestamp, body string"
    spark.createDataFrame([(m, at, as_json(e)) for m, at, e in queue], schema).write.parquet(f"{work_dir}/in/queue_messages.parquet")
    raw = spark.createDataFrame([(m, at.isoformat(), as_json(e)) for m, at, e in stored], "message_id string, received_at string, body string")
    raw = raw.withColumn("body", F.from_json("body", RAW_SCHEMA["body"].dataType))
    raw.write.parquet(f"{work_dir}/in/raw_snapshot.parquet")

    versions = {(m, at): (e, "") for m, at, e in stored}
    for m, at, e in queue:
        if as_json(e) > versions.get((m, at), (None, ""))[1]:
            versions[m, at] = e, as_json(e)
    want = {}
    for known_day in {at.date() for _, at in versions}:
        in_force = {}
        for (m, at), (e, _) in sorted(versions.items()):
            if at.date() <= known_day:
                in_force[m] = e
        for e in in_force.values():
            if e and e[0] == "purchase":
                day = None if e[1] is None else (T0 + dt.timedelta(days=e[1])).date()
                count, revenues = want.get((day, known_day), (0, []))
                want[day, known_day] = count + 1, revenues + [r for r in e[2] if r is not None]
    rows = revenue_as_known(spark, f"{work_dir}/in", f"{work_dir}/out").collect()
    assert len(rows) == len(want)
    got = {(r["event_day"], r["known_day"]): (r["purchases"], r["revenue_usd"]) for r in rows}
    assert got == {k: (n, pytest.approx(sum(rs)) if rs else None) for k, (n, rs) in want.items()}

    history = spark.read.parquet(f"{work_dir}/out/message_versions").select("message_id", "valid_from", "valid_to").collect()
    times = sorted(versions)
    following = {a: b[1] if a[0] == b[0] else None for a, b in zip(times, [*times[1:], ("", None)])}
    found = {(r[0], r[1].astimezone(dt.timezone.utc)): r[2] and r[2].astimezone(dt.timezone.utc) for r in history}
    assert found == following and len(history) == len(following)


def test_often_delivered_message_spreads_over_blocks(spark):
    rows = [("hot", i * 7_000_000) for i in range(500)] + [("once", 5)]
    receipts = spark.createDataFrame(rows, "message_id string, at long").select("message_id", F.timestamp_micros("at").alias("valid_from"))
    found = times_in_force(receipts).select("message_id", F.unix_micros("valid_from"), F.unix_micros("valid_to")).collect()
    want = {("hot", i * 7_000_000, (i + 1) * 7_000_000 if i < 499 else None) for i in range(500)} | {("once", 5, None)}
    assert set(map(tuple, found)) == want and len(found) == 501

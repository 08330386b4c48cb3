"""Changes between versions of a message against a plain comparison, for any order of arrival."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from eventflat.model import EVENT_FIELDS, ITEM_FIELDS
from eventflat.sources.landing import delivery_stream
from eventflat.streaming import redeliveries
from eventflat.streaming.redeliveries import follow_changes, read_changes

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def made_up_body(rng):
    """A made-up event whose items may share or lack an id, or a text that is no event."""
    if rng.random() < 0.15:
        return rng.choice(['{"items": [', "[1]", "null"])
    items = [
        {
            "item_id": rng.choice(["A", "B", None]),
            "quantity": rng.choice([1, 2, None]),
            "coupon": rng.choice(["x", None]),
            "item_params": [{"key": rng.choice("kl"), "value": {"int_value": rng.choice([1, 2, None])}} for _ in range(rng.randrange(3))],
        }
        for _ in range(rng.randrange(4))
    ]
    return json.dumps({"event_name": rng.choice(["view", "purchase"]), "event_timestamp": rng.choice([5, None]), "items": items})


def plain_values(message_id, body):
    try:
        event = json.loads(body)
    except ValueError:
        return {}
    if not isinstance(event, dict):
        return {}
    found = {("event", None, f): event.get(f) for f in EVENT_FIELDS}
    owners = set()
    for item in event["items"]:
        owner = hashlib.sha256(f"{message_id}::{item['item_id'] or '__no_item__'}".encode()).hexdigest()
        if owner not in owners:
            found |= {("item", owner, f): item.get(f) for f in ITEM_FIELDS}
        owners.add(owner)
        for p in item["item_params"]:
            name = ("param", owner, p["key"])
            if found.get(name) is None:
                found[name] = p["value"]["int_value"]
    return {name: str(v) for name, v in found.items() if v is not None}


def plain_changes(deliveries):
    versions = {}
    for message_id, at, body in deliveries:
        mine = versions.setdefault(message_id, {})
        mine[at] = max(body, mine.get(at, ""))
    rows = set()
    for message_id, mine in versions.items():
        times = sorted(mine)
        for before, at in zip(times, times[1:]):
            old, new = plain_values(message_id, mine[before]), plain_values(message_id, mine[at])
            rows |= {(message_id, at, *n, old.get(n), new.get(n)) for n in old.keys() | new.keys() if old.get(n) != new.get(n)}
    return rows


def test_changes_do_not_depend_on_arrival_or_restarts(spark, work_dir):
    rng = random.Random(5)
    deliveries = [(f"m{rng.randrange(8)}", T0 + dt.timedelta(minutes=rng.randrange(9)), made_up_body(rng)) for _ in range(60)]
    deliveries += deliveries[:5]
    want = plain_changes(deliveries)
    schema = "message_id string, received_at timestamp, body string"
    for parts in (1, 3):
        rng.shuffle(deliveries)
        root = f"{work_dir}/{parts}"
        # Every part is a run of its own from the same checkpoint; the last one finds nothing new.
        for part in [*range(parts), None]:
            if part is not None:
                spark.createDataFrame(deliveries[part::parts], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
            follow_changes(delivery_stream(spark, f"{root}/in"), f"{root}/changes", f"{root}/checkpoint")
        rows = [(r[0], r[1].astimezone(dt.timezone.utc), *r[2:]) for r in read_changes(spark, f"{root}/changes").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_stop_between_versions_and_changes_loses_nothing(spark, work_dir, monkeypatch):
    """Made-up events; the second run stops once its versions are stored, and the third takes its batch up again."""
    bodies = [json.dumps({"event_name": name, "items": []}) for name in ("view", "purchase", "refund")]
    deliveries = [(key, T0 + dt.timedelta(minutes=i), body) for key in ("m", None) for i, body in enumerate(bodies)]

    def follow():
        follow_changes(delivery_stream(spark, f"{work_dir}/in"), f"{work_dir}/changes", f"{work_dir}/checkpoint")

    def stop(pairs):
        raise InterruptedError("stopped")

    for part in (deliveries[::2], deliveries[1::2]):
        spark.createDataFrame(part, "message_id string, received_at timestamp, body string").write.mode("append").parquet(f"{work_dir}/in")
        if part[0] != deliveries[0]:
            with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
                patched.setattr(redeliveries, "compare_versions", stop)
                follow()
        follow()
    rows = [(r[0], r[1].astimezone(dt.timezone.utc), *r[2:]) for r in read_changes(spark, f"{work_dir}/changes").collect()]
    assert len(rows) == 4 and set(rows) == plain_changes(deliveries)

"""The full refresh acknowledges its input last, and polls land in the order of their arrival."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from eventflat.operators.flatten import flatten_items
from eventflat.sources.landing import polls_in_order

from .conftest import tables


def test_polls_hold_every_delivery_in_arrival_order(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=i % 97)) for i in range(400)] + [(400, None)]
    polls = [
        [tuple(r) for r in p.collect()]
        for p in polls_in_order(spark.createDataFrame(rows, "message_id int, received_at timestamp"), 4)
    ]
    assert len(polls) == 4 and sorted(i for p in polls for i, _ in p) == list(range(401))
    times = [[t for _, t in p if t] for p in polls]
    assert all(max(a) < min(b) for a, b in zip(times, times[1:]))
    assert (400, None) in polls[-1]


def test_message_with_many_items_and_parameters(spark):
    items = [
        {"item_id": f"i{n % 500}", "item_params": [{"key": f"k{j}", "value": {"string_value": f"{n}-{j}"}} for j in range(10)]}
        for n in range(1000)
    ]
    schema = spark.read.parquet(f"{tables('sf0.001')}/raw_snapshot.parquet").schema
    raw = spark.read.schema(schema).json(
        spark.sparkContext.parallelize([json.dumps({"message_id": "m", "body": {"event_name": "view", "items": items}})])
    )
    got = {r["item_id"]: (r["k0"], r["k9"]) for r in flatten_items(raw).collect()}
    assert got == {f"i{n}": (f"{n}-0", f"{n}-9") for n in range(500)}

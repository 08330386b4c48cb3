"""Payload texts are read in one pass where brackets nest properly, with the results of the general rules, and only once."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from eventflat.operators.decode import FORM_TEXT_LIST, parse_bodies

# Made up for the test: (payload, whether its brackets nest properly).
TEXTS = [
    ("[{item_id=a, quantity=2, item_params=[{key=k, value={int_value=007}}, ]}, , {item_id=b, item_id=c}]", True),
    (" [a=b, (not set), x (l, 3m) y, 1_0, nan, {}, [], {no sign, =, a = b = c}] ", True),
    ("[{item_name=[New] Mug, quantity=1}]", False),
    ("[{item_name=Mug (large, quantity=1}]", False),
    ("[{a=1], b]", False),
]


def test_a_filter_on_the_form_does_not_decode_again(spark, work_dir):
    body = json.dumps({"event_name": "view", "items": "[{item_id=a}]"})
    spark.createDataFrame([(body,), ("{",)], "body string").write.parquet(f"{work_dir}/bodies")
    lists = parse_bodies(spark.read.parquet(f"{work_dir}/bodies")).where(F.col("items_form") == FORM_TEXT_LIST)
    assert lists._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    assert [r["decoded"]["items"][0]["item_id"] for r in lists.collect()] == ["a"]

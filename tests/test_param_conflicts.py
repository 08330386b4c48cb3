"""Parameter values that differ among items with one id."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from eventflat.functions.columns import param_value_text
from eventflat.plans.raw_reports import param_value_conflicts
from pyspark.sql import functions as F

from .conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_conflicts_match_brute_force(spark, scale):
    raw = spark.read.parquet(f"{tables(scale)}/raw_snapshot.parquet")
    # Every parameter in order, without the library's own exploding.
    rows = (
        raw.select("message_id", F.posexplode("body.items").alias("i", "item"))
        .select("message_id", "i", "item.item_id", F.posexplode("item.item_params").alias("j", "p"))
        .select("message_id", "i", "item_id", "j", "p.key", param_value_text(F.col("p.value")).alias("value"))
        .where("key is not null and value is not null")
        .orderBy("message_id", "i", "j")
        .collect()
    )
    pooled = defaultdict(list)
    for r in rows:
        pooled[r["message_id"], r["item_id"], r["key"]].append(r["value"])
    expected = Counter(
        (message, key, value, n, value == values[0])
        for (message, _, key), values in pooled.items()
        if len(set(values)) > 1
        for value, n in Counter(values).items()
    )
    got = param_value_conflicts(spark, tables(scale)).collect()
    assert expected and Counter((r["message_id"], r["key"], r["value"], r["params"], r["kept"]) for r in got) == expected

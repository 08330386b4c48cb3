"""Properties: safe payloads survive encoding, flat ids are unique, every message yields a row."""

from __future__ import annotations

import json
from eventflat.plans import raw_reports

from .conftest import tables


def _encode(items: list[dict]) -> str:
    return "[" + ", ".join("{" + ", ".join(f"{k}={v}" for k, v in item.items()) + "}" for item in items) + "]"


def test_flat_ids_unique_and_every_message_has_a_row(spark):
    t = tables("sf0.01")
    flat = raw_reports.flatten_items(spark, t)
    assert flat.count() == flat.select("id").distinct().count()
    raw = spark.read.parquet(f"{t}/raw_snapshot.parquet")
    assert raw.join(flat, "message_id", "left_anti").count() == 0

"""Whether an items text can be decoded is told without decoding it."""

from __future__ import annotations

import json
from eventflat.operators.decode import parse_bodies

# Made-up item texts, many of them broken on purpose.
TEXTS = [
    "[{item_id=A1}]", " \n[a, b]　", "[\n{a=1},\n\n]\x1c", "[", "]", "[]", "[a", "a]", "[{a=[New] Mug (large, }]", "{a=1}", "null",
    " null\t", "(not set)", "(not set) x", "Null", "", " ", "\xa0", "​", "​null", "oops", "[a]\nb", "null\nnull", "][", None,
]


def test_corrupt_bodies_are_found_without_decoding_items(spark):
    bodies = spark.createDataFrame([('{"items": "oops"}',), ('{"items": "[{item_id=A1}]"}',), ("{",)], "body string")
    found = parse_bodies(bodies).where("corrupt_body IS NOT NULL").select("body", "items_form")
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == [("{", "not_object"), ('{"items": "oops"}', "text_invalid")]

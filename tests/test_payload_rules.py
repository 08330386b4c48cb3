"""The ``[{key=value}]`` payload rules, traced case by case, through the Spark decode."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from eventflat.operators.decode import parse_bodies, to_raw_records
from eventflat.operators.flatten import flatten_items

T0 = dt.datetime(2026, 3, 2, 10, 11, 12, tzinfo=dt.timezone.utc)

# (items text, expected items after decoding and coercion: list of dicts of checked fields, or None)
CASES = [
    ("[{item_id=A1, price=9.5, quantity=2}]", [{"item_id": "A1", "price": 9.5, "quantity": 2}]),
    ("[]", []),
    ("", None),
    ("null", None),
    ("oops", None),
    ("{item_id=A1}", None),
    (
        "[{item_id=A1, item_brand=(not set), coupon=null, affiliation=}]",
        [{"item_id": "A1", "item_brand": None, "coupon": None, "affiliation": None}],
    ),
    (
        "[{item_id=007}, {item_id=1_000}, {item_id=12e3}]",
        [{"item_id": "7"}, {"item_id": "1000"}, {"item_id": "12000.0"}],
    ),
    ("[{item_id=A1, item_name=Desk, oak, price=3}]", [{"item_name": "Desk", "price": 3.0}]),
    ("[{item_id=A1, item_name=Desk (oak, 2m)}]", [{"item_name": "Desk (oak, 2m)"}]),
    ("[{item_id=A1, coupon=a=b}]", [{"coupon": "a=b"}]),
    ("[{item_id=A1, item_id=A2}]", [{"item_id": "A2"}]),
    ("[{item_id=A1, item_name=TV (55, price=3}]", [{"item_name": "TV (55, price=3", "price": None}]),
    ("[{item_id=A1, item_name=Hi :), price=3}]", None),
    ("[{item_id=A1, item_name=[New]}]", [{"item_name": '["New"]'}]),
    ("[{item_id=A1, quantity=2.0, price=free}]", [{"item_id": "A1", "quantity": None, "price": None}]),
    ('[{"item_id":"A1"}]', [{"item_id": None, "item_name": None}]),
    ("[{item_id=A1},]", [{"item_id": "A1"}]),
    ("[,{item_id=A1}]", [None, {"item_id": "A1"}]),
    ("[{item_id=A1, item_variant=true, coupon=True}]", [{"item_variant": "true", "coupon": "True"}]),
    ("[{item_id=A1, item_name=Cañón, colour=red}]", [{"item_name": "Cañón"}]),
]


def _deliveries(spark, texts):
    rows = [
        (f"m{i}", T0, json.dumps({"event_name": "e", "items": text}, ensure_ascii=False), T0, 1, "g")
        for i, text in enumerate(texts)
    ]
    schema = "message_id string, received_at timestamp, body string, sent_at timestamp, receive_count int, group_id string"
    return spark.createDataFrame(rows, schema)


def test_payload_cases(spark):
    decoded = parse_bodies(_deliveries(spark, [text for text, _ in CASES]))
    got = {r["message_id"]: r for r in decoded.collect()}
    for i, (text, expected) in enumerate(CASES):
        row = got[f"m{i}"]
        items = row["decoded"]["items"]
        if expected is None:
            assert items is None, text
            continue
        assert items is not None and len(items) == len(expected), text
        for item, want in zip(items, expected):
            if want is None:
                assert item is None, text
                continue
            for field, value in want.items():
                assert item[field] == value, (text, field, item[field])


def test_forms_and_corrupt_text(spark):
    texts = ["[{item_id=A1}]", "", "(not set)", "oops", "{item_id=A1}"]
    decoded = parse_bodies(_deliveries(spark, texts)).orderBy("message_id").collect()
    assert [r["items_form"] for r in decoded] == ["text_list", "text_null", "text_null", "text_invalid", "text_invalid"]
    assert [r["corrupt_body"] is not None for r in decoded] == [False, False, False, True, True]


def test_bodies_that_are_not_objects(spark):
    schema = "message_id string, received_at timestamp, body string"
    # Made-up broken bodies: truncated JSON, a bare array, a number, trailing text after an object.
    rows = [("a", T0, '{"event_name": "x", "items": ['), ("b", T0, "[1,2]"), ("c", T0, "42"),
            ("d", T0, '{"event_name": "x"} trailing')]
    decoded = {r["message_id"]: r for r in parse_bodies(spark.createDataFrame(rows, schema)).collect()}
    for mid in "abc":
        assert decoded[mid]["items_form"] == "not_object"
        assert decoded[mid]["corrupt_body"] is not None
        assert decoded[mid]["decoded"] is None
    assert decoded["d"]["decoded"]["event_name"] == "x"
    assert decoded["d"]["corrupt_body"] is None
    assert decoded["d"]["items_form"] == "absent"


def test_param_values_become_columns(spark):
    text = "[{item_id=A1, item_params=[{key=a, value={int_value=3}}, {key=b, value={double_value=3}}]}]"
    raw = to_raw_records(_deliveries(spark, [text])).drop("received_ts")
    flat = flatten_items(raw).collect()
    assert len(flat) == 1
    assert flat[0]["a"] == "3" and flat[0]["b"] == "3.0"

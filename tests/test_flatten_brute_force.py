"""The flatten, pivot and first-value queries against a plain-Python flattener."""

from __future__ import annotations

import hashlib
import os
from decimal import Decimal

import pytest

from eventflat.model import EVENT_FIELDS, FLAT_FIXED_COLUMNS, ITEM_FIELDS, PARAM_VALUE_SLOTS
from eventflat.operators.flatten import param_columns
from eventflat.plans import raw_reports

from .conftest import data_dir

SCALES = [s for s in ("odd", "sf0.01") if os.path.isdir(os.path.join(data_dir(), s))]


def java_double(x: float) -> str:
    """A double as Spark casts it to text (shortest digits, scientific outside [1e-3, 1e7))."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text else text + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exponent = len("".join(map(str, Decimal(repr(x)).as_tuple()[1]))) - 1 + exp
    return f"{'-' if sign else ''}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def value_text(v):
    if v is None:
        return None
    for slot in PARAM_VALUE_SLOTS:
        s = v[slot]
        if s is not None:
            if isinstance(s, float):
                return java_double(s)
            return str(s)
    return None


def flat_id(mid, iid):
    return hashlib.sha256(f"{mid}::{iid if iid is not None else '__no_item__'}".encode()).hexdigest()


def brute_flatten(raw_rows):
    """(fixed values by id, {id: {key: first non-null value}}, ids with any keyed param)."""
    fixed, cells, keyed = {}, {}, set()
    for r in raw_rows:
        body = r["body"]
        event = [body[f] if body else None for f in EVENT_FIELDS]
        items = body["items"] if body else None
        if not items:
            i = flat_id(r["message_id"], None)
            fixed[i] = tuple([i, r["message_id"], r["received_at"], *event] + [None] * len(ITEM_FIELDS))
            continue
        for pos, item in enumerate(items):
            iid = item["item_id"] if item else None
            i = flat_id(r["message_id"], iid)
            if i not in fixed:
                fixed[i] = tuple(
                    [i, r["message_id"], r["received_at"], *event]
                    + [item[f] if item else None for f in ITEM_FIELDS]
                )
            for p in (item["item_params"] or []) if item else []:
                if p is None or p["key"] is None:
                    continue
                keyed.add(i)
                slot = cells.setdefault(i, {})
                text = value_text(p["value"])
                if slot.get(p["key"]) is None:
                    slot[p["key"]] = text
    return fixed, cells, keyed


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_matches_brute_force(spark, scale):
    tables_dir = os.path.join(data_dir(), scale)
    raw_rows = spark.read.parquet(f"{tables_dir}/raw_snapshot.parquet").collect()
    fixed, cells, keyed = brute_flatten(raw_rows)
    keys = sorted({k for c in cells.values() for k in c})
    names = param_columns(keys)
    flat = raw_reports.flatten_items(spark, tables_dir)
    assert flat.columns == FLAT_FIXED_COLUMNS + [n for _, n in names]
    got = {r["id"]: tuple(r) for r in flat.collect()}
    assert set(got) == set(fixed)
    for i, want_fixed in fixed.items():
        row = got[i]
        assert row[: len(FLAT_FIXED_COLUMNS)] == want_fixed
        assert row[len(FLAT_FIXED_COLUMNS):] == tuple(cells.get(i, {}).get(k) for k, _ in names)

    pivot = {r["id"]: tuple(r)[1:] for r in raw_reports.pivot_params(spark, tables_dir).collect()}
    assert set(pivot) == keyed
    for i in keyed:
        assert pivot[i] == tuple(cells[i].get(k) for k, _ in names)

    firsts = {(r["id"], r["key"]): r["value"] for r in raw_reports.first_param_value(spark, tables_dir).collect()}
    assert firsts == {(i, k): v for i, c in cells.items() for k, v in c.items()}


def test_clashing_keys_get_stable_names():
    names = dict(param_columns(["Warehouse", "warehouse", "price", "ID", "promo.code", "Total Price"]))
    assert names["warehouse"] == "warehouse"
    assert names["promo.code"] == "promo.code" and names["Total Price"] == "Total Price"
    for key in ("Warehouse", "price", "ID"):
        assert names[key] != key and names[key].startswith(f"param_{key}_")
    assert dict(param_columns(["Warehouse"], existing_columns=["warehouse"]))["Warehouse"] == names["Warehouse"]


def test_param_column_names_point_at_flat_columns(spark):
    t = os.path.join(data_dir(), "sf0.01")
    names = {r["key"]: r for r in raw_reports.param_column_names(spark, t).collect()}
    flat = raw_reports.flatten_items(spark, t)
    assert {r["column_name"] for r in names.values()} == set(flat.columns) - set(FLAT_FIXED_COLUMNS)
    assert names["warehouse"]["column_name"] == "warehouse" and names["warehouse"]["stored"]
    assert names["Warehouse"]["renamed"] and not names["Warehouse"]["stored"]
    assert names["price"]["renamed"] and names["promo.code"]["column_name"] == "promo.code"

"""Flatten nested messages into wide item rows.

A raw record holds one message: five event fields and a list of items, each with a
list of ``{key, value}`` parameters.  The flat table holds one row per
``(message_id, item_id)``, identified by :func:`~eventflat.functions.columns.flat_id`,
with one string column per parameter key.

Items that share an id always belong to the same message, because the id hashes the
message id.  So every step that the id needs -- picking the lowest item position when
several items collapse into one id, and pooling their parameters -- is resolved inside
the message's own row with array functions.  The whole flatten is therefore a chain of
narrow projections and one generator: no shuffle, no join, and no Python.  Only the
list of parameter keys (the output schema) is computed by a small distinct-key job
whose result returns to the driver.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflat.functions.columns import flat_id, param_value_text
from eventflat.operators.parallelism import spread
from eventflat.model import EVENT_FIELDS, FLAT_FIXED_COLUMNS, ITEM_FIELDS

_FIXED_LOWER = {name.lower() for name in FLAT_FIXED_COLUMNS}

_P = "__eventflat_flat_"


def _c(name: str) -> Column:
    return F.col(f"`{_P}{name}`")


# Column of :func:`item_rows` holding the row's parameters, a map from key to value text.
POOLED_PARAMS_NAME = f"{_P}my_params"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


# --- per-message array expressions ----------------------------------------------------

def indexed_items(items: Column) -> Column:
    """Items as ``struct(item_id, item_pos, item)``, positions 0-based; null elements kept.

    The field order makes the natural sort order ``(item_id, item_pos)``.
    """
    return F.transform(
        items,
        lambda x, i: F.struct(x.getField("item_id").alias("item_id"), i.alias("item_pos"), x.alias("item")),
    )


def indexed_params(items: Column) -> Column:
    """All parameters of a message as ``struct(item_pos, param_pos, item_id, key, value)``.

    Ordered by item position, then parameter position.  ``value`` is the parameter's
    value as text; a null parameter element gives null key and value.
    """
    # Working on the extracted leaves (one entry per item, null items included) lets the
    # scan load only item_id and item_params.
    ids = items.getField("item_id")
    per_item = F.transform(
        items.getField("item_params"),
        lambda params, i: F.transform(
            F.coalesce(params, F.array()),
            lambda p, j: F.struct(
                i.alias("item_pos"),
                j.alias("param_pos"),
                F.get(ids, i).alias("item_id"),
                p.getField("key").alias("key"),
                param_value_text(p.getField("value")).alias("value"),
            ),
        ),
    )
    return F.flatten(per_item)


def starts_run(ordered: Column, field: str):
    """Tells whether an element of a sorted array differs in ``field`` from the one before it.

    ``ordered`` must be a column, not an expression, or it would be sorted for every element.
    """
    return lambda e, i: (i == 0) | ~F.get(ordered, i - 1).getField(field).eqNullSafe(e.getField(field))


def param_keys(items: Column) -> Column:
    """Every parameter key of a message's items, nulls kept, in item then parameter order.

    Built from the extracted ``item_params.key`` leaf, so a scan loads only the keys.
    """
    return F.flatten(
        F.transform(items.getField("item_params"), lambda ps: F.coalesce(ps.getField("key"), F.array()))
    )


def discover_param_keys(raw: DataFrame, body: str = "body") -> list[str]:
    """Distinct non-null parameter keys of a raw table, sorted by code point.

    Reads only the ``key`` leaf of the nested parameters; the distinct runs as a
    partial aggregate on the executors, so only the key list reaches the driver.
    """
    keys = (
        raw.select(F.explode(param_keys(F.col(body).getField("items"))).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    return sorted(row["key"] for row in keys.collect())


# --- column names for parameter keys ---------------------------------------------------

def clash_kind(key: str, other_keys) -> str | None:
    """Why ``key`` cannot name its own column: ``fixed_column``, ``case`` or None.

    A key equal, ignoring case, to a fixed flat column clashes with it.  A key that is
    not all lower case clashes when another key equals it ignoring case.  All-lower-case
    keys keep their name, so the column of the common spelling never moves.
    """
    folded = key.lower()
    if folded in _FIXED_LOWER:
        return "fixed_column"
    if key != folded and any(o != key and o.lower() == folded for o in other_keys):
        return "case"
    return None


def param_column_name(key: str, other_keys) -> str:
    """Column name for a parameter key: the key itself, or a stable renamed form.

    A clashing key becomes ``param_<key>_<first 8 hex of SHA-256 of key>``, which depends
    on the key alone, so the same key lands in the same column on every run.
    """
    if clash_kind(key, other_keys) is None:
        return key
    return f"param_{key}_{hashlib.sha256(key.encode('utf-8')).hexdigest()[:8]}"


def param_columns(keys: list[str], existing_columns: list[str] | None = None) -> list[tuple[str, str]]:
    """``(key, column name)`` for each key, in key order.

    Names already used by ``existing_columns`` (a stored table's parameter columns) count
    as keys when deciding case clashes, so a later spelling cannot collide with them.
    """
    pool = set(keys) | {key_of_column(c) for c in existing_columns or []}
    return [(key, param_column_name(key, pool)) for key in keys]


def key_of_column(column: str) -> str:
    """The parameter key that a column holds, renamed or not."""
    renamed = re.fullmatch(r"param_(.*)_([0-9a-f]{8})", column, re.DOTALL)
    if renamed and param_column_name(renamed[1], {renamed[1], renamed[1].lower(), renamed[1].upper()}) == column:
        return renamed[1]
    return column


def keep_spellings_apart(existing: DataFrame, incoming_columns: list[str]) -> DataFrame:
    """``existing`` with the columns renamed that now clash with another spelling of their key.

    Spark matches columns without regard to case, so a stored ``Gift Note`` would otherwise
    take the values of a new key ``gift note``.
    """
    stored = [c for c in existing.columns if c.lower() not in _FIXED_LOWER]
    keys = {key_of_column(c) for c in [*stored, *incoming_columns]}
    names = {c: param_column_name(c, keys) for c in stored if key_of_column(c) == c}
    renamed = {c: name for c, name in names.items() if name != c}
    # Only these get an alias: the optimizer's constraints on a row's hash double with every aliased column.
    return existing.select(
        *[F.col(quote(c)).alias(renamed[c]) if c in renamed else F.col(quote(c)) for c in existing.columns]
    )


# --- the flatten ----------------------------------------------------------------------

def item_rows(raw: DataFrame, body: str, scanned: bool = True) -> DataFrame:
    """One row per flat id, with the winning item and a map of the parameters pooled for its id.

    Items are sorted by id and cut into one array per id before the explode, so each row
    carries only its own items and the work grows with items and parameters, not their product.
    The map holds every key of the id with its first non-null value.  Pass ``scanned=False`` for a frame that comes out of a
    shuffle or join; only a plain scan is spread over more cores.
    """
    b = F.col(body)
    ordered, first, own, given = _c("ordered"), _c("first"), _c("own"), _c("given")
    new_id, new_key = starts_run(ordered, "item_id"), starts_run(given, "key")
    messages = (
        (spread(raw) if scanned else raw)
        .select(
            "message_id",
            "received_at",
            *[b.getField(f).alias(f) for f in EVENT_FIELDS],
            F.sort_array(indexed_items(b.getField("items"))).alias(f"{_P}ordered"),
        )
        .withColumn(
            f"{_P}first",
            F.filter(F.transform(ordered, lambda e, i: F.when(new_id(e, i), i)), lambda i: i.isNotNull()),
        )
    )
    per_id = F.transform(
        first, lambda start, n: F.slice(ordered, start + 1, F.coalesce(F.get(first, n + 1), F.size(ordered)) - start)
    )
    params = F.filter(
        F.flatten(F.transform(own, lambda x: F.coalesce(x.getField("item").getField("item_params"), F.array()))),
        lambda p: p.getField("key").isNotNull(),
    )
    texts = F.transform(
        params, lambda p: F.struct(p.getField("key").alias("key"), param_value_text(p.getField("value")).alias("value"))
    )
    # Sorted so that each key's first non-null value leads its run.
    ranked = F.transform(
        texts,
        lambda p, i: F.struct(
            p.getField("key").alias("key"), p.getField("value").isNull().alias("empty"), i.alias("pos"), p.getField("value").alias("value")
        ),
    )
    leaders = F.transform(
        F.filter(given, lambda p, i: new_key(p, i)), lambda p: F.struct(p.getField("key"), p.getField("value"))
    )
    winner = F.get(own, F.lit(0))
    return (
        messages.select("message_id", "received_at", *EVENT_FIELDS, F.explode_outer(per_id).alias(f"{_P}own"))
        .withColumn(f"{_P}given", F.sort_array(ranked))
        .select(
            flat_id(F.col("message_id"), winner.getField("item_id")).alias("id"),
            "message_id",
            "received_at",
            *EVENT_FIELDS,
            winner.getField("item_pos").alias("item_pos"),
            *[winner.getField("item").getField(f).alias(f) for f in ITEM_FIELDS],
            F.map_from_entries(leaders).alias(POOLED_PARAMS_NAME),
        )
    )


def flatten_items(
    raw: DataFrame,
    keys: list[str] | None = None,
    existing_columns: list[str] | None = None,
    body: str = "body",
) -> DataFrame:
    """Nested raw records to wide item rows: 34 fixed columns then one column per key.

    Every message yields at least one row; items sharing an id take the fields of the
    lowest position and pool their parameters (first non-null value by item, then
    parameter, position).  ``keys`` defaults to the keys found in ``raw``.
    """
    if keys is None:
        keys = discover_param_keys(raw, body)
    rows = item_rows(raw, body)
    params = F.col(f"`{POOLED_PARAMS_NAME}`")
    cols = [F.col(quote(c)) for c in FLAT_FIXED_COLUMNS]
    cols += [params.getItem(key).alias(name) for key, name in param_columns(keys, existing_columns)]
    return rows.select(*cols)


def pivot_params(raw: DataFrame, keys: list[str] | None = None, body: str = "body") -> DataFrame:
    """``id`` plus one string column per parameter key, for ids with any non-null key."""
    if keys is None:
        keys = discover_param_keys(raw, body)
    rows = item_rows(raw, body).filter(F.size(F.col(f"`{POOLED_PARAMS_NAME}`")) > 0)
    params = F.col(f"`{POOLED_PARAMS_NAME}`")
    return rows.select("id", *[params.getItem(key).alias(name) for key, name in param_columns(keys)])


def explode_items(raw: DataFrame, body: str = "body") -> DataFrame:
    """One row per item position; a message with null or empty items keeps one null row."""
    return raw.select(
        "message_id",
        "received_at",
        *[F.col(body).getField(f).alias(f) for f in EVENT_FIELDS],
        F.posexplode_outer(F.col(body).getField("items")).alias("item_pos", "item"),
    )


def explode_params(raw: DataFrame, body: str = "body") -> DataFrame:
    """One row per parameter of every item: flat id, positions, key and value text."""
    exploded = raw.select(
        "message_id", F.explode(indexed_params(F.col(body).getField("items"))).alias(f"{_P}p")
    )
    p = _c("p")
    return exploded.select(
        flat_id(F.col("message_id"), p.getField("item_id")).alias("id"),
        "message_id",
        p.getField("item_pos").alias("item_pos"),
        p.getField("param_pos").alias("param_pos"),
        p.getField("key").alias("key"),
        p.getField("value").alias("value"),
    )

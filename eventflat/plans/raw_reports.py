"""Reports and projections over the stored raw table.

Every report works from the nested records directly: generators and array functions
unnest them inside the scan's stage, and only nested leaves a report reads are
loaded from Parquet.  Per-id work stays inside a message's row, since all items of
one flat id belong to one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import flat_id, param_value_text, parse_instant
from eventflat.model import EVENT_FIELDS, FLAT_FIXED_COLUMNS, ITEM_FIELDS, PARAM_VALUE_SLOTS
from eventflat.operators import flatten as fl
from eventflat.sources.tables import read_table

_P = "__eventflat_rr_"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_snapshot")


def _item_count(items) -> F.Column:
    """Length of an item list, null elements included; null for a null list."""
    return F.when(items.isNotNull(), F.size(items))


def _items_length(items) -> F.Column:
    """Length of an item list read through one leaf, so the scan loads only ``item_id``.

    Extracting a field from an array of structs keeps one entry per element, null
    elements included, so the length is the same as the list's.
    """
    ids = items.getField("item_id")
    return F.when(ids.isNotNull(), F.size(ids))


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record as one JSON line, null fields kept and non-ASCII text as is."""
    raw = _raw(spark, tables_dir)
    record = F.struct(*[F.col(c) for c in raw.columns])
    return raw.select("message_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def project_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five event fields and the item count of each raw record."""
    body = F.col("body")
    return _raw(spark, tables_dir).select(
        "message_id",
        "received_at",
        *[body.getField(f).alias(f) for f in EVENT_FIELDS],
        _items_length(body.getField("items")).alias("item_count"),
    )


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item position; messages without items keep one row."""
    exploded = fl.explode_items(_raw(spark, tables_dir))
    return exploded.select("message_id", "item_pos", F.col("item").getField("item_id").alias("item_id"))


def project_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 item fields and the parameter count of every non-null stored item."""
    exploded = _raw(spark, tables_dir).select(
        "message_id", F.posexplode(F.col("body").getField("items")).alias("item_pos", "item")
    ).filter(F.col("item").isNotNull())
    item = F.col("item")
    return exploded.select(
        "message_id",
        "item_pos",
        *[item.getField(f).alias(f) for f in ITEM_FIELDS],
        _item_count(item.getField("item_params")).alias("param_count"),
    )


def explode_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item parameter with the item's flat id and the value as text."""
    return fl.explode_params(_raw(spark, tables_dir))


def variant_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct four-slot parameter value and its text."""
    params = F.col("body").getField("items").getField("item_params")
    values = _raw(spark, tables_dir).select(
        F.explode(
            F.flatten(F.transform(params, lambda ps: F.coalesce(ps.getField("value"), F.array())))
        ).alias("v")
    ).filter(F.col("v").isNotNull())
    slots = values.select(*[F.col("v").getField(s).alias(s) for s in PARAM_VALUE_SLOTS]).distinct()
    return slots.select(*PARAM_VALUE_SLOTS, param_value_text(F.struct(*PARAM_VALUE_SLOTS)).alias("text"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat id of every distinct (message id, item id) pair."""
    ids = _raw(spark, tables_dir).select(
        "message_id", F.explode_outer(F.col("body").getField("items").getField("item_id")).alias("item_id")
    )
    pairs = ids.distinct()
    return pairs.select("message_id", "item_id", flat_id(F.col("message_id"), F.col("item_id")).alias("id"))


def first_param_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flat id and key, the first non-null value by item, then parameter, position."""
    rows = fl.item_rows(_raw(spark, tables_dir), "body")
    return rows.select("id", F.explode(f"`{fl.POOLED_PARAMS_NAME}`").alias("key", "value"))


def pivot_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One string column per parameter key, for ids with any keyed parameter."""
    return fl.pivot_params(_raw(spark, tables_dir))


def flatten_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw table as wide item rows."""
    return fl.flatten_items(_raw(spark, tables_dir))


def duplicate_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of one message that collapse into one flat row."""
    exploded = _raw(spark, tables_dir).select(
        "message_id", F.posexplode(F.col("body").getField("items")).alias("item_pos", "item")
    ).select("message_id", "item_pos", F.col("item").getField("item_id").alias("item_id"))
    grouped = exploded.groupBy("message_id", "item_id").agg(
        F.count(F.lit(1)).alias("positions"), F.min("item_pos").alias("first_pos")
    )
    return grouped.filter(F.col("positions") >= 2).select(
        "message_id",
        flat_id(F.col("message_id"), F.col("item_id")).alias("id"),
        "item_id",
        "positions",
        "first_pos",
    )


def param_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing values of one parameter among items that share an id; flattening keeps the first."""
    params = fl.explode_params(_raw(spark, tables_dir)).where("key is not null and value is not null")
    values = params.groupBy("id", "message_id", "key", "value").agg(
        F.count(F.lit(1)).alias("params"), F.min(F.struct("item_pos", "param_pos")).alias("first")
    )
    # One id comes from one message, so a window holds a message's values at most.
    same = Window.partitionBy("id", "key")
    return (
        values.withColumn("values", F.count(F.lit(1)).over(same))
        .withColumn("kept", F.col("first") == F.min("first").over(same))
        .where("values > 1")
        .select("id", "key", "value", "message_id", "params", "kept")
    )


def param_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter key: occurrences, distinct ids, and which value slots are filled."""
    raw = _raw(spark, tables_dir)
    items = F.col("body").getField("items")
    ids = items.getField("item_id")
    exploded = raw.select(
        "message_id",
        F.explode(
            F.flatten(
                F.transform(
                    items.getField("item_params"),
                    lambda ps, i: F.transform(
                        F.coalesce(ps, F.array()),
                        lambda p: F.struct(F.get(ids, i).alias("item_id"), p.alias("p")),
                    ),
                )
            )
        ).alias("e"),
    )
    value = F.col("e.p").getField("value")
    filled = sum((value.getField(s).isNotNull().cast("int") for s in PARAM_VALUE_SLOTS), F.lit(0))
    filled = F.coalesce(filled, F.lit(0))
    rows = exploded.select(
        F.col("e.p").getField("key").alias("key"),
        flat_id(F.col("message_id"), F.col("e.item_id")).alias("id"),
        *[value.getField(s).alias(s) for s in PARAM_VALUE_SLOTS],
        filled.alias("filled"),
    )
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("params"),
        F.count_distinct("id").alias("ids"),
        *[F.count(s).alias(s.split("_")[0] + "_n") for s in PARAM_VALUE_SLOTS],
        F.count_if(F.col("filled") == 0).alias("empty_n"),
        F.count_if(F.col("filled") >= 2).alias("multi_n"),
    )


def items_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored messages have each number of items (null items count as 0)."""
    items = F.col("body").getField("items")
    n_items = F.coalesce(_items_length(items), F.lit(0))
    return _raw(spark, tables_dir).groupBy(n_items.alias("n_items")).agg(F.count(F.lit(1)).alias("messages"))


def _fresh_ids(raw: DataFrame) -> DataFrame:
    """``(id, message_id, received_at)`` of the raw table flattened, one row per id.

    Only the ``item_id`` leaf of the items is read.
    """
    ids = F.array_distinct(F.col("body").getField("items").getField("item_id"))
    rows = raw.select("message_id", "received_at", F.explode_outer(ids).alias("item_id"))
    return rows.select(flat_id(F.col("message_id"), F.col("item_id")).alias("id"), "message_id", "received_at")


def orphan_flat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flat rows whose item is gone from the stored raw version of their message."""
    raw = _raw(spark, tables_dir)
    flat = read_table(spark, tables_dir, "flat_snapshot")
    in_raw = flat.join(raw.select("message_id"), "message_id", "left_semi")
    orphans = in_raw.join(_fresh_ids(raw).select("id"), "id", "left_anti")
    return orphans.select("id", "message_id", "item_id", "received_at")


def flat_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the freshly flattened raw table does to each flat id."""
    stored = read_table(spark, tables_dir, "flat_snapshot").select(
        "id", parse_instant(F.col("received_at")).alias("stored_ts"), F.lit(True).alias("in_stored")
    )
    fresh = _fresh_ids(_raw(spark, tables_dir)).select(
        "id", parse_instant(F.col("received_at")).alias("new_ts"), F.lit(True).alias("in_new")
    )
    both = stored.join(fresh, "id", "full_outer")
    change = (
        F.when(F.col("in_stored").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("untouched"))
        .when(
            F.col("stored_ts").isNull()
            | (F.col("new_ts").isNotNull() & (F.col("new_ts") >= F.col("stored_ts"))),
            F.lit("replaced"),
        )
        .otherwise(F.lit("kept"))
    )
    return both.select("id", change.alias("change"))


def param_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parameter key of the stored raw table and the flat column that holds it.

    Keys that clash with a fixed column, or by case with another key, live in a
    generated column; this lists where every key went, judged against the keys of the
    raw table together with the stored flat table's parameter columns.  ``stored`` says
    whether the stored flat table already has that column.
    """
    keys = fl.discover_param_keys(_raw(spark, tables_dir))
    flat_columns = read_table(spark, tables_dir, "flat_snapshot").columns
    existing = [c for c in flat_columns if c not in set(FLAT_FIXED_COLUMNS)]
    rows = [
        (key, name, name != key, name in flat_columns)
        for key, name in fl.param_columns(keys, existing_columns=existing)
    ]
    return spark.createDataFrame(rows, "key string, column_name string, renamed boolean, stored boolean")

"""Follow redelivered messages and list what each later version changed.

Each micro-batch of the stream adds its deliveries as a layer to a table of versions.  Deliveries may arrive in any order, so a
version that turns up late changes two comparisons: its own and that of the version after it.  Both are then written again with
a higher revision, and readers take the highest.  Versions and changes are marked with their batch, so a stopped query, which
takes its last batch up again, neither loses nor repeats a change.

A batch compares only versions of the messages that it brings.  It finds their earlier ones by one join with the stored layers.
Decoding and comparing happen in the row of each pair, without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import flat_id
from eventflat.model import EVENT_FIELDS, ITEM_FIELDS
from eventflat.operators.decode import parse_bodies
from eventflat.operators.flatten import indexed_items, indexed_params, starts_run
from eventflat.operators.upsert import latest_per_key
from eventflat.session import new_work_dir
from eventflat.sources.layers import LAYER, LayeredTable
from eventflat.sources.tables import SnapshotTable
from eventflat.streaming.ingest import batch_mark, landed_polls, run_batches

VALUE = "struct<part:string,id:string,field:string,{}>"
CHANGES = f"message_id string, at long, revision long, changes array<{VALUE.format('old_value:string,new_value:string')}>"


def version_pairs(versions: DataFrame, layer: int) -> DataFrame:
    """Each version of a message with the one before it, where either of them came or changed with ``layer``."""
    # Of copies with one time the greatest text counts; one that was known before changes nothing.
    best = F.max(F.struct("body", (-F.col(LAYER)).alias("since"))).alias("best")
    in_order = Window.partitionBy("message_id").orderBy("at")
    pairs = (
        versions.groupBy("message_id", "at")
        .agg(best)
        .select("message_id", "at", "best.body", (F.col("best.since") == -layer).alias("fresh"))
        .withColumn("old", F.lag(F.struct("body", "fresh")).over(in_order))
        .where(F.col("old").isNotNull() & (F.col("fresh") | F.col("old.fresh")))
    )
    # Equal texts need no comparison, but must replace an earlier one.
    differs = F.col("old.body") != F.col("body")
    return pairs.select(
        "message_id", "at", F.when(differs, F.col("old.body")).alias("old_body"), F.when(differs, F.col("body")).alias("new_body")
    )


def _with_values(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add ``out``, every value of a body that isn't null, as (part, id, field, value).

    Items that share a flat id count as one, as in the flat table: the first gives the fields, and parameters are pooled.
    """
    kept = df.columns
    items = F.col("decoded.items")
    params = F.transform(
        F.filter(indexed_params(items), lambda p: p["key"].isNotNull() & p["value"].isNotNull()),
        lambda p: F.struct(F.struct(p["item_id"], p["key"]).alias("name"), p["item_pos"], p["param_pos"], p["value"]),
    )
    staged = (
        parse_bodies(df, body, scanned=False)
        .withColumn("_items", F.sort_array(indexed_items(items)))
        .withColumn("_params", F.sort_array(params))
    )
    first_item, first_param = starts_run(F.col("_items"), "item_id"), starts_run(F.col("_params"), "name")

    def value(part: str, item: Column | None, field: Column, text: Column) -> Column:
        owner = F.lit(None).cast("string") if item is None else flat_id(F.col("message_id"), item)
        return F.struct(F.lit(part).alias("part"), owner.alias("id"), field.alias("field"), text.cast("string").alias("value"))

    event = F.array(*[value("event", None, F.lit(f), F.col("decoded").getField(f)) for f in EVENT_FIELDS])
    fields = F.flatten(
        F.transform(
            F.filter("_items", lambda x, i: first_item(x, i)),
            lambda x: F.array(*[value("item", x["item_id"], F.lit(f), x["item"][f]) for f in ITEM_FIELDS]),
        )
    )
    pooled = F.transform(
        F.filter("_params", lambda p, i: first_param(p, i)),
        lambda p: value("param", p["name"]["item_id"], p["name"]["key"], p["value"]),
    )
    none = F.array().cast(f"array<{VALUE.format('value:string')}>")
    values = F.concat(event, F.coalesce(fields, none), F.coalesce(pooled, none))
    return staged.select(*kept, F.filter(values, lambda v: v["value"].isNotNull()).alias(out))


def compare_versions(pairs: DataFrame) -> DataFrame:
    """``changes`` between ``old_body`` and ``new_body`` of each row: the values that differ, with both texts."""
    both = _with_values(_with_values(pairs, "old_body", "_old"), "new_body", "_new")

    def sided(values: str, side: int) -> Column:
        return F.transform(
            values, lambda v: F.struct(F.struct(v["part"], v["id"], v["field"]).alias("name"), F.lit(side).alias("side"), v["value"])
        )

    # Sorted, the two values of a field lie side by side.
    both = both.withColumn("_all", F.sort_array(F.concat(sided("_old", 0), sided("_new", 1))))
    leads = starts_run(F.col("_all"), "name")

    def change(v: Column, i: Column) -> Column:
        after = F.get(F.col("_all"), i + 1)
        partner = F.when(after["name"].eqNullSafe(v["name"]), after["value"])
        old, new = F.when(v["side"] == 0, v["value"]), F.when(v["side"] == 1, v["value"]).otherwise(partner)
        row = F.struct(
            v["name"]["part"].alias("part"), v["name"]["id"].alias("id"), v["name"]["field"].alias("field"),
            old.alias("old_value"), new.alias("new_value"),
        )
        return F.when(leads(v, i) & ~old.eqNullSafe(new), row)

    changes = F.filter(F.transform("_all", change), lambda c: c.isNotNull())
    return both.select("message_id", "at", changes.alias("changes"))


def follow_changes(deliveries: DataFrame, changes_dir: str, checkpoint_dir: str) -> None:
    """Write the changes in a stream of deliveries (message_id, received_at, body) until it has no new rows.

    Deliveries without a time or body are no versions.
    """
    spark = deliveries.sparkSession
    versions = LayeredTable(spark, f"{changes_dir}/versions", lambda layers: layers)
    changes = SnapshotTable(spark, f"{changes_dir}/changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(spark, checkpoint_dir, batch_id)
        if changes.marked_version(mark) is not None:
            return
        layer = versions.files.marked_version(mark)
        if layer is None:
            seen = batch.select("message_id", F.unix_micros("received_at").alias("at"), "body").dropna(subset=["at", "body"])
            versions.files.write(seen, mark=mark)
            layer = versions.files.last_note["version"]
        came = versions.layers([layer])
        earlier = [number for number in versions.in_force() if number < layer]
        if earlier:
            ids = came.select(F.col("message_id").alias("came")).distinct()
            known = versions.layers(earlier).join(ids, F.col("message_id").eqNullSafe(F.col("came")), "left_semi")
            came = came.unionByName(known)
        changes.write(compare_versions(version_pairs(came, layer)).withColumn("revision", F.lit(layer).cast("long")), mark=mark)

    run_batches(deliveries, handle, checkpoint_dir)


def read_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """One row for each value that a version changed, with its old and new text."""
    changes = SnapshotTable(spark, f"{changes_dir}/changes")
    paths = [changes.path_of(version) for version in changes.complete_versions()]
    written = spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)
    latest = latest_per_key(written, ["message_id", "at"], [F.col("revision").desc()])
    return latest.select("message_id", F.timestamp_micros("at").alias("received_at"), F.inline("changes"))


def stream_redelivery_changes(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, polls: int = 3
) -> DataFrame:
    """Values that later versions of the queued messages changed, followed as a stream in ``polls`` parts."""
    root = work_dir or new_work_dir(spark, "redelivery-changes")
    for stream in landed_polls(spark, tables_dir, root, polls):
        follow_changes(stream, f"{root}/changes", f"{root}/checkpoint")
    return read_changes(spark, f"{root}/changes")

"""Every version of every message with the time it was in force, and revenue as it was known on each day.

A version is in force from its receipt until the message's next one.  The next receipt is looked up in two steps: first
among the message's versions of the same minute, then among the first receipts of its later minutes.  So the versions of a message
that is delivered again and again spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import parse_instant, utc_date
from eventflat.model import BODY_SCHEMA
from eventflat.operators.decode import parse_bodies
from eventflat.operators.upsert import latest_per_key
from eventflat.session import new_work_dir
from eventflat.sources.tables import read_table

BLOCK_MICROS = 60_000_000


def times_in_force(receipts: DataFrame, block_micros: int = BLOCK_MICROS) -> DataFrame:
    """(message_id, valid_from, valid_to) for each distinct (message_id, valid_from); the last version's end is null."""
    block = F.floor(F.unix_micros("valid_from") / F.lit(block_micros)).alias("block")
    placed = receipts.select("message_id", "valid_from", block).distinct()
    in_block = Window.partitionBy("message_id", "block").orderBy("valid_from")
    first = placed.groupBy("message_id", "block").agg(F.min("valid_from").alias("first"))
    later = first.select(
        F.col("message_id").alias("later_id"),
        F.col("block").alias("later_block"),
        F.lead("first").over(Window.partitionBy("message_id").orderBy("block")).alias("later"),
    )
    same = F.col("message_id").eqNullSafe(F.col("later_id")) & (F.col("block") == F.col("later_block"))
    return (
        placed.withColumn("next", F.lead("valid_from").over(in_block))
        .join(later, same)
        .select("message_id", "valid_from", F.coalesce("next", "later").alias("valid_to"))
    )


def message_versions(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """(message_id, valid_from, valid_to, body, corrupt_body) of all versions in a queue and a stored raw table.

    At equal times a delivery beats the stored row, and the greater body text another delivery.  Rows without a receipt
    time were never in force and are left out.
    """
    corrupt = F.col("corrupt_body") if "corrupt_body" in stored.columns else F.lit(None).cast("string")
    nothing = F.lit(None).cast("string")
    queued = deliveries.select(
        "message_id", F.col("received_at").alias("valid_from"), F.lit(0).alias("source"), F.col("body").alias("text"),
        F.lit(None).cast(BODY_SCHEMA).alias("stored_body"), nothing.alias("stored_corrupt"),
    )
    kept = stored.select(
        "message_id", parse_instant("received_at").alias("valid_from"), F.lit(1).alias("source"), nothing.alias("text"),
        F.col("body").cast(BODY_SCHEMA).alias("stored_body"), corrupt.alias("stored_corrupt"),
    )
    received = queued.unionByName(kept).where(F.col("valid_from").isNotNull())
    versions = latest_per_key(received, ["message_id", "valid_from"], [F.col("source"), F.col("text").desc()])
    ends = times_in_force(received.select("message_id", "valid_from")).select(
        F.col("message_id").alias("end_id"), F.col("valid_from").alias("end_from"), "valid_to"
    )
    same = F.col("message_id").eqNullSafe(F.col("end_id")) & (F.col("valid_from") == F.col("end_from"))
    from_queue = F.col("source") == 0
    return (
        parse_bodies(versions, "text", scanned=False)
        .join(ends, same)
        .select(
            "message_id",
            "valid_from",
            "valid_to",
            F.when(from_queue, F.col("decoded")).otherwise(F.col("stored_body")).alias("body"),
            F.when(from_queue, F.col("corrupt_body")).otherwise(F.col("stored_corrupt")).alias("corrupt_body"),
        )
    )


def revenue_by_known_day(versions: DataFrame) -> DataFrame:
    """Purchases and their revenue for each day of the event, as known at the end of each day with receipts.

    Versions are summed by their first and last day in force before they are spread over the days between.
    """
    came, left = utc_date("valid_from"), utc_date("valid_to")
    # One row for each calendar day, so a single task numbers them.
    days = versions.select(came.alias("known_day")).distinct()
    numbered = days.select(
        "known_day",
        F.row_number().over(Window.orderBy("known_day")).alias("no"),
        F.count("*").over(Window.partitionBy(F.lit(0))).alias("days"),
    )
    revenues = F.filter(F.col("body.items.item_revenue_in_usd"), lambda r: r.isNotNull())
    revenue = F.when(F.size(revenues) > 0, F.aggregate(revenues, F.lit(0.0), lambda a, b: a + b))
    spans = (
        versions.where(F.col("body.event_name") == "purchase")
        .select(
            utc_date(F.timestamp_micros("body.event_timestamp")).alias("event_day"),
            came.alias("came"), left.alias("left"), revenue.alias("revenue"),
        )
        .where(F.col("left").isNull() | (F.col("left") > F.col("came")))
        .groupBy("event_day", "came", "left")
        .agg(F.count("*").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    starts = numbered.select(F.col("known_day").alias("came"), F.col("no").alias("first_no"), "days")
    ends = numbered.select(F.col("known_day").alias("left"), F.col("no").alias("end_no"))
    # Every end is the receipt of another version, so its day has a number too.
    last = F.coalesce(F.col("end_no") - 1, F.col("days").cast("int"))
    known = spans.join(starts, "came").join(ends, "left", "left").select(
        "event_day", "purchases", "revenue", F.explode(F.sequence("first_no", last)).alias("no")
    )
    return (
        known.groupBy("event_day", "no")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue_usd"))
        .join(numbered.select("no", "known_day"), "no")
        .select("event_day", "known_day", "purchases", "revenue_usd")
    )


def revenue_as_known(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the history of all messages, and report purchase revenue as it was known at the end of every day."""
    path = f"{work_dir or new_work_dir(spark, 'history')}/message_versions"
    message_versions(*[read_table(spark, tables_dir, name) for name in ("queue_messages", "raw_snapshot")]).write.parquet(path)
    return revenue_by_known_day(spark.read.parquet(path))

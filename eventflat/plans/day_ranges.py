"""Distinct messages and users over any range of days, from small daily summaries.

A summary holds a day's deliveries and two sketches, one of its message ids and one of its users.  Sketches of
several days merge into that of the whole range, in which an id counts once.  So a range is answered without reading the deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import utc_date
from eventflat.session import new_work_dir
from eventflat.sources.tables import read_table

#: 2**14 registers: 16 KB a sketch and a standard error below 1%.
SKETCH_SIZE = 14
ANONYMOUS = "anonymous"


def add_daily_summaries(deliveries: DataFrame, path: str) -> None:
    """Append the summaries of ``deliveries`` to those in ``path``, in one folder for each UTC day of receipt.

    Summaries of other days stay as they are.  A day may be added to later: its summaries merge like those of several days.
    """
    user = F.when(F.col("group_id") != ANONYMOUS, F.col("group_id"))
    (
        deliveries.groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.hll_sketch_agg("message_id", SKETCH_SIZE).alias("messages"),
            F.hll_sketch_agg(user, SKETCH_SIZE).alias("users"),
            F.count("*").alias("deliveries"),
        )
        .write.mode("append")
        .partitionBy("day")
        .parquet(path)
    )


def distinct_in_ranges(summaries: DataFrame) -> DataFrame:
    """(first_day, last_day, messages, users, deliveries) of every range between two days that have summaries."""
    days = summaries.groupBy("day").agg(
        F.hll_union_agg("messages").alias("messages"), F.hll_union_agg("users").alias("users"), F.sum("deliveries").alias("deliveries")
    )
    firsts = summaries.select(F.col("day").alias("first_day")).distinct()
    # One row for each range that is asked for; its sketch is the one of a day less, and one day more.
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(firsts, F.col("first_day") <= F.col("day")).select(
        "first_day",
        F.col("day").alias("last_day"),
        F.hll_sketch_estimate(F.hll_union_agg("messages").over(so_far)).alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("users"),
        F.sum("deliveries").over(so_far).alias("deliveries"),
    )


def distinct_over_day_ranges(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct messages and users of the queue for every range of days, from summaries stored once."""
    path = f"{work_dir or new_work_dir(spark, 'day-ranges')}/summaries"
    add_daily_summaries(read_table(spark, tables_dir, "queue_messages"), path)
    return distinct_in_ranges(spark.read.parquet(path))

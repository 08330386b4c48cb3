"""Reports over the stored flat item table.

All are grouped aggregates, combined map-side before the shuffle; distinct counts
expand to a two-level aggregate, so a user holding a large share of rows is counted
in parallel like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.model import CATEGORY_CANDIDATES
from eventflat.operators.report import event_name_counts, first_populated_column, top_counts
from eventflat.sources.tables import read_table

PURCHASE = "purchase"


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flat_snapshot")


def count_by_event_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat item rows per event name, null group included."""
    return event_name_counts(_flat(spark, tables_dir))


def top_event_names(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` event names with most flat rows, ranked."""
    top = top_counts(event_name_counts(_flat(spark, tables_dir)), "event_name", "item_rows", n)
    return top.select(F.col("rank").cast("int").alias("rank"), "event_name", "item_rows")


def first_populated_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first category candidate column that exists and holds a non-null value."""
    chosen, non_null = first_populated_column(_flat(spark, tables_dir), CATEGORY_CANDIDATES)
    return spark.createDataFrame([(chosen, non_null)], "column_name string, non_null bigint")


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows per value of the chosen category column; empty when none qualifies."""
    flat = _flat(spark, tables_dir)
    chosen, _ = first_populated_column(flat, CATEGORY_CANDIDATES)
    if chosen is None:
        return spark.createDataFrame([], "category_column string, category string, item_rows bigint")
    return flat.groupBy(F.col(chosen).alias("category")).agg(F.count(F.lit(1)).alias("item_rows")).select(
        F.lit(chosen).alias("category_column"), "category", "item_rows"
    )


def count_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows and distinct messages per platform text."""
    return _flat(spark, tables_dir).groupBy("platform").agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_distinct("message_id").alias("messages")
    )


def flat_rows_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows, distinct messages and distinct purchase messages per user id."""
    return _flat(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct(F.when(F.col("event_name") == PURCHASE, F.col("message_id"))).alias("purchases"),
    )


def purchase_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue, revenue in USD and units per item category."""
    purchases = _flat(spark, tables_dir).filter(F.col("event_name") == PURCHASE)
    return purchases.groupBy("item_category").agg(
        F.sum("item_revenue").alias("revenue"),
        F.sum("item_revenue_in_usd").alias("revenue_usd"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def approx_distinct_users_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per event name (HyperLogLog++, 2% standard error)."""
    return _flat(spark, tables_dir).groupBy("event_name").agg(
        F.approx_count_distinct("user_id", 0.02).alias("users"), F.count(F.lit(1)).alias("rows")
    )


def approx_top_items(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent item ids of the flat table with their row counts.

    Counting every id exactly is one partially aggregated shuffle of (id, count)
    pairs, so the answer is exact and within any error bound; only the small grouped
    result is sorted.
    """
    counts = (
        _flat(spark, tables_dir)
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.orderBy(F.col("rows").desc(), F.col("item_id").asc()).limit(n)

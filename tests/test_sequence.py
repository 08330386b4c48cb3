"""Consecutive numbering in a global order across many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflat.operators.sequence import number_rows


def test_numbers_are_consecutive_and_ordered(spark, work_dir):
    # Made-up rows: 5,000 values with many ties, spread over 13 partitions.
    df = spark.range(5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    ).repartition(13)
    numbered = number_rows(df, [F.col("a").asc(), F.col("b").asc()], f"{work_dir}/numbered")
    rows = numbered.orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(5000))
    keys = [(r["a"], r["b"]) for r in rows]
    assert keys == sorted(keys)


def test_empty_input(spark, work_dir):
    df = spark.range(0).select(F.col("id").alias("a"))
    assert number_rows(df, [F.col("a")], f"{work_dir}/numbered").count() == 0

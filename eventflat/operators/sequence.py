"""Consecutive row numbers in a global order, without a single-partition window.

A window with no partitioning would pull every row into one task.  Instead the rows
are range-partitioned and sorted by the order, written once (so the numbering is
fixed even if a task is retried), and numbered as ``offset of partition + position
inside it``.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1
_P = "__eventflat_seq_"


def number_rows(df: DataFrame, order: list[Column], staging_dir: str, name: str = "row_no") -> DataFrame:
    """``df`` plus a 0-based ``name`` column giving each row's position in ``order``.

    Rows that tie on every order column get consecutive numbers in an arbitrary but
    fixed order.  ``staging_dir`` is a fresh folder on the shared file system.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(f"{_P}part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))).alias(f"{_P}local"),
    )
    tagged.write.parquet(staging_dir)
    stored = spark.read.parquet(staging_dir)
    counts = sorted(
        (row[0], row[1])
        for row in stored.groupBy(f"{_P}part").agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets, f"`{_P}part` int, `{_P}offset` long")
    # One row per partition: its size is bounded by the partition count, not the data.
    numbered = stored.join(F.broadcast(offset_df), f"{_P}part")
    return numbered.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(f"{_P}offset") + F.col(f"{_P}local")).alias(name),
    )

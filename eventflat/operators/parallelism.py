"""Spread CPU-heavy stages over every core when the input arrives in too few splits.

A large table scans into far more splits than there are cores, and then nothing is
done here.  A small input (one file with one row group, or a tiny micro-batch) scans
into a single split; decoding or flattening it would then run in one task while the
other cores idle, so it is dealt round-robin across the default parallelism first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df``, repartitioned round-robin when it has fewer partitions than cores."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

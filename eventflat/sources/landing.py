"""A landing folder of queued deliveries, read as a stream.

A queue consumer appends each poll of deliveries as Parquet files to a landing
folder; Structured Streaming's file source then hands the new files to the ingest in
micro-batches and records in its checkpoint which files are done.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.model import DELIVERY_SCHEMA


def land_deliveries(deliveries: DataFrame, landing_dir: str, files: int | None = None) -> None:
    """Append deliveries to ``landing_dir`` as Parquet files, each a slice of the arrival order.

    By default there are as many files as the size needs; ``files`` fixes their number.
    """
    order = [F.col("received_at"), F.col("message_id")]
    rows = deliveries.select(*[F.col(f.name) for f in DELIVERY_SCHEMA.fields])
    placed = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    placed.sortWithinPartitions(*order).write.mode("append").parquet(landing_dir)


def polls_in_order(deliveries: DataFrame, polls: int) -> Iterator[DataFrame]:
    """``deliveries`` in ``polls`` slices of about equal size, oldest first; rows without a time come last.

    The file source orders files by modification time, which says nothing about files written in
    parallel.  Landing and ingesting one slice before the next keeps the arrival order.
    """
    at = F.col("received_at")
    times = deliveries.select(F.unix_micros(at).alias("at"))
    cuts = times.approxQuantile("at", [i / polls for i in range(1, polls)], 0.01)
    edges = [F.timestamp_micros(F.lit(int(c))) for c in sorted(set(cuts))]
    for low, high in pairwise([None, *edges, None]):
        later = F.lit(True) if low is None else at > low
        yield deliveries.where(later & (at <= high) if high is not None else later | at.isNull())


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries of a landing folder as a streaming DataFrame.

    ``files_per_batch`` bounds each micro-batch; by default a trigger takes every new
    file.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)

"""Latest-wins upserts with a growing schema.

Parquet has no row-level merge, so an upsert rewrites the table: stored and incoming
rows are stacked by column name and, per key, the row with the latest instant wins.
Ties go to the incoming side, then to a hash of the row, so the result never depends
on partitioning or retry order and replaying a batch changes nothing.

The rank-then-filter shape lets Spark place a ``WindowGroupLimit`` before the shuffle,
so each key ships at most one candidate per side per partition.  Keys here are message
and flat row ids, which are near-unique, so no key can hold a large share of rows.

All rows of a key meet, whatever the sizes: keys repeated in the stored table collapse to one row, and so do
null keys.  A stored table that is bucketed by the key is read in place; only the incoming rows are
shuffled, into as many partitions as it has buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import parse_instant

_P = "__eventflat_up_"


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
) -> DataFrame:
    """Keep one row per key: the first in ``order`` (a list of sort columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(f"{_P}rn", F.row_number().over(window))
    return ranked.filter(F.col(f"{_P}rn") == 1).drop(f"{_P}rn")


def union_evolving(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on either side are null there.

    Column order is ``existing``'s, then the columns only ``incoming`` has.
    """
    return existing.unionByName(incoming, allowMissingColumns=True)


def newest_per_key(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: str,
    instant: str,
    tie: Callable[[DataFrame], Column],
    source: str,
    buckets: int | None = None,
) -> DataFrame:
    """One row for each key of both frames: the latest ``instant``, then the incoming one, then the greater ``tie``,
    an expression made for either frame.

    Adds the column ``source``: 0 for incoming rows, 1 for stored ones.  Null instants lose.  Null keys count as one key.

    ``buckets`` tells that ``stored`` is bucketed by ``key``, and how.  Each side then picks its own best rows and the two are
    joined bucket by bucket, so stored rows stay where they are.  Only stored rows without a key, which don't join, move to the
    incoming side.
    """
    def best(df: DataFrame, last: Column) -> DataFrame:
        return latest_per_key(df, key, [F.col(instant).desc_nulls_last(), F.col(source).asc(), last.desc()])

    arrived = tie(incoming)
    incoming = incoming.withColumn(source, F.lit(0))
    if stored is None:
        return best(incoming, arrived)
    kept = tie(stored)
    either = F.when(F.col(source) == 0, arrived).otherwise(kept)
    stored = stored.withColumn(source, F.lit(1))
    if not buckets:
        return best(union_evolving(stored, incoming), either)
    arriving = union_evolving(stored.where(F.col(key).isNull()), incoming)

    def packed(df: DataFrame, last: Column, name: str) -> DataFrame:
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in arriving.schema if f.name not in df.columns]
        return best(df, last).select(F.col(key).alias(f"{name}_key"), F.struct("*", *missing).alias(name))

    old = packed(stored.where(F.col(key).isNotNull()), kept, f"{_P}old")
    new = packed(arriving.repartition(buckets, key), either, f"{_P}new")
    joined = old.join(new, F.col(f"{_P}old_key") == F.col(f"{_P}new_key"), "full_outer")
    old_row, new_row = F.col(f"{_P}old"), F.col(f"{_P}new")
    newer = F.coalesce(old_row[instant] > new_row[instant], old_row[instant].isNotNull())
    row = F.when(new_row.isNull() | (old_row.isNotNull() & newer), old_row).otherwise(new_row)
    return joined.select(row.alias(f"{_P}row")).select(f"{_P}row.*")


def merge_latest(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: str,
    instant: Column | str,
    existing_instant: Column | str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by ``key``; the latest instant wins.

    ``instant`` orders incoming rows (a timestamp column or expression);
    ``existing_instant`` orders stored rows and defaults to parsing their ISO 8601
    ``received_at`` text.  Null instants lose.  At equal instants the incoming row wins,
    then the row with the larger hash.  A winning row replaces the whole stored row,
    nulls included; stored keys absent from ``incoming`` stay as they are.  ``buckets`` tells that
    ``existing`` is bucketed by ``key``, and how.
    """

    def staged(df: DataFrame, at: Column | str) -> DataFrame:
        return df.withColumn(f"{_P}ts", F.col(at) if isinstance(at, str) else at)

    def row_hash(df: DataFrame) -> Column:
        return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if not c.startswith(_P)])

    if existing is not None:
        existing = staged(existing, parse_instant(F.col("received_at")) if existing_instant is None else existing_instant)
    winners = newest_per_key(existing, staged(incoming, instant), key, f"{_P}ts", row_hash, f"{_P}src", buckets)
    return winners.select(*[F.col(f"`{c}`") for c in winners.columns if not c.startswith(_P)])

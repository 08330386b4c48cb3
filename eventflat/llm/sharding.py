"""A uniform shuffle of a table into shards of exactly equal row counts.

Source parts are small groups of rows chosen by hash.  How many rows each part sends to each
shard is drawn beforehand, from the distribution that a uniform permutation of all rows would give
(multivariate hypergeometric).  Each part then permutes its rows and deals them out by these
counts, and each shard permutes what it received.  No step sorts the whole table or a whole
shard, and shard sizes are exact.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, lgamma
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
#: Rows that one task permutes at a time, on average.
PART_ROWS = 20_000
ROW_BYTES = 16


def draw_hypergeometric(random: Random, marked: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` rows taken from ``total`` are among the ``marked`` ones.

    Inverts the distribution outwards from its mode, so the time is that of a few standard
    deviations, whatever the table's size.
    """
    low, high = max(0, drawn - (total - marked)), min(marked, drawn)
    mode = min(high, max(low, (marked + 1) * (drawn + 1) // (total + 2)))

    def choices(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    up = down = exp(choices(marked, mode) + choices(total - marked, drawn - mode) - choices(total, drawn))
    left, above, below = random.random() - up, mode, mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (marked - above) * (drawn - above) / ((above + 1) * (total - marked - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (total - marked - drawn + below) / ((marked - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
        if up + down < 1e-300:
            break
    return mode


def communication_matrix(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each part to each shard: row sums are ``parts``, column sums are equal or one apart."""
    random = Random(seed)
    total = sum(parts)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for size in parts:
        sent, open_room, left = [], sum(room), size
        for i, marked in enumerate(room):
            n = draw_hypergeometric(random, marked, open_room, left) if left else 0
            sent.append(n)
            open_room -= marked
            left -= n
            room[i] -= n
        matrix.append(sent)
    return matrix


def _unit(seed: int, *columns: Column) -> Column:
    """A number from 0 up to 1 that depends on the seed and the row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    ``keys`` are the columns that tell rows apart; rows equal in all of them are
    interchangeable.  The same rows, keys and seed give the same result.  Null keys and an
    empty table are fine.  Columns of ``df`` named shard or slot are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    # Packed, the rows' own columns can have any names.
    df = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_given"))
    by = [F.col("_given").getField(k) for k in keys]
    n_parts = 1 + df.count() // PART_ROWS
    rows = df.withColumns(
        {"_part": F.floor(_unit(seed, *by) * n_parts).cast("int"), "_hash": F.xxhash64(F.lit(seed + 1), *by)}
    )
    # One count for each part reaches the driver.
    sizes = sorted(tuple(r) for r in rows.groupBy("_part").count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    bounds = spark.createDataFrame(
        [(part, list(accumulate(sent))) for (part, _), sent in zip(sizes, matrix, strict=True)],
        "_part int, _bounds array<long>",
    )
    # Copies of a row are numbered, so that they part like other rows.
    copy = F.row_number().over(Window.partitionBy("_part", "_hash").orderBy(*by))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_first", *by))
    dealt = (
        rows.repartition("_part")
        .withColumn("_copy", copy)
        .withColumn("_first", F.xxhash64("_hash", "_copy"))
        .withColumn("_second", _unit(seed + 2, F.col("_hash"), F.col("_copy")))
        .withColumn("_place", place)
        .join(F.broadcast(bounds), "_part")
        .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_place"))))
        .withColumn("_block", F.floor(F.col("_second") * (1 + n_parts // shards)).cast("int"))
    )
    blocks = dealt.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_second", *by))
    # As many rows as there are blocks of PART_ROWS rows, and at least one for each shard.
    return (
        dealt.withColumn("_within", within)
        .join(F.broadcast(starts), ["shard", "_block"])
        .select("_given.*", "shard", (F.col("_start") + F.col("_within") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

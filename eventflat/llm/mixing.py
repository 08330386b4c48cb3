"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words.  Whole epochs of the source come first.  For the rest of the
budget, each document draws an exponential key divided by its quality weight, and the
documents with the least keys are taken until their words fill it, so better
documents are likelier.  The last one is taken whole or not at all, whichever comes nearer to the budget.  Prefix sums run over blocks of neighbouring keys, never over a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.llm.components import broadcast_if_small, stored
from eventflat.llm.text_arrays import row_key

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words in the mix for each word of the input, and the most copies of any source.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.1 for text of symbols and digits alone to 1 for plain prose."""
    plain = F.length(F.translate(text, "#$%&*|!<>{}[]=_~^@/\\0123456789", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(1.0)))


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words the mix takes of each.

    Weights go to sources in code-point order, null last, and repeat.  A target stops at
    ``most`` times the source; the excess is shared again by weight.  That is one
    level: each target is weight times level or its limit, and sources reach their limits in order of
    limit per weight, so running sums in this order find the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    limited = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    # Taking a wrong number of sources as full gives a lower level, so the highest is the right one.
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(row, doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``size`` is the document's words and ``taken`` how many of them the mix takes, repeats
    counted, always in whole copies.  A source misses its target by half a document at most.  The result depends on rows and seed alone.  Null sources are one source; null
    and empty texts have size 0 and are never taken.  Other columns are ignored.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1) / F.lit(float(1 << 53) + 1)
    rows = stored(
        docs.select(
            row_key().alias("row"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            (-F.log(draw) / quality_weight(F.col("text"))).alias("key"),
        ),
        "mix",
    )
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    n_blocks = 1 + rows.count() // BLOCK_ROWS
    rows = rows.withColumn("block", F.floor((1 - F.exp(-F.col("key"))) * n_blocks))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("source").alias("s"), F.col("block").alias("b"), F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("start")
    ).join(sources, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    order = Window.partitionBy("source", "block").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("through", F.sum("size").over(order)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))
    )
    target = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    room = target - epochs * F.col("source_size") - (F.col("start") + F.col("through") - F.col("size"))
    taken = F.col("size") * (epochs + F.when(2 * room >= F.col("size"), 1).otherwise(0))
    return placed.select("row", "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, always whole.

    Rows that repeat both doc_id and text are taken alike.
    """
    taken = mix_sources(docs, seed).where("taken > 0").groupBy("row").agg(F.max(F.expr("taken div size")).alias("copies"))
    taken = broadcast_if_small(stored(taken, "taken"))
    # Packed, the documents' own columns can have any names.
    rows = docs.select(row_key().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(taken, "row").select("given", copies).select("given.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row")

"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.session import new_work_dir
from eventflat.sources import fs

# Folders that ``stored`` wrote in this process and that are still there.
_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Remove what ``stored`` wrote in this process.  For callers that have written all results which depend on it."""
    while _written:
        fs.delete_own(spark, _written.pop())


def broadcast_if_small(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcast if it is counted to have at most ``limit`` rows.

    For narrow tables that are joined with whole texts: below the limit, the texts needn't move.
    Beyond it, the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the least of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Large-star and small-star alternate until the edges no longer change; they are then one
    star for each component.  Minima are aggregated before they are joined, so a node
    with very many neighbours is never gathered in one row.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(_small_star(_large_star(edges)), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()

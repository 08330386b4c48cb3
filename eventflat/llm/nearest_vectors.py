"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then assigns every vector to one of its leaves.  A query visits leaves
best bin first: a priority queue holds the nodes seen so far, and the nearest is opened next.  How
many leaves are enough is measured: for some vectors the true neighbours are found by comparing them with all
rows, and visits are widened until the wanted share of these lies in visited leaves.

Equal vectors are equally near, so ties by id need only the least ids of each group of copies, and
queries with equal vectors are searched once.  That is exact, and no group of copies fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.llm.components import stored

NEIGHBOURS = 5
QUERY_EVERY = 50
RECALL = 0.96
#: Vectors the tree is fitted on, and vectors its visits are calibrated with, at most about so many.
FIT_ROWS = 20_000
CALIBRATION_ROWS = 300
BRANCHES = 8
#: A node of the tree is split while it holds more than this share of the sample.
LEAF_SHARE = 1 / 32
LEAST_LEAF = 16
#: Vectors and queries that one task compares at a time; larger leaves are cut into blocks.
BLOCK_ROWS = 200_000
PRODUCT_CELLS = 4_000_000


class Tree(NamedTuple):
    """Centres of all nodes, the children of each (none: a leaf), and each leaf's number (-1: no leaf). Node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres * centres).sum(1) / 2, axis=1)


def fit_tree(points: np.ndarray, seed: int = 1, rounds: int = 8) -> Tree:
    """Split the points by k-means, and each part again, until no part is large."""
    random = np.random.default_rng(seed)
    limit = max(LEAST_LEAF, int(len(points) * LEAF_SHARE))
    centres, children, waiting = [points.mean(0)], [[]], [(0, points)]
    while waiting:
        node, own = waiting.pop()
        if len(own) <= limit:
            continue
        means = own[random.choice(len(own), min(BRANCHES, len(own)), replace=False)]
        for _ in range(rounds):
            part = _nearest(own, means)
            means = np.stack([own[part == p].mean(0) for p in np.unique(part)])
        part = _nearest(own, means)
        filled = np.unique(part)
        if len(filled) < 2:
            continue
        for p in filled:
            children[node].append(len(centres))
            waiting.append((len(centres), own[part == p]))
            centres.append(means[p])
            children.append([])
    is_leaf = np.array([not c for c in children])
    return Tree(np.stack(centres), children, np.where(is_leaf, np.cumsum(is_leaf) - 1, -1))


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of each point, going down by the nearest centre."""
    node = np.zeros(len(points), int)
    for parent, below in enumerate(tree.children):  # parents come before their children
        if below:
            here = np.flatnonzero(node == parent)
            if len(here):
                node[here] = np.array(below)[_nearest(points[here], tree.centres[below])]
    return tree.leaf[node]


def leaves_in_order(tree: Tree, points: np.ndarray, visits: int) -> np.ndarray:
    """The first ``visits`` leaves of each point, best bin first."""
    distance = (tree.centres * tree.centres).sum(1) - 2 * (points @ tree.centres.T)
    order = np.empty((len(points), visits), np.int64)
    for row, far in enumerate(distance.tolist()):
        queue, found = [(far[0], 0)], 0
        while found < visits:
            node = heappop(queue)[1]
            if tree.leaf[node] >= 0:
                order[row, found] = tree.leaf[node]
                found += 1
            for child in tree.children[node]:
                heappush(queue, (far[child], child))
    return order


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, rows, cosines) of the ``k`` nearest vectors of each query, ties to the smaller id."""
    step = max(1, PRODUCT_CELLS // max(1, len(vectors)))
    norms, units = np.linalg.norm(vectors, axis=1), unit(vectors)
    for first in range(0, len(queries), step):
        some = queries[first : first + step]
        near = unit(some) @ units.T
        if len(vectors) > k:
            least = np.partition(near, len(vectors) - k, axis=1)[:, len(vectors) - k]
            query, row = np.nonzero(near >= least[:, None] - 1e-9)
        else:
            query, row = (x.ravel() for x in np.indices(near.shape))
        # The product above depends on how rows are blocked in its last bits; this sum does not.
        cosine = (some[query] * vectors[row]).sum(1) / (np.linalg.norm(some, axis=1)[query] * norms[row]) + 0.0
        order = np.lexsort((ids[row], -cosine, query))
        ends = np.searchsorted(query[order], np.arange(len(some) + 1))
        for i in range(len(some)):
            chosen = order[ends[i] : min(ends[i] + k, ends[i + 1])]
            yield first + i, row[chosen], cosine[chosen]


def _matrix(column) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    values = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(values).astype(np.float64)


def _usable(v: Column) -> Column:
    """Has values, all of them finite and not all zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)


def _calibrated_visits(points: DataFrame, tree: Tree, sample: np.ndarray, k: int, recall: float) -> int:
    """The least number of leaves that hold the wanted share of the sample's true neighbours."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, int))] * len(sample)
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for query, rows, near in best_matches(sample, vectors, np.arange(len(vectors)), k + 1):
                near, leaves = np.concatenate((best[query][0], near)), np.concatenate((best[query][1], leaf[rows]))
                keep = np.argsort(-near, kind="stable")[: k + 1]
                best[query] = near[keep], leaves[keep]
        sizes = [len(near) for near, _ in best]
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(sample)), sizes),
            "near": np.concatenate([near for near, _ in best]),
            "leaf": np.concatenate([leaves for _, leaves in best]).astype(np.int64),
        })

    found = points.select("leaf", "vector").mapInArrow(exact, "query long, near double, leaf long")
    nearest = Window.partitionBy("query").orderBy(F.desc("near"))
    # The nearest of all is the sampled vector itself.
    true = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n").between(2, k + 1)).select("query", "leaf").toPandas()
    leaves = int(tree.leaf.max()) + 1
    if true.empty:
        return leaves
    order = leaves_in_order(tree, unit(sample), leaves)
    needed = (order[true["query"]] == true["leaf"].to_numpy()[:, None]).argmax(1) + 1
    return int(np.quantile(needed, recall, method="higher"))


def nearest_vectors(
    table: DataFrame,
    queries: Column,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows nearest to each row where ``queries`` holds, by cosine.

    ``table`` has vec_id and embedding; its embeddings have one length.  Rows without an id take no part, nor do embeddings that are
    null, empty or zero, or hold a null or a value that isn't finite.  Ties go to the smaller vec_id.  A row is never its own neighbour.
    Fewer candidates than ``k`` are all returned; an empty table gives no rows.  Other columns are dropped.
    """
    spark = table.sparkSession
    rows = table.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("vector"),
        # 128 bits name a vector, so that its copies meet without being compared.
        F.xxhash64("embedding").alias("a"),
        F.xxhash64(F.lit(1), "embedding").alias("b"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    copies = Window.partitionBy("a", "b").orderBy("vec_id")
    points = stored(
        rows.drop("asks").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors"
    )
    firsts = points.where("copy = 1")
    total = firsts.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    # Hashes are uniform, so the least ones are a random sample that doesn't depend on partitions.
    part = firsts.where(F.col("a") <= int(-(2**63) + min(1.0, FIT_ROWS / total) * (2**64 - 1025)))
    sampled = part.orderBy("a", "b").limit(2 * FIT_ROWS).select("vector").toPandas()
    sample = _matrix((sampled if len(sampled) else firsts.select("vector").limit(1).toPandas())["vector"])
    tree = fit_tree(unit(sample))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaf_of(tree, unit(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    kind = points.schema["vector"].dataType.simpleString()
    placed = points.select("vec_id", "vector", "copy").mapInArrow(assign, f"leaf long, vec_id long, vector {kind}, copy int")
    visits = _calibrated_visits(placed.where("copy = 1"), tree, sample[:CALIBRATION_ROWS], k, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = leaves_in_order(tree, unit(_matrix(batch.column("vector"))), visits)
                leaves = pa.ListArray.from_arrays(np.arange(0, order.size + 1, visits, dtype=np.int32), order.ravel())
                yield pa.RecordBatch.from_arrays([leaves, *batch.columns], ["leaves", *batch.schema.names])

    asked = rows.where("asks").select("vec_id", "a", "b", "vector")
    searched = asked.groupBy("a", "b").agg(F.first("vector").alias("vector"))
    routes = searched.mapInArrow(visit, f"leaves array<long>, a long, b long, vector {kind}")
    routes = routes.select(F.explode("leaves").alias("leaf"), "a", "b", "vector")
    # One row for each leaf; a leaf with more than ``block_rows`` vectors or queries is compared block by block.
    sizes = placed.groupBy("leaf").count().collect()
    busy = {leaf: 1 + n // block_rows for leaf, n in routes.groupBy("leaf").count().collect()}
    grid = spark.createDataFrame(
        [(leaf, 1 + n // block_rows, busy[leaf]) for leaf, n in sizes if leaf in busy],
        "leaf long, blocks int, query_blocks int",
    )

    def cells(df: DataFrame, own: str, other: str, name: str, other_name: str, *key: str) -> DataFrame:
        """Each row once for every block of the other side."""
        return (
            df.join(F.broadcast(grid), "leaf")
            .withColumn(name, F.pmod(F.xxhash64(*key), F.col(own)).cast("int"))
            .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("blocks", "query_blocks")
        )

    left = cells(routes, "query_blocks", "blocks", "query_block", "block", "a", "b")
    right = cells(placed, "blocks", "query_blocks", "block", "query_block", "vec_id")

    def search(asking: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(near):
            ids = near["vec_id"].to_numpy()
            a, b = asking["a"].to_numpy(), asking["b"].to_numpy()
            for query, chosen, score in best_matches(_matrix(asking["vector"]), _matrix(near["vector"]), ids, k + 1):
                found.append((a[query], b[query], ids[chosen], score))
        return pd.DataFrame(found, columns=["a", "b", "ids", "scores"])

    keys = ["leaf", "block", "query_block"]
    matches = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(search, "a long, b long, ids array<long>, scores array<double>")
    )
    # At most k + 1 matches from each visited leaf, in order: larger scores, then smaller ids.
    pairs = F.arrays_zip((F.transform("scores", lambda s: -s)).alias("far"), F.col("ids").alias("id"))
    merged = matches.select("a", "b", pairs.alias("pairs")).groupBy("a", "b").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("pairs"))), 1, k + 1).alias("pairs")
    )
    others = F.slice(F.filter("pairs", lambda p: p["id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "a", "b")
        .join(merged, ["a", "b"])
        .select("query_id", F.posexplode(others).alias("place", "pair"))
        .select(
            "query_id",
            (F.col("place") + 1).cast("int").alias("rank"),
            F.col("pair.id").alias("vec_id"),
            (-F.col("pair.far")).alias("score"),
        )
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)

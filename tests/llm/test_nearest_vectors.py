"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventflat.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def brute(rows, k):
    """{(query, rank): (id, cosine)} over all usable rows."""
    usable = [(i, np.array(v, np.float64)) for i, v in rows]
    found = {}
    for q, x in usable:
        if q % 10 == 0:
            near = [(-(x @ y) / (np.linalg.norm(x) * np.linalg.norm(y)), i) for i, y in usable if i != q]
            near = sorted((round(s, 12), i) for s, i in near)
            found |= {(q, r): (i, -s) for r, (s, i) in enumerate(near[:k], 1)}
    return found


def search(spark, rows, k=3, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k, **options).collect()
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}


def test_copies_ties_and_unusable_rows(spark):
    good = [(i, [1.0, 0.0, 0.0]) for i in range(25)] + [(30, [0.0, 2.0, 0.0]), (31, [0.0, 0.0, 1.0]), (40, [1.0, 1.0, 0.5])]
    odd = [(50, None), (60, [0.0, 0.0, 0.0]), (70, [1.0, None, 0.0]), (80, [float("nan"), 1.0, 1.0]), (90, [float("inf"), 0.0, 0.0]), (None, [1.0, 0.0, 0.0]), (100, [])]
    found, want = search(spark, good + odd), brute(good, 3)
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(found[k][1] - want[k][1]) < 1e-12 for k in want)


def test_few_and_no_rows(spark):
    assert search(spark, [(0, [1.0, 0.0])]) == {}
    assert {k: v[0] for k, v in search(spark, [(0, [1.0, 0.0]), (3, [0.0, 1.0])]).items()} == {(0, 1): 3}
    assert search(spark, [(1, None)]) == {}


def test_recall_and_blocks(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random.normal(size=16) * 0.6).astype(np.float32).tolist()) for i in range(1500)]
    want, found = brute(rows, 3), search(spark, rows, block_rows=20)
    assert found.keys() == want.keys()
    assert sum(found[k] [0] == want[k][0] for k in want) >= 0.9 * len(want)
    assert found == search(spark, rows)

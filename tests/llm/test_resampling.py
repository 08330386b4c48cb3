"""Importance resampling against a plain count of n-grams, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventflat.llm.resampling import draw_documents, gram_buckets, importance_ranks, slices

TEXTS = ["The cat sat. On the mat!", None, "", "...", "É été Ünder 12x A_B", "the cat\x00the cat the", "mat " * 30, "cat mat " * 20]
TARGETS = ["The cat and the mat", None, "A cat"]


def grams(text, n):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


def expected(ids, n, buckets, percent, least_words):
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    s = Counter(bucket(g) for t in TEXTS for g in grams(t, n)[1])
    t = Counter(bucket(g) for x in TARGETS for g in grams(x, n)[1])
    top, low = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = {}
    for i, text in zip(ids, TEXTS):
        words, found = grams(text, n)
        gains = [math.floor(1000 * math.log((t[b] + 1) * top / ((s[b] + 1) * low))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    fit = sorted((i for i in ids if rows[i][4] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("n, buckets, percent, least_words", [(1, 10_000, 50, 3), (3, 97, 100, 1)])
def test_same_as_plain_count(spark, n, buckets, percent, least_words):
    ids = list(range(len(TEXTS)))
    docs = spark.createDataFrame(list(zip(ids, TEXTS, ids)), "doc_id long, text string, score long").repartition(3)
    targets = spark.createDataFrame([(t,) for t in TARGETS], "text string")
    options = {"words": n, "buckets": buckets, "percent": percent, "least_words": least_words}
    found = {r["doc_id"]: tuple(r)[1:] for r in importance_ranks(docs, targets, **options).collect()}
    want = expected(ids, n, buckets, percent, least_words)
    assert found == want
    drawn = draw_documents(docs, targets, **options)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, r in want.items() if r[3]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance_ranks(docs, docs).count() == 0


@pytest.mark.parametrize("n", [1, 2, 4])
def test_long_texts_are_cut_without_loss(n):
    text = " ".join(f"w{i % 37} Été" for i in range(900)) + "!"

    def counted(limit):
        buckets, words = np.zeros(101, np.int64), 0
        for _, repeats, pieces in slices(pa.array([text, None, "end"]), n, limit):
            _, found, counts = gram_buckets(pieces, repeats, n, 101)
            buckets += np.bincount(found, minlength=101)
            words += counts.sum()
        return words, buckets.tolist()

    assert counted(100) == counted(1 << 20)
    assert counted(100)[0] == 1801

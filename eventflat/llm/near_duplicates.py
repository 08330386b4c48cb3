"""Near-duplicate documents by MinHash.

A document is the set of its distinct five-word shingles.  Documents are linked when the
sets' Jaccard similarity is 0.75 or more; a connected group of linked documents is one
component.  The steps:

1. One pass over the texts gives each document its set's size and digest, a signature
   of universal-hash minima, and the hashes of the signature's bands.  Equal sets
   are one node from here on, however many copies there are.
2. In each bucket of equal bands, members are compared with the bucket's least node by
   signature.  Those alike at all form coarse clusters (connected components).
3. Inside a cluster, full shingle sets are compared in blocks of bounded size.  A block
   returns only the links that join groups it hasn't joined yet, so a large group of
   near copies yields about one link for each document.
4. Connected components over the confirmed links give the result.

With 50 bands of 6 minima, two documents at the threshold share no bucket in about one case
in 20,000; more alike documents are missed far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.components import broadcast_if_small, components, stored
from eventflat.llm.text_arrays import BLANK, LOWER, PrefixHash, mix, slabs, words

SHINGLE_WORDS = 5
BANDS, ROWS = 50, 6
#: A pair this alike by signature goes to the exact comparison; true links estimate well above it.
COARSE_SIMILARITY = 0.4
BLOCK_DOCUMENTS = 512

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_PLACES = _rng.integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, offsets in slabs(texts):
        data = LOWER[data]
        starts, ends, first = words(data, offsets, BLANK)
        hashes = PrefixHash(data).ranges(starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if a == b:
                yield hashes[:0]
                continue
            size = min(SHINGLE_WORDS, b - a)
            total = np.full(b - a - size + 1, size, np.uint64)
            for i in range(size):
                total += hashes[a + i : b - size + 1 + i] * _PLACES[i]
            yield np.unique(mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(least, (_FACTORS * values[i : i + 1024] + _SHIFTS).min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_places = mix(np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    band_names = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        sizes, digests, signatures, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), signatures.append(None), bands.append(None)
                continue
            places = mix(shingles + np.uint64(1))
            digests.append(np.array([places.sum(), (places * shingles).sum()], np.uint64).tobytes())
            minima = signature(shingles)
            signatures.append(mix(minima.astype(np.uint64)).astype(np.uint8).tobytes())
            rows = minima.reshape(BANDS, ROWS).astype(np.uint64)
            bands.append(mix((mix(rows + np.uint64(1)) * band_places).sum(axis=1) + band_names).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest", "signature", "bands"],
        )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree in enough places."""
    for batch in batches:
        n = batch.num_rows
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(n, BANDS * ROWS) for c in ("sa", "sb")
        )
        close = (left == right).mean(axis=1) >= COARSE_SIMILARITY
        yield batch.select(["a", "b"]).filter(pa.array(close))


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between documents of a block; each joins two groups not yet joined."""
    ids = group["doc_id"].to_numpy()
    sets = list(shingle_sets(pa.array(group["text"], pa.string())))
    filled = [i for i, s in enumerate(sets) if len(s)]
    ids, sets = ids[filled], [sets[i] for i in filled]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64) if sets else sizes
    if len(sets) < 2:
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    member = np.zeros(codes.max() + 1, np.int32)
    label = np.arange(len(sets))
    found = []
    for i in range(len(sets) - 1):
        own = codes[starts[i] : starts[i] + sizes[i]]
        member[own] = 1
        after = starts[i + 1]
        common = np.add.reduceat(member[codes[after:]], starts[i + 1 :] - after)
        member[own] = 0
        near = i + 1 + np.flatnonzero(100 * common >= 75 * (sizes[i] + sizes[i + 1 :] - common))
        near = near[label[near] != label[i]]
        for old, j in zip(*np.unique(label[near], return_index=True), strict=True):
            found.append((ids[i], ids[near[j]]))
            label[label == old] = label[i]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that links reach, the document's own included;
    ``kept`` marks that document.  A text without words, or null, is linked with
    nothing.  A row without doc_id gets a null component, has no part in links and is kept.
    Rows that repeat one doc_id are one document.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        docs.mapInArrow(
            _sketch, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
        ),
        "sketches",
    )
    members = sketches.where("doc_id is not null and digest is not null")
    nodes = members.groupBy("digest").agg(F.min("doc_id").alias("node"))
    distinct = members.join(nodes, "digest").where("doc_id = node")
    bands = distinct.select("node", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    pairs = bands.join(leaders.select("band", "leader"), "band").where("node != leader").select("leader", "node").distinct()
    signs = distinct.select("node", "signature")
    signed = pairs.join(signs, "node").join(
        signs.select(F.col("node").alias("leader"), F.col("signature").alias("other")), "leader"
    )
    coarse = components(
        signed.select(
            F.col("leader").alias("a"), F.col("node").alias("b"), F.col("other").alias("sa"), F.col("signature").alias("sb")
        ).mapInArrow(_alike, "a long, b long")
    )
    blocks = coarse.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    placed = coarse.join(blocks, "component").select(
        F.col("node").alias("doc_id"),
        "component",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("n_blocks") - 1),
                lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")),
            )
        ).alias("block"),
    )
    links = (
        docs.join(broadcast_if_small(placed), "doc_id")
        .groupBy("component", "block")
        .applyInPandas(lambda group: _links(group), "a long, b long")
    )
    linked = components(links)
    result = (
        sketches.join(nodes, "digest", "left")
        .join(linked, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates; rows without doc_id all stay."""
    keep = stored(near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct(), "kept")
    one = docs.join(broadcast_if_small(keep), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

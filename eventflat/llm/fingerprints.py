"""Document fingerprints by winnowing.

Every 12-byte string of a text is hashed.  In each window of 40 neighbouring hashes the
least is selected, the rightmost of equals, together with its position.  Two texts that share
any 51 bytes in a row share a selected hash, and equal texts select the same ones.
"""

from __future__ import annotations

from binascii import b2a_base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.text_arrays import PrefixHash, slabs, sliding_minimum

GRAM, WIDTH = 12, 40
_LOW = np.uint64(0xFFFFFFFF)


def winnow(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, byte positions) selected from each text.

    A text with fewer hashes than a window has one selected, a text shorter than a gram is
    one gram, and an empty or null text has none.
    """
    for _, data, offsets in slabs(texts):
        prefix = PrefixHash(data)
        hashes = prefix.windows(GRAM)
        ranked = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
        least = sliding_minimum(ranked, WIDTH) if len(ranked) >= WIDTH else ranked[:0]
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            grams = b - a - GRAM + 1
            if grams < 1:
                whole = prefix.ranges(np.array([a]), np.array([b])) if b > a else hashes[:0]
                yield (whole >> np.uint64(32)).astype(np.uint32), np.zeros(len(whole), np.int64)
                continue
            chosen = least[a : a + grams - WIDTH + 1] if grams >= WIDTH else ranked[a : a + grams].min(keepdims=True)
            chosen = chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))]
            yield (chosen >> np.uint64(32)).astype(np.uint32), (_LOW - (chosen & _LOW)).astype(np.int64) - a


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; two empty fingerprints are alike."""
    left, right = np.unique(left), np.unique(right)
    common = len(np.intersect1d(left, right, assume_unique=True))
    total = len(left) + len(right) - common
    return common / total if total else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, hashes, positions) for every row of ``docs`` (doc_id, text); a null text has empty lists."""

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(winnow(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                    pa.array([p for _, p in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "hashes", "positions"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        selected, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, hashes array<long>, positions array<long>"
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows (block, guest, doc_id, tie, text), placed so that each document's successor follows it.

    The order is descending doc_id, with null last and repeated ids by the hash of their text; the first
    document follows the last.  Blocks are ranges of ids.  Each block's first row is also
    sent to the block before, as a guest, so no task needs more than its own block.
    """
    spark = docs.sparkSession
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks)
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<long>")
    block = F.size(F.filter(bounds, lambda c: c >= F.coalesce("doc_id", F.lit(-(1 << 63)))))
    rows = docs.select(
        block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text"
    )
    # One row for each block reaches the driver.
    heads = sorted(tuple(r) for r in rows.groupBy("block").agg(F.max(F.struct("doc_id", "tie"))).collect())
    before = [h[0] for h in heads[-1:] + heads[:-1]]
    firsts = spark.createDataFrame(
        [(b, h[1][0], h[1][1], p) for h, b, p in zip(heads, [h[0] for h in heads], before, strict=True)],
        "head_block int, head_id long, head_tie long, previous int",
    )
    is_head = (
        (F.col("block") == F.col("head_block"))
        & F.col("doc_id").eqNullSafe(F.col("head_id"))
        & (F.col("tie") == F.col("head_tie"))
    )
    own = F.struct(F.col("block"), F.lit(False).alias("guest"))
    lent = F.struct(F.col("previous").alias("block"), F.lit(True).alias("guest"))
    places = F.when(F.col("previous").isNull(), F.array(own)).otherwise(F.array(own, lent))
    return (
        rows.join(F.broadcast(firsts), is_head, "left")
        .select(F.explode(places).alias("place"), "doc_id", "tie", "text")
        .select("place.block", "place.guest", "doc_id", "tie", "text")
        .repartition(n_blocks, "block")
        .sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), F.desc("tie"))
    )


def _as_text(hashes: np.ndarray) -> str:
    return b2a_base64(hashes.tobytes(), newline=False).decode()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's fingerprint beside those of its edited text and of its successor."""
    names = ["doc_id", "text", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
    last: tuple | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            prints = [h for h, _ in winnow(part.column("text"))]
            texts = [t or "" for t in part.column("text").to_pylist()]
            pairs = []
            columns = (part.column("block").to_pylist(), part.column("guest").to_pylist(), part.column("doc_id").to_pylist())
            for row in zip(*columns, texts, prints, strict=True):
                if last and last[0] == row[0] and not last[1]:
                    half = len(last[3]) // 2
                    pairs.append((last, row, last[3][: len(last[3]) - half] + row[3][:half]))
                last = row
            if not pairs:
                continue
            edited = [h for h, _ in winnow(pa.array([e for _, _, e in pairs], pa.string()))]
            out = [
                (own[2], own[3], e, _as_text(own[4]), _as_text(h), likeness(own[4], h), likeness(own[4], after[4]))
                for (own, after, e), h in zip(pairs, edited, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names
            )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints recognise a text whose second half is exchanged.

    For every row of ``docs`` (doc_id, text): the text, the edited text, whose last floor(n/2)
    characters are replaced by the first as many of the next document, both fingerprints as
    base64 text, and the likeness of the document's fingerprint to the edited text's and to the
    next document's.  A null text is empty.  A lone document is its own successor.
    """
    return with_next_document(docs.select("doc_id", "text")).mapInArrow(
        _compare,
        "doc_id long, text string, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprint_edit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    compared = compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )

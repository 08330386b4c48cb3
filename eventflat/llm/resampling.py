"""Draw documents that look like a target set: importance resampling over hashed n-grams.

Every run of one to ``n`` words falls into one of a fixed number of buckets.  A bucket's gain says how
much more often it occurs in the target texts than in the documents.  A document weighs the
mean gain of its n-grams; random noise that depends only on its id is added, and the highest sums are
drawn.  That draws without replacement, in proportion to the weights.

Texts are taken apart by Arrow's own kernels.  A word becomes an index into a dictionary, an n-gram a row of
neighbouring indices, and only different n-grams are written out and hashed.  Counts are kept for
buckets, never for n-grams, so what is held and sent is bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventflat.llm.components import stored
from eventflat.operators.sequence import number_rows
from eventflat.session import new_work_dir

#: Longest n-gram, in words.
WORDS = 1
BUCKETS = 10_000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the others that is drawn.
PERCENT = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_SEPARATOR = np.zeros(256, bool)
for _low, _high in ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)):
    _IS_SEPARATOR[_low : _high + 1] = True
_IS_SEPARATOR[ord("A") : ord("Z") + 1] = False

#: Texts are handled in slices of about this size, so memory doesn't depend on their length.
SLICE_BYTES = 4_000_000


def _words_back(data: np.ndarray, at: int, words: int) -> int:
    """Where the last ``words`` words before position ``at`` begin."""
    for _ in range(words):
        while at and _IS_SEPARATOR[data[at - 1]]:
            at -= 1
        while at and not _IS_SEPARATOR[data[at - 1]]:
            at -= 1
    return at


def slices(texts: pa.Array, words: int, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(rows, repeated words, pieces) for runs of pieces of texts.

    Texts above ``limit`` bytes are cut between words.  A piece after a cut repeats the last ``words`` - 1 words before
    it, so that every n-gram is whole in one piece.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    rows: list[int] = []
    repeats: list[int] = []
    pieces: list[bytes] = []
    held = 0

    def run() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        whole = pa.array(pieces, pa.large_binary()).cast(pa.large_string())
        return np.array(rows), np.array(repeats), whole

    for row, text in enumerate(texts):
        data, start = np.frombuffer(text.as_buffer(), np.uint8), 0
        while True:
            end = min(start + limit, len(data))
            while end < len(data) and not _IS_SEPARATOR[data[end]]:
                end += 1
            begin = _words_back(data, start, words - 1) if start else 0
            rows.append(row)
            repeats.append(words - 1 if begin < start else 0)
            pieces.append(data[begin:end].tobytes())
            held += end - begin
            if held >= limit:
                yield run()
                rows, repeats, pieces, held = [], [], [], 0
            start = end
            if start == len(data):
                break
    if rows:
        yield run()


def gram_buckets(pieces: pa.Array, repeats: np.ndarray, words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, bucket) of every n-gram of one to ``words`` words, and the number of words of each piece."""
    split = pc.split_pattern_regex(pc.ascii_lower(pieces), SEPARATORS)
    piece = pc.list_parent_indices(split).to_numpy()
    coded = pc.list_flatten(split).dictionary_encode()
    codes = coded.indices.to_numpy()
    terms = [term.encode() for term in coded.dictionary.to_pylist()]
    # Separators at either end of a text leave empty words.
    filled = np.array([bool(t) for t in terms], bool)[codes] if terms else np.zeros(0, bool)
    piece, codes = piece[filled], codes[filled].astype(np.int64)
    first = np.searchsorted(piece, np.arange(len(pieces)))
    place = np.arange(len(codes)) - first[piece]  # of a word in its piece
    found_pieces, found_buckets = [], []
    sums = np.array([crc32(t) for t in terms], np.int64)  # checksum of each different n-gram
    grams = codes
    for length in range(1, words + 1):
        if length > 1:
            # A longer n-gram is the pair of the n-gram before and the next word; only different pairs are hashed.
            together = piece[length - 1 :] == piece[: len(piece) - length + 1]
            pairs = grams[: len(together)] * len(terms) + codes[length - 1 :]
            different, grams = np.unique(pairs, return_inverse=True)
            sums = np.array(
                [crc32(b" " + terms[p % len(terms)], int(sums[p // len(terms)])) for p in different.tolist()], np.int64
            )
        else:
            together = np.ones(len(codes), bool)
        own = piece[: len(together)]
        kept = together & (place[: len(together)] + length > repeats[own])
        found_pieces.append(own[kept])
        found_buckets.append((sums % buckets)[grams[kept]])
    counts = np.bincount(piece, minlength=len(pieces)) - repeats
    return np.concatenate(found_pieces), np.concatenate(found_buckets), counts


def bucket_counts(texts: DataFrame, words: int = WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, repeats, pieces in slices(batch.column(0), words):
                total += np.bincount(gram_buckets(pieces, repeats, words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    result = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # at most one row for each bucket
        result[bucket] = n
    return result


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the targets; each bucket counts once more."""
    buckets = len(documents)
    of_documents, of_targets = float(documents.sum() + buckets), float(targets.sum() + buckets)
    return np.array(
        [
            int(1000 * log((t + 1) * of_documents / ((s + 1) * of_targets)) // 1)
            for s, t in zip(documents.tolist(), targets.tolist(), strict=True)
        ],
        np.int64,
    )


def document_gains(documents: DataFrame, gains: np.ndarray, words: int = WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean gain of each document's n-grams, 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for rows, repeats, pieces in slices(batch.column(1), words):
                piece, bucket, counts = gram_buckets(pieces, repeats, words, len(gains))
                order = np.argsort(piece, kind="stable") if words > 1 else slice(None)
                sums = np.concatenate(([0], np.cumsum(gains[bucket[order]])))
                ends = np.searchsorted(piece[order], np.arange(len(rows) + 1))
                np.add.at(n_words, rows, counts)
                np.add.at(n_features, rows, np.diff(ends))
                np.add.at(total, rows, np.diff(sums[ends]))
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(n_features), pa.array(weight)], schema=schema
            )

    id_type = documents.schema["doc_id"].dataType
    schema = pa.schema(
        [("doc_id", to_arrow_type(id_type)), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())]
    )
    return documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {id_type.simpleString()}, n_words long, n_features long, weight long"
    )


def importance_ranks(
    documents: DataFrame,
    targets: DataFrame,
    words: int = WORDS,
    buckets: int = BUCKETS,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Each document's n_features, weight, score, and rank among the drawn ones (null: not drawn).

    Drawn are ``percent`` of the documents of at least ``least_words`` words, by score and then by smaller doc_id.  Null texts are
    empty, and texts without words weigh 0.  Rows without an id share one noise.  Equal texts weigh the same, but are drawn apart.
    Other columns are dropped.  An empty table gives no rows; without targets, all gains follow from the documents alone.
    """
    gains = bucket_gains(bucket_counts(documents, words, buckets), bucket_counts(targets, words, buckets))
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    scored = stored(
        document_gains(documents, gains, words)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(unit))))
        .withColumn("long_enough", F.col("n_words") >= least_words),
        "importance",
    )
    draws = scored.where("long_enough").count() * percent // 100
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id")]
    placed = number_rows(scored, order, new_work_dir(documents.sparkSession, "importance-order"), "place")
    drawn = F.col("long_enough") & (F.col("place") < draws)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def draw_documents(documents: DataFrame, targets: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; ids are expected to differ.  Options are those of ``importance_ranks``."""
    drawn = importance_ranks(documents, targets, **options).where("rank is not null").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts and, if drawn, its rank."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return importance_ranks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

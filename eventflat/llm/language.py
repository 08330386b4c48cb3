"""Language of each word by a linear-chain conditional random field, and of each document by its words.

A word's features are its first and last two to four bytes, all its three-byte strings, and
itself if it is in the lexicon of frequent training words.  Learned transitions say how
likely the language changes from one word to the next, so a short borrowed word follows its
neighbours, while a quoted sentence is labelled in its own language.  Texts are labelled whole, in
sequences of up to 64 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.llm.text_arrays import BLANK, PrefixHash, byte_set, slabs, words

#: The bounded training sample: so many documents of each language, so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 250, 1500
SEQUENCE_WORDS = 64
#: Training words at least so frequent are in the lexicon.
LEXICON_COUNT = 3
ROUNDS, RATE, DECAY = 40, 0.3, 1e-4
_PLACE_BITS = 18
_LETTERS = byte_set((65, 90), (97, 122), (128, 255))
_AFFIXES = (2, 3, 4)


def _places(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


@dataclass
class Words:
    """The words of a run of texts, and for each distinct one the places of its features in the weights."""

    first: np.ndarray
    distinct: np.ndarray
    letters: np.ndarray
    single: list[np.ndarray]
    grams: np.ndarray
    n_grams: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.grams) + 1, weights.shape[1]))
        np.cumsum(weights[self.grams], axis=0, out=sums[1:])
        ends = np.cumsum(self.n_grams)
        total = sums[ends] - sums[ends - self.n_grams]
        for places in self.single:
            total += weights[places]
        return total[self.distinct]


def lowered(texts: pa.Array) -> pa.Array:
    return pa.array([t.lower() if t else "" for t in texts.to_pylist()], pa.string())


def find_words(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray | None) -> tuple[Words, np.ndarray]:
    """The words of lowered texts; the lexicon, made of these words where none is given."""
    starts, ends, first = words(data, offsets, BLANK)
    prefix = PrefixHash(data)
    whole, one, distinct, counts = np.unique(
        prefix.ranges(starts, ends), return_index=True, return_inverse=True, return_counts=True
    )
    if lexicon is None:
        lexicon = whole[counts >= LEXICON_COUNT]
    starts, ends = starts[one], ends[one]
    single = []
    for i, n in enumerate(_AFFIXES):
        single.append(_places(prefix.ranges(starts, np.minimum(starts + n, ends)), 2 * i + 1))
        single.append(_places(prefix.ranges(np.maximum(ends - n, starts), ends), 2 * i + 2))
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, whole), len(lexicon) - 1)] == whole
        single.append(np.where(known, _places(whole, 9), 0))
    letters = np.concatenate(([0], np.cumsum(_LETTERS[data])))
    n_grams = np.maximum(ends - starts - 2, 0)
    grams = np.repeat(starts - np.cumsum(n_grams) + n_grams, n_grams) + np.arange(n_grams.sum())
    places = _places(prefix.ranges(grams, grams + 3), 10)
    return Words(first, distinct, (letters[ends] > letters[starts])[distinct], single, places, n_grams), lexicon


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each place, the places before it and those after it say of its label.

    ``scores`` is (place, sequence, label); places from a sequence's length on say nothing.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    before, after = np.ones_like(own), np.ones_like(own)
    for i in range(1, len(own)):
        now = (before[i - 1] * own[i - 1]) @ step
        before[i] = now / now.sum(axis=1, keepdims=True)
    for i in range(len(own) - 2, -1, -1):
        now = (after[i + 1] * own[i + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        now[lengths <= i + 1] = 1.0
        after[i] = now
    return own, before, after


def marginals(own: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    labelled = own * before * after
    return labelled / labelled.sum(axis=-1, keepdims=True)


def train(sample: list[tuple[str, str]]) -> Model:
    """Fit the field to (language, text) pairs.

    Training sequences are pieces of the texts in random order, so they change language now and then.
    """
    languages = sorted({language for language, _ in sample})
    random = np.random.default_rng(3)
    pieces = []
    for language, text in sample:
        own = text.lower().split()
        cuts = np.cumsum(random.integers(8, 60, len(own) // 8 + 2)).tolist()
        pieces += [(languages.index(language), own[a:b]) for a, b in zip([0, *cuts], cuts, strict=False) if own[a:b]]
    order = random.permutation(len(pieces))
    label = np.concatenate([np.full(len(pieces[i][1]), pieces[i][0]) for i in order] or [np.zeros(0, np.int64)])
    text = " ".join(" ".join(pieces[i][1]) for i in order).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    found, lexicon = find_words(data, offsets, None)
    weights = np.zeros((1 << _PLACE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    n = len(label)
    if not n:
        return Model(languages, lexicon, weights, transitions)
    rows = -(-n // SEQUENCE_WORDS)
    lengths = np.full(rows, SEQUENCE_WORDS)
    lengths[-1] = n - SEQUENCE_WORDS * (rows - 1)
    truth = np.eye(len(languages))[label]
    inside = np.arange(1, n) % SEQUENCE_WORDS != 0
    moves = np.zeros_like(transitions)
    np.add.at(moves, (label[:-1][inside], label[1:][inside]), 1)
    n_words = len(found.n_grams)
    places = np.concatenate([*found.single, found.grams])
    owner = np.concatenate([*[np.arange(n_words)] * len(found.single), np.repeat(np.arange(n_words), found.n_grams)])
    power, power_moves = np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)
    for _ in range(ROUNDS):
        scores = np.zeros((rows * SEQUENCE_WORDS, len(languages)))
        scores[:n] = found.scores(weights)
        by_place = scores.reshape(rows, SEQUENCE_WORDS, -1).swapaxes(0, 1)
        own, before, after = forward_backward(by_place, transitions, lengths)
        error = truth - marginals(own, before, after).swapaxes(0, 1).reshape(-1, len(languages))[:n]
        slopes = []
        for i in range(len(languages)):
            word_error = np.bincount(found.distinct, error[:, i], n_words)
            slopes.append(np.bincount(places, word_error[owner], len(weights)))
        slope = np.stack(slopes, axis=1) / n - DECAY * weights
        power += slope**2
        weights += (RATE * slope / np.sqrt(power)).astype(np.float32)
        left, right = before[:-1] * own[:-1], after[1:] * own[1:]
        total = ((left @ np.exp(transitions)) * right).sum(axis=2, keepdims=True)
        left = np.where(np.arange(1, SEQUENCE_WORDS)[:, None, None] < lengths[:, None], left / total, 0)
        expected = np.exp(transitions) * np.tensordot(left, right, ([0, 1], [0, 1]))
        slope = (moves - expected) / n - DECAY * transitions
        power_moves += slope**2
        transitions += RATE * slope / np.sqrt(power_moves)
    return Model(languages, lexicon, weights, transitions)


def _label(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model: Model = shared.value
    size = len(model.languages)
    for batch in batches:
        shares = []
        for _, data, offsets in slabs(lowered(batch.column("text"))):
            found, _ = find_words(data, offsets, model.lexicon)
            counts = np.diff(found.first)
            total = np.zeros((len(counts), size))
            n = int(found.first[-1])
            if n and size:
                text = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(n) - found.first[text]
                sequences = -(-counts // SEQUENCE_WORDS)
                row = (np.cumsum(sequences) - sequences)[text] + place // SEQUENCE_WORDS
                scores = np.zeros((SEQUENCE_WORDS, int(sequences.sum()), size), np.float32)
                scores[place % SEQUENCE_WORDS, row] = found.scores(model.weights)
                parts = forward_backward(scores, model.transitions.astype(np.float32), np.bincount(row))
                own = marginals(*parts)[place % SEQUENCE_WORDS, row] * found.letters[:, None]
                total = np.stack([np.bincount(text, own[:, i], len(counts)) for i in range(size)], axis=1)
            shares.append(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300))
        share = np.concatenate([*shares, np.zeros((0, size))])
        lettered = [any(map(str.isalpha, t)) if t else False for t in batch.column("text").to_pylist()]
        best = share.argmax(axis=1) if size else np.zeros(len(share), int)
        known = [bool(x) and size > 0 for x in lettered]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                pa.array([min(1.0, float(share[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known, strict=True))]),
                pa.array([list(zip(model.languages, s)) if k else [] for s, k in zip(share.tolist(), known, strict=True)], pa.map_(pa.string(), pa.float64())),
            ],
            names=["doc_id", "lang_pred", "score", "shares"],
        )


def identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, shares) for every row of ``docs`` (doc_id, text).

    The field learns from a bounded sample of ``examples`` (text, lang): up to 250 documents of each
    language, 1,500 characters of each from a place drawn by hash.  ``shares`` gives each language's
    part of the document's words, ``lang_pred`` the largest and ``score`` its part.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if there are no examples.
    """
    drawn = F.xxhash64("text")
    start = F.pmod(drawn, F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(drawn))
    sample = (
        examples.where("text is not null and lang is not null")
        .select("lang", F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("part"), rank.alias("rank"))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .select("lang", "part")
    )
    model = docs.sparkSession.sparkContext.broadcast(train(sorted(tuple(r) for r in sample.collect())))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _label(b, model), "doc_id long, lang_pred string, score double, shares map<string, double>"
    )


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents by checksum of the id, and those without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")

"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence of the test items.  Each document's words run
through it once; the length of the longest match that ends at each word tells whether a whole
window of an item (13 words, or all of a shorter item) ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.components import broadcast_if_small, stored
from eventflat.llm.text_arrays import LOWER, ROW, PrefixHash, byte_set, row_key, slabs, words

WINDOW_WORDS = 13
#: Words of test items in one automaton.  More items make further automata, each passed in turn.
AUTOMATON_WORDS = 200_000
_HIT = "array<struct<word: long, start: long, end: long>>"
_SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """(hashes, starts and ends of words, first word and offset of each text) for runs of texts; A-Z count as a-z."""
    for _, data, offsets in slabs(texts):
        data = LOWER[data]
        starts, ends, first = words(data, offsets, _SEPARATORS)
        yield PrefixHash(data).ranges(starts, ends), starts, ends, first, offsets


class ItemAutomaton:
    """Suffix automaton of the items' words, with the items that have each window."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
        sequences = [
            hashes[a:b] for hashes, _, _, first, _ in word_hashes(texts) for a, b in zip(first[:-1], first[1:], strict=True)
        ]
        self.vocabulary = np.unique(np.concatenate([*sequences, np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [np.searchsorted(self.vocabulary, s).tolist() for s in sequences]
        for sequence in numbered:
            last = 0
            for word in sequence:
                last = self._append(last, word)
        self.items: list[set] = [set() for _ in self.next]
        self.short: dict[int, int] = {}
        for item, sequence in zip(ids, numbered, strict=True):
            state = 0
            for n, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if n >= WINDOW_WORDS:
                    self.items[self.suffix(state, WINDOW_WORDS)].add(item)
            if 0 < len(sequence) < WINDOW_WORDS:
                end = self.suffix(state, len(sequence))
                self.items[end].add(item)
                self.short[end] = len(sequence)
        self.least = min([WINDOW_WORDS, *self.short.values()])

    def _append(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            to = self.next[last][word]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        return new

    def _split(self, last: int, word: int, to: int) -> int:
        """A state for the shorter strings of ``to``, which now end at more places than the longer ones."""
        copy = self._state(self.length[last] + 1, dict(self.next[to]))
        self.link[copy], self.link[to] = self.link[to], copy
        while last >= 0 and self.next[last].get(word) == to:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following), self.link.append(0), self.length.append(length)
        return len(self.next) - 1

    def suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set]]:
        """(first word, word after the last, items) of each item window in a run of known words."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, word in enumerate(sequence, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched < self.least:
                continue
            if matched >= WINDOW_WORDS:
                end = self.suffix(state, WINDOW_WORDS)
                yield i - WINDOW_WORDS, i, self.items[end]
            end = state if self.short else 0
            while end:
                size = self.short.get(end)
                if size and size <= matched:
                    yield i - size, i, self.items[end]
                end = link[end]

    def search(self, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """(which words of a document are hit, the items whose windows occur)."""
        hit, items = np.zeros(len(hashes), bool), set()
        if not len(self.vocabulary) or not len(hashes):
            return hit, items
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate(([False], self.vocabulary[number] == hashes, [False]))
        runs = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        for a, b in runs[runs[:, 1] - runs[:, 0] >= self.least].tolist():
            for start, end, having in self.matches(number[a:b].tolist()):
                hit[a + start : a + end] = True
                items |= having
        return hit, items


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, automaton_words: int = AUTOMATON_WORDS, keep_text: bool = False
) -> DataFrame:
    """(doc_id, row, n_words, hit, items) for every row of ``docs`` (doc_id, text).

    ``hit`` lists the words that windows of ``benchmark`` (item_id, text) cover: the word's
    number and its byte range (start, end) in the UTF-8 text.  ``items`` lists the distinct
    ids of these items as text.  Null and empty texts have no words; an item without id hits but isn't
    listed.  Other columns are ignored.  With ``keep_text`` the text comes along.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + total // (4 * automaton_words)
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_HIT).alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for group in range(groups):
        # About automaton_words words reach the driver at a time, and each task holds one automaton.
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        automaton = spark.sparkContext.broadcast(ItemAutomaton([tuple(r) for r in own.collect()]))
        found = _search(found, automaton, keep_text=keep_text or group < groups - 1)
    return found


def _search(found: DataFrame, automaton, keep_text: bool) -> DataFrame:
    """Add one automaton's hits to those that each document has so far."""
    word = pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, items = [], [], []
            before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist(), strict=True)
            for hashes, starts, ends, first, offsets in word_hashes(batch.column("text")):
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    hit, having = automaton.value.search(hashes[a:b])
                    old_hits, old_items = next(before)
                    hit[[h["word"] for h in old_hits]] = True
                    n_words.append(b - a)
                    hits.append(
                        [
                            {"word": w, "start": int(starts[a + w] - offsets[i]), "end": int(ends[a + w] - offsets[i])}
                            for w in np.flatnonzero(hit).tolist()
                        ]
                    )
                    items.append(sorted({*old_items, *having} - {None}))
            out = {
                "doc_id": batch.column("doc_id"),
                "row": batch.column("row"),
                **({"text": batch.column("text")} if keep_text else {}),
                "n_words": pa.array(n_words, pa.int64()),
                "hit": pa.array(hits, pa.list_(word)),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    text = "text string, " if keep_text else ""
    return found.mapInArrow(
        searched, f"doc_id long, row long, {text}n_words long, hit {_HIT}, items array<string>"
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether items cover a twentieth of a document's words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark items cover to a twentieth or more."""
    hits = benchmark_hits(docs, benchmark)
    gone = hits.where(is_contaminated(F.size("hit"), F.col("n_words"))).select(F.col("row").alias(ROW)).distinct()
    return docs.join(broadcast_if_small(stored(gone, "contaminated")), row_key() == F.col(ROW), "left_anti")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, span_words: int = WINDOW_WORDS, share: float = 0.05
) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text), without its benchmark spans.

    A span is a run of words that windows of ``benchmark`` (item_id, text) cover.  It is removed, from its first word to its last, if
    it has at least ``span_words`` words or at least the part ``share`` of the document's.  ``n_removed``
    counts the removed words.  Null texts stay null.  Other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark, keep_text=True)

    def edges(step: int) -> Column:
        """Hit words whose neighbour on one side isn't hit."""
        return F.filter("hit", lambda h, i: ~((i + step >= 0) & F.get(F.col("hit"), i + step)["word"].eqNullSafe(h["word"] + step)))

    spans = F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))

    def words_of(s: Column) -> Column:
        return s["last"]["word"] - s["first"]["word"] + 1

    cut = F.filter(spans, lambda s: (words_of(s) >= span_words) | (words_of(s) >= share * F.col("n_words")))
    return hits.withColumn("cut", cut).select(
        "doc_id",
        F.when(F.size("cut") == 0, F.col("text")).otherwise(_without("text", "cut")).alias("text"),
        "n_words",
        F.aggregate("cut", F.lit(0).cast("long"), lambda n, s: n + words_of(s)).alias("n_removed"),
    )


def _without(text: str, spans: str) -> Column:
    """``text`` without the byte ranges of ``spans``, which are in order and lie between words."""
    data, cut = F.encode(text, "UTF-8"), F.col(spans)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(cut, lambda s: s["last"]["end"]))
    ends = F.concat(F.transform(cut, lambda s: s["first"]["start"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda p: F.decode(F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "UTF-8"),
    )
    return F.array_join(pieces, "")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    hits = benchmark_hits(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    n_hit = F.size("hit").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )

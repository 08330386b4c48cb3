"""Removal of passages that repeat anywhere in a corpus, byte for byte.

Every 400-byte string that starts at two places or more is removed at each of them.  The
sort of suffixes is limited in depth to those 400 bytes and goes from the most significant
digit on; a group that is left with one member is dropped at once.  Sorting a suffix for
each byte would shuffle many times the corpus, so only anchors are sorted:

1. In each 400-byte window the 100-byte string of least hash is its anchor.  Equal windows
   have their anchors at the same offset, so windows that repeat share an anchor.
2. The first digit is the anchor: the shuffle groups by it, and anchors that occur once
   are gone.  They are nearly all.
3. Documents send the text around their repeated anchors (at most 700 bytes each) to the
   anchor's group.  There, for each of the 301 offsets a window can have, windows
   are ordered by the hash of all 400 bytes; equal neighbours repeat.
4. Windows that repeat within one document are found in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.components import stored
from eventflat.llm.text_arrays import BASE, BASE_INVERSE, CODES, PrefixHash, mix, row_key, slabs, sliding_minimum

WINDOW, ANCHOR = 400, 100
REACH = WINDOW - ANCHOR
#: Contexts compared at a time; a group of one anchor is never split, up to the next limit.
CHUNK_ROWS = 20_000
#: An anchor with more places than this is compared by shuffled window hashes, not in one task.
GROUP_ROWS = 100_000
_LOW = np.uint64(0xFFFFFFFF)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, anchor, place) of each text's anchors; of equal surroundings in a text, one."""
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for first, data, offsets in slabs(batch.column("text")):
            if len(data) < WINDOW:
                continue
            prefix = PrefixHash(data)
            hashes = prefix.windows(ANCHOR)
            ranked = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
            least = sliding_minimum(ranked, REACH + 1)
            text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            whole = np.arange(len(least)) + WINDOW <= offsets[text_of[: len(least)] + 1]
            places = (_LOW - (least[whole] & _LOW)).astype(np.int64)
            if not len(places):
                continue
            places = places[np.concatenate(([True], places[1:] != places[:-1]))]
            text = text_of[places]
            left, right = np.maximum(places - REACH, offsets[text]), np.minimum(places + WINDOW, offsets[text + 1])
            around = mix(prefix.ranges(left, right) + (places - left).astype(np.uint64)) + mix(text.astype(np.uint64))
            one = np.unique(around, return_index=True)[1]
            places, text = places[one], text[one]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[first + text]),
                    pa.array(hashes[places].view(np.int64)),
                    pa.array((places - offsets[text]).astype(np.int64)),
                ],
                names=["row", "anchor", "place"],
            )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["anchor", "row", "place", "before", "context"]
    for batch in batches:
        out: list[tuple] = []
        size = 0
        columns = (batch.column("row"), batch.column("text").cast(pa.binary()), batch.column("places"))
        for row, text, places in zip(*columns, strict=True):
            if not places.is_valid:
                continue
            row, text = row.as_py(), text.as_py()
            for found in places.as_py():
                place = found["place"]
                start = max(0, place - REACH)
                out.append((found["anchor"], row, place, place - start, text[start : place + WINDOW]))
                size += len(out[-1][-1])
            if size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def _window_hashes(before: np.ndarray, contexts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(offset, rows, hashes): for each offset of a window to its anchor, the rows that have it."""
    lengths = np.array([len(c) for c in contexts])
    padded = b"".join(
        b"\0" * (REACH - b) + c + b"\0" * (WINDOW - len(c) + b) for b, c in zip(before.tolist(), contexts, strict=True)
    )
    columns = np.frombuffer(padded, np.uint8).reshape(len(contexts), REACH + WINDOW).T.copy()
    highest = np.uint64(pow(BASE, WINDOW - 1, 1 << 64))
    rolling = np.zeros(len(contexts), np.uint64)
    for i in range(WINDOW - 1, -1, -1):
        rolling = rolling * np.uint64(BASE) + CODES[columns[i]]
    for start in range(REACH + 1):
        if start:
            rolling = (rolling - CODES[columns[start - 1]]) * np.uint64(BASE_INVERSE)
            rolling += CODES[columns[start + WINDOW - 1]] * highest
        has = np.flatnonzero((start >= REACH - before) & (start + WINDOW <= REACH - before + lengths))
        yield start - REACH, has, mix(rolling[has])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, end) of what repeats around each anchor, from rows ordered by anchor."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        place = table.column("place").to_numpy()
        least, most = np.full(len(place), WINDOW), np.full(len(place), -WINDOW)
        for offset, has, hashes in _window_hashes(table.column("before").to_numpy(), table.column("context").to_pylist()):
            order = np.argsort(hashes)
            same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
            again = has[np.concatenate((order[same], order[same + 1]))]
            least[again] = np.minimum(least[again], offset)
            most[again] = offset
        found = np.flatnonzero(most > -WINDOW)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(table.column("row").to_numpy()[found]),
                pa.array(place[found] + least[found]),
                pa.array(place[found] + most[found] + WINDOW),
            ],
            names=["row", "start", "end"],
        )

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        fresh = pa.Table.from_batches([batch])
        held = fresh if held is None else pa.concat_tables([held, fresh])
        if held.num_rows >= CHUNK_ROWS:
            anchors = held.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield compared(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None:
        yield compared(held)


def _every_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, offset, window) for every window around the anchors of very large groups.

    A window appears once for each anchor in it, each time at another offset.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        row, place = batch.column("row").to_numpy(), batch.column("place").to_numpy()
        for offset, has, hashes in _window_hashes(batch.column("before").to_numpy(), batch.column("context").to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row[has]),
                    pa.array(place[has] + offset),
                    pa.array(np.full(len(has), offset)),
                    pa.array(hashes.view(np.int64)),
                ],
                names=["row", "start", "offset", "window"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without what repeats in it or elsewhere."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = batch.column("found").to_pylist()
        ids = batch.column("doc_id")
        for first, data, offsets in slabs(batch.column("text")):
            hashes = PrefixHash(data).windows(WINDOW)
            spans, kept = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                edges = np.zeros(b - a + 1, np.int32)
                if b - a > WINDOW:
                    own = hashes[a : b - WINDOW + 1]
                    ordered = np.sort(own)
                    twice = ordered[1:][ordered[1:] == ordered[:-1]]
                    if len(twice):
                        starts = np.flatnonzero(np.isin(own, twice))
                        edges[starts] += 1
                        edges[starts + WINDOW] -= 1
                for span in found[first + i] or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(kept)), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "removed", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, removed, kept) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the byte spans (start, end) of the UTF-8 text that 400-byte repeats
    cover; ``kept`` is the remaining bytes, joined.  A cut can fall inside a character of
    several bytes.  Matches never cross documents, but the first copy of a passage is removed like the
    others.  A null text is empty; rows that repeat are documents that repeat.  Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row"))
    anchors = stored(texts.select("row", "text").mapInArrow(_anchors, "row long, anchor long, place long"), "anchors")
    repeated = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")

    def surroundings(wanted: DataFrame) -> DataFrame:
        places = (
            anchors.join(wanted.select("anchor"), "anchor")
            .groupBy("row")
            .agg(F.collect_set(F.struct("anchor", "place")).alias("places"))
        )
        return texts.join(places, "row", "left").mapInArrow(
            _contexts, "anchor long, row long, place long, before long, context binary"
        )

    spans = (
        surroundings(repeated.where(F.col("n") <= group_rows))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeats, "row long, start long, end long")
    )
    large = repeated.where(F.col("n") > group_rows)
    if not large.isEmpty():
        windows = surroundings(large).mapInArrow(_every_window, "row long, start long, offset long, window long")
        again = windows.groupBy("window", "offset").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        spans = spans.unionByName(
            windows.join(again, ["window", "offset"]).select("row", "start", (F.col("start") + WINDOW).alias("end")).distinct()
        )
    found = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    return texts.join(found, "row", "left").mapInArrow(
        _cut, "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removal of repeated passages leaves of each document, as counts and a digest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

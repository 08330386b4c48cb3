"""Conversations put back in order from the quotations in their messages.

Replies quote what they answer, one ``>`` for each level: all of it, a part, or parts with answers between.
Every paragraph and every line is hashed after normalisation, and quoted ones are joined to
the messages whose own words they are.  The message that has most of them is the parent; chains of
parents give a message's place in the conversation.  The quotations are then left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflat.llm.components import stored

_MARKS = re.compile(r"^(?:\s{0,3}>)+ ?")
_BLANK_LINES = re.compile(r"\n\s*\n")


def passages(text: str | None) -> list[tuple[int, str]]:
    """(quote level, text) of each run of lines of one level; level 0 is the author's own."""
    found: list[tuple[int, list[str]]] = []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        line = line[marks.end() :] if marks else line
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line)
    return [(level, "\n".join(lines)) for level, lines in found]


def pieces(parts: list[tuple[int, str]]) -> list[tuple[int, int]]:
    """(quote level, hash) of each distinct paragraph and line; case and spacing don't change a hash, and blank ones have none."""
    found = set()
    for level, text in parts:
        for piece in _BLANK_LINES.split(text) + text.split("\n"):
            plain = " ".join(piece.lower().split())
            if plain:
                found.add((level, int.from_bytes(blake2b(plain.encode(), digest_size=8).digest(), signed=True)))
    return sorted(found)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "message", "role", "text", "levels", "hashes"]
    for batch in batches:
        own, levels, hashes = [], [], []
        for text in batch.column("text").to_pylist():
            parts = passages(text)
            own.append("\n".join(p for level, p in parts if level == 0).strip("\n"))
            found = pieces(parts)
            levels.append([level for level, _ in found])
            hashes.append([h for _, h in found])
        parsed = [pa.array(own, pa.string()), pa.array(levels, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in names[:3]] + parsed, names=names)


def _parents(parsed: DataFrame) -> DataFrame:
    """(conversation, kind, best) with the messages ``best.one`` and ``best.other`` that messages of a kind answer.

    Messages of a conversation with the same pieces are of one kind and are compared once.
    """
    kinds = parsed.where(F.size("hashes") > 0).groupBy("conversation", "kind").agg(
        F.min("message").alias("one"), F.max("message").alias("other"), *[F.any_value(c).alias(c) for c in ("levels", "hashes")]
    )
    having = kinds.select("conversation", "kind", "one", "other", F.inline(F.arrays_zip("levels", "hashes")))
    # What a reply quotes at one level stood one level less deep in the message that it answers.
    asking = having.where("levels > 0").select("conversation", F.col("kind").alias("asking"), (F.col("levels") - 1).alias("levels"), "hashes")
    itself = F.col("asking") == F.col("kind")
    found = asking.join(having, ["conversation", "levels", "hashes"]).where(~itself | (F.col("one") != F.col("other")))
    votes = found.groupBy("conversation", "asking", "kind", "one", "other").agg(
        F.count(F.when(F.col("levels") == 0, 1)).alias("words"), F.count("*").alias("all")
    )
    order = F.struct((-F.col("words")).alias("words"), (-F.col("all")).alias("all"), itself.alias("itself"), "one", "other")
    return votes.where("words > 0").groupBy("conversation", F.col("asking").alias("kind")).agg(F.min(order).alias("best"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(conversation, message, role, text, parent, root, depth) for every row of ``messages``.

    ``messages`` has conversation, message (its id in the conversation), role and text.  Rows that repeat an id
    share its place.
    ``text`` is the author's own words; ``parent`` is the message they answer, ``root`` the first of the
    thread and ``depth`` the number of messages before, so conversation, root, depth is reading order.
    The parent has most of the paragraphs and lines quoted at the first level.  Among equals it is the one that
    itself quotes most of what is quoted more deeply, and else the least id.  A message without a quotation, or whose
    quotations have no original, starts a thread; a quoted part of a line has none.  Messages that quote each other in a circle stand last, with null root
    and depth.  Null texts are blank; other columns are ignored.
    """
    kinds = {c: messages.schema[c].dataType.simpleString() for c in ("conversation", "message", "role")}
    parsed = stored(
        messages.select("conversation", "message", "role", "text").mapInArrow(
            _parse, ", ".join(f"{c} {k}" for c, k in kinds.items()) + ", text string, levels array<int>, hashes array<long>"
        ),
        "messages",
    ).withColumn("kind", F.xxhash64("levels", "hashes"))
    parent = F.when(F.col("best.one") != F.col("message"), F.col("best.one")).when(F.col("best.other") != F.col("message"), F.col("best.other"))
    linked = parsed.join(_parents(parsed), ["conversation", "kind"], "left").withColumn("parent", parent)
    linked = stored(linked.select("conversation", "message", "role", "text", "parent"), "links")
    # Each round doubles how far up a message has looked.  Those that have reached the top take no further part.
    above = linked.groupBy("conversation", "message").agg(F.min("parent").alias("up"))
    above = stored(
        above.withColumn("top", F.coalesce("up", "message")).withColumn("depth", F.col("up").isNotNull().cast("long")), "threads"
    )
    ended, rising = above.where("up is null"), above.where("up is not null")
    longest = linked.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
    seen = 1
    while seen <= longest and not rising.isEmpty():
        higher = ended.unionByName(rising).select(
            "conversation", F.col("message").alias("up"), F.col("up").alias("_up"), F.col("top").alias("_top"), F.col("depth").alias("_depth")
        )
        moved = rising.join(higher, ["conversation", "up"], "left").select(
            "conversation", "message", F.col("_up").alias("up"), F.coalesce("_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
        )
        moved = stored(moved, "threads")
        ended, rising = ended.unionByName(moved.where("up is null")), moved.where("up is not null")
        seen *= 2
    ended = ended.select("conversation", "message", F.col("top").alias("root"), "depth")
    return linked.join(ended, ["conversation", "message"], "left").select(
        "conversation", "message", "role", "text", "parent", "root", "depth"
    )

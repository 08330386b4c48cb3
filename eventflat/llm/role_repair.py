"""Repair the order of roles in damaged conversations with a generalised LR parser.

A sound conversation is empty, or an optional system message and then pairs of a user and an
assistant message.  Each message is kept, given another role or deleted, and messages without
text may be inserted; every edit has a cost, and the cheapest edits win.  The parser follows
all readings of a conversation at once on a graph-structured stack.  Stacks with the same state
on top go on alike, so of these only the one with the least (cost, edits) is kept.

Messages are read in order, and a message is handed on as soon as all readings agree on it.  So
memory depends on how long readings differ, not on the length of a conversation or its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# States of the LR automaton of the grammar
#   conversation -> nothing | pairs | s pairs        pairs -> u a | pairs u a
START, SYSTEM, USER, PAIR, PAIRS, SYSTEM_PAIRS, NEXT_USER, NEXT_PAIR = range(8)
SHIFT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): PAIR,
    (PAIRS, "u"): NEXT_USER,
    (SYSTEM_PAIRS, "u"): NEXT_USER,
    (NEXT_USER, "a"): NEXT_PAIR,
}
# How many states a finished rule takes off the stack; then pairs go on top of what is left.
REDUCE = {PAIR: 2, NEXT_PAIR: 3}
AFTER_PAIRS = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
ACCEPT = {START, PAIRS, SYSTEM_PAIRS}
# From any state, what another one does next can be done for this much more at most: by an inserted message and
# by deleting a system message, or by an inserted pair.  A reading dearer than the best by more can't win.
SLACK = COSTS[INSERT] + max(COSTS[DELETE], COSTS[INSERT])

# After so many messages on which readings differ, look whether they have come to agree.
LOOK_BACK = 32
BATCH_ROWS = 2000
BATCH_CHARS = 4_000_000

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool


class Edit(NamedTuple):
    """One edit: its letter, the message it takes (none when inserted) and the role it leaves (none when deleted)."""

    letter: str
    message: Message | None
    role: str | None
    fault: str | None
    cost: int


class Stack(NamedTuple):
    """A node of the graph-structured stack; readings share the nodes below their tops."""

    state: int
    below: Stack | None


class Reading(NamedTuple):
    """The cheapest way to a stack top: ``letters`` and ``roles`` are the edits since the last message.

    ``rank`` orders the edits before these among all readings of that time.  No such list of edits begins another
    one, as each ends with the edit of the same message; so comparing ranks, then letters, compares whole lists.
    """

    cost: int
    rank: int
    letters: str
    stack: Stack
    came_from: int
    roles: tuple


def fault_of(message: Message) -> str | None:
    """The first fault that holds: ``blank``, ``duplicate`` or ``truncated``."""
    if not _VISIBLE.search(message.text):
        return "blank"
    if message.repeated:
        return "duplicate"
    return None if message.text.rstrip(_BLANKS)[-1] in ".!?" else "truncated"


def _shift(stack: Stack, initial: str) -> Stack | None:
    """The stack after a message whose role has this initial, with finished rules reduced."""
    state = SHIFT.get((stack.state, initial))
    if state is None:
        return None
    stack = Stack(state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack.below
        if stack.state not in AFTER_PAIRS:
            raise AssertionError(f"no pairs may follow state {stack.state}")
        stack = Stack(AFTER_PAIRS[stack.state], stack)
    return stack


def _merge(tops: dict[int, Reading], reading: Reading) -> bool:
    """Keep the reading if it is the best one with its state on top."""
    known = tops.get(reading.stack.state)
    if known is None or reading[:3] < known[:3]:
        tops[reading.stack.state] = reading
        return True
    return False


def _with_insertions(tops: dict[int, Reading]) -> dict[int, Reading]:
    """All tops that can be reached before the next message by inserting messages."""
    tops, waiting = dict(tops), list(tops.values())
    while waiting:
        at = waiting.pop()
        for initial, role in ROLES.items():
            stack = _shift(at.stack, initial)
            if stack is not None:
                new = at._replace(
                    cost=at.cost + COSTS[INSERT], letters=at.letters + INSERT, stack=stack, roles=(*at.roles, role)
                )
                if _merge(tops, new):
                    waiting.append(new)
    return tops


def _after(tops: dict[int, Reading], message: Message, fault: str | None) -> dict[int, Reading]:
    """The best readings after one more message."""
    found: dict[int, Reading] = {}

    def step(at: Reading, letter: str, stack: Stack | None, role: str | None) -> None:
        if stack is not None:
            cost = at.cost + COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0)
            _merge(found, at._replace(cost=cost, letters=at.letters + letter, stack=stack, roles=(*at.roles, role)))

    for at in _with_insertions(tops).values():
        step(at, DELETE, at.stack, None)
        if fault not in ("blank", "duplicate"):
            step(at, KEEP, _shift(at.stack, message.role[:1]), message.role)
            for initial, role in ROLES.items():
                step(at, REROLE, _shift(at.stack, initial), role)
    limit = min(r.cost for r in found.values()) + SLACK
    return {state: r for state, r in found.items() if r.cost <= limit}


def _edits_of(reading: Reading, message: Message | None, fault: str | None) -> Iterator[Edit]:
    for letter, role in zip(reading.letters, reading.roles, strict=True):
        if letter == INSERT:
            yield Edit(letter, None, role, None, COSTS[letter])
        else:
            extra = TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0
            yield Edit(letter, message, role, fault, COSTS[letter] + extra)


def repair(messages: Iterable[Message]) -> Iterator[Edit]:
    """The cheapest edits, in order, that make one conversation sound; of equally cheap ones, the ASCII-least letters."""
    tops = {START: Reading(0, 0, "", Stack(START, None), START, ())}
    undecided: list[tuple[dict[int, Reading], Message, str | None]] = []
    look_at = LOOK_BACK

    def decided(ends: set[int], upto: int) -> Iterator[Edit]:
        """The edits of the first ``upto`` undecided messages, on the one way that leads to ``ends``."""
        (state,) = ends
        way = []
        for found, message, fault in reversed(undecided[:upto]):
            way.append((found[state], message, fault))
            state = found[state].came_from
        for reading, message, fault in reversed(way):
            yield from _edits_of(reading, message, fault)
        del undecided[:upto]

    for message in messages:
        fault = fault_of(message)
        found = _after(tops, message, fault)
        if fault in ("blank", "duplicate"):
            message = message._replace(text="")  # always deleted, so its text isn't needed again
        undecided.append((found, message, fault))
        order = sorted(found.values(), key=lambda r: (r.rank, r.letters))
        tops = {
            r.stack.state: Reading(r.cost, rank, "", r.stack, r.stack.state, ()) for rank, r in enumerate(order)
        }
        if len(undecided) >= look_at:
            ends = set(tops)
            for i in range(len(undecided) - 1, -1, -1):
                if len(ends) == 1:
                    yield from decided(ends, i + 1)
                    break
                ends = {undecided[i][0][s].came_from for s in ends}
            look_at = max(LOOK_BACK, 2 * len(undecided))
    last = min((r for s, r in _with_insertions(tops).items() if s in ACCEPT), key=lambda r: r[:3])
    yield from decided({last.came_from}, len(undecided))
    yield from _edits_of(last, None, None)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Rows by conversation and turn, each marked if its role and text came before.  Texts are shuffled once."""
    order = ["turn", "role", "text"]
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "_digest").orderBy("turn")
    return (
        rows.withColumn("_digest", F.sha2("text", 256))
        .withColumn("repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", *order, "repeated")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Message]]]:
    """(id, messages) of each conversation, read as they are asked for."""
    rows = (
        row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Message(*row[1:]) for row in group)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length and text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) with their roles in order: one row for each edit.

    ``place`` numbers the edits of a conversation from 0.  ``edit`` is K (kept), R (other role), D
    (deleted) or I (inserted, without turn).  ``role`` and ``text`` are those after the edit, null for a deleted
    message; ``fault`` is blank, duplicate or truncated.  Rows without a turn come first; rows of one turn are ordered
    by role and text.  Null roles and texts are empty, and rows without a conv_id form one conversation.  Other columns are dropped.
    An empty table gives no rows.  One task reads a whole conversation, but never holds it.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", kind), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
            ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("cost", pa.int64()),
        ])
        rows = (
            (
                conv_id, place, edit.letter, edit.message and edit.message.turn, edit.role,
                None if edit.role is None else edit.message.text if edit.message else "", edit.fault, edit.cost,
            )
            for conv_id, messages in _conversations(batches)
            for place, edit in enumerate(repair(messages))
        )
        return _batched(rows, schema)

    ordered = _in_order(conversations)
    kind = to_arrow_type(ordered.schema["conv_id"].dataType)
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(
        edits,
        f"conv_id {id_type}, place long, edit string, turn long, role string, text string, fault string, cost long",
    )


def _summary(messages: Iterator[Message]) -> tuple:
    """Figures of one conversation: gaps, faults and illegal neighbours before repair, then what repair did."""
    turns: list[int] = []  # first, last and number of distinct turns
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, before = 0, None

    def counted() -> Iterator[Message]:
        nonlocal turns, illegal, before
        for message in messages:
            if message.turn is not None and (not turns or message.turn != turns[1]):
                turns = [turns[0], message.turn, turns[2] + 1] if turns else [message.turn, message.turn, 1]
            initial = message.role[:1]
            illegal += before is not None and before + initial not in LEGAL_NEIGHBOURS
            before = initial
            yield message

    cost, letters, digest, begun = 0, [], hashlib.sha256(), False
    for edit in repair(counted()):
        cost += edit.cost
        letters.append(edit.letter)
        if edit.fault:
            counts[edit.fault] += 1
        if edit.role is not None:
            text = edit.message.text if edit.message else ""
            digest.update(f"{chr(10) if begun else ''}{edit.role}:{text}".encode())
            begun = True
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    return gaps, *counts.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_messages``, without its texts.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal``
    the neighbours whose roles may not follow each other, all before repair.  ``cost`` and ``audit`` are the total cost and the
    letters of all edits; ``repaired_sha256`` digests the lines ``role:text`` of what is left.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", kind), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())
        ])
        return _batched(((conv_id, *_summary(messages)) for conv_id, messages in _conversations(batches)), schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ordered = _in_order(conversations)
    kind = to_arrow_type(ordered.schema["conv_id"].dataType)
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in counts)
    return ordered.mapInArrow(summaries, f"conv_id {id_type}, {columns}, audit string, repaired_sha256 string")

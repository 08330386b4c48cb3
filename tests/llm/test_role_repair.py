"""Role repair against every possible list of edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

from eventflat.llm.role_repair import Message, fault_of, repair, repair_summaries, repaired_messages

SOUND = re.compile("(s?(ua)+)?")


def best_by_trying_all(messages):
    """(cost, audit) by trying all edits of every message, with up to three insertions before each and at the end."""
    states = {("", ""): 0}  # (role initials, audit) -> cost

    def inserted(states):
        found = dict(states)
        for _ in range(3):
            for (roles, audit), cost in list(found.items()):
                for role in "ua":
                    found.setdefault((roles + role, audit + "I"), cost + 2)
        return found

    for m in messages:
        fault, after = fault_of(m), {}
        for (roles, audit), cost in inserted(states).items():
            steps = [(roles, "D", 3)]
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                steps += [(roles + m.role[:1], "K", late), (roles + "u", "R", 2 + late), (roles + "a", "R", 2 + late)]
            for to, letter, extra in steps:
                if re.fullmatch("s?(ua)*u?", to):
                    key = (to, audit + letter)
                    after[key] = min(after.get(key, 99), cost + extra)
        states = after
    return min((cost, audit) for (roles, audit), cost in inserted(states).items() if SOUND.fullmatch(roles))


def test_repair_is_the_cheapest_of_all():
    rng = random.Random(4)
    texts = ["Yes.", "And then", "", " \n", "No!"]
    for _ in range(250):
        seen, messages = set(), []
        for turn in range(rng.randrange(5)):
            role, text = rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)
            messages.append(Message(turn, role, text, (role, text) in seen))
            seen.add((role, text))
        edits = list(repair(iter(messages)))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == best_by_trying_all(messages)
        assert [e.message.turn for e in edits if e.message] == [m.turn for m in messages]
        assert SOUND.fullmatch("".join(e.role[0] for e in edits if e.role))


def test_long_conversation_is_handed_on_before_it_ends():
    given = 0

    def messages():
        nonlocal given
        for given in range(5000):
            yield Message(given, "user" if given % 2 == 0 else "assistant", f"Line {given}.", False)

    edits = repair(messages())
    next(edits)
    assert given < 200
    assert {e.letter for e in edits} == {"K"}


def test_tables_with_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string, place int"
    rows = [
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello?", 7), (1, 4, "assistant", "Hello.", 7),
        (2, 0, "user", "Same.", 7), (2, 0, "user", "Same.", 7), (2, None, None, None, None),
        (None, 3, "assistant", "Alone", 7),
    ]
    table = spark.createDataFrame(rows, schema)
    found = {r["conv_id"]: r for r in repair_summaries(table).collect()}
    assert found[1]["audit"] == "KKK" and found[1]["cost"] == 0 and found[1]["gaps"] == 2
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest()
    two = found[2]
    assert (two["audit"], two["cost"], two["blank"], two["duplicate"], two["illegal"]) == ("DKDI", 8, 1, 1, 2)
    assert found[None]["truncated"] == 1
    messages = repaired_messages(table).where("conv_id = 2").orderBy("place").collect()
    assert "".join(m["edit"] for m in messages) == two["audit"]
    assert repair_summaries(table.limit(0)).count() == 0 and repaired_messages(table.limit(0)).count() == 0

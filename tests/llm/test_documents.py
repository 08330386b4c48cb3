"""Corpus operators against brute-force versions, on small made-up documents with odd rows among them."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from eventflat.llm.contamination import benchmark_hits, drop_contaminated, remove_benchmark_spans
from eventflat.llm.fingerprints import compare_with_edits, fingerprints
from eventflat.llm.near_duplicates import drop_near_duplicates, near_duplicates
from eventflat.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, leader long, row string"


def prose(random: Random, n: int) -> list[str]:
    return ["".join(random.choice("abcdeéß") for _ in range(random.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Documents with copies, near copies at all distances, shared passages, and odd texts."""
    random = Random(5)
    base, passage = prose(random, 120), prose(random, 110)
    found: list[str | None] = [None, "", "  \n\t", "one", "ONE", "two words", "x" * 3000, "ab " * 900, " ".join(base)]
    for i in range(60):
        own = list(base)
        for _ in range(i // 3):
            own[random.randrange(len(own))] = f"w{random.random()}"
        found.append(" ".join(own))
    for _ in range(12):
        found.append(" ".join(prose(random, 90) + passage + prose(random, 40)))
    return dict(enumerate([*found, found[20], found[-1]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents, with columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", 7, "r") for i, t in texts.items()], SCHEMA).repartition(3)


def components(texts: dict[int, str | None]) -> dict[int, int]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    of = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = {k: low if v == high else v for k, v in of.items()}
    return of


def test_near_duplicate_groups(docs, texts):
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    expected = components(texts)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert all(r["kept"] == (i == expected[i]) for i, r in got.items())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_of_rows_without_or_with_repeated_id(spark):
    rows = [(None, "a b c d e f"), (None, None), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    found = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "None", "None"]


@pytest.mark.parametrize("group_rows", [100_000, 1])
def test_repeated_passages(docs, texts, group_rows):
    seen: dict[bytes, int] = defaultdict(int)
    data = {i: (t or "").encode() for i, t in texts.items()}
    for d in data.values():
        for s in range(len(d) - 399):
            seen[d[s : s + 400]] += 1
    for row in remove_repeated_passages(docs, group_rows).collect():
        d = data[row["doc_id"]]
        gone = {k for s in range(len(d) - 399) if seen[d[s : s + 400]] > 1 for k in range(s, s + 400)}
        assert row["kept"] == bytes(b for k, b in enumerate(d) if k not in gone)
        assert gone == {k for span in row["removed"] for k in range(span["start"], span["end"])}


@pytest.mark.parametrize("automaton_words", [200_000, 20])
def test_benchmark_hits(spark, docs, texts, automaton_words):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = word.findall(texts[8])
    items = {"1": " ".join(long[10:40]), "2": "Two, WORDS!", "3": None, "4": "...", "5": " ".join(long[30:60]), "6": long[0]}
    windows = defaultdict(set)
    for i, t in items.items():
        w = word.findall((t or "").lower())
        for k in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[k : k + 13])].add(i)
    got = benchmark_hits(docs, spark.createDataFrame([*items.items()], "item_id string, text string"), automaton_words)
    for row in got.collect():
        w = word.findall((texts[row["doc_id"]] or "").lower())
        hit, having = set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if k + n <= len(w) and tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    having |= windows[tuple(w[k : k + n])]
        assert ({h["word"] for h in row["hit"]}, set(row["items"]), row["n_words"]) == (hit, having, len(w))


def test_contaminated_documents_go(spark, docs, texts):
    left = drop_contaminated(docs, spark.createDataFrame([(1, texts[8])], "item_id long, text string"))
    gone = set(texts) - {r["doc_id"] for r in left.collect()}
    assert 8 in gone and not gone & {0, 1, 2, 3, 70} and left.columns == docs.columns
    assert drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == docs.count()


def test_benchmark_spans_are_cut_out(spark):
    # Made-up items of 20 and 4 words, planted in texts with accents and odd blanks.
    long, short = " ".join(f"item{i}x" for i in range(20)), "vier kleine testwort hier"
    own = " ".join(f"é own{i}" for i in range(100))
    rows = {
        1: (f"{own}\n{long.upper()}! {own}", f"{own}\n! {own}", 20),
        2: (f"{own} {short} {own}", f"{own} {short} {own}", 0),
        3: (f"ß {short}.", "ß .", 4),
        4: (long, "", 20),
        5: (f"{long} a {long}", " a ", 40),
        6: (None, None, 0),
        7: ("", "", 0),
    }
    docs = spark.createDataFrame([(i, text, 0) for i, (text, _, _) in rows.items()], "doc_id long, text string, row int")
    items = spark.createDataFrame([(1, long), (2, short), (3, None)], "item_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_benchmark_spans(docs, items).collect()}
    assert got == {i: (text, n) for i, (_, text, n) in rows.items()}
    assert drop_contaminated(docs.withColumnRenamed("row", "_row"), items).columns == ["doc_id", "text", "_row"]


def test_fingerprints_of_edited_texts(docs, texts):
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        assert got[i]["edited_text"] == own[: len(own) - half] + other[:half]
        assert 0 <= got[i]["near_edited"] <= 1
    assert got[20]["fingerprint"] == got[len(texts) - 2]["fingerprint"]


def test_fingerprints_share_a_hash_where_texts_share_51_bytes(spark):
    random = Random(1)
    shared = "".join(random.choice("abcdefgh ") for _ in range(51))
    rows = [(i, "".join(random.choice("ijklmno ") for _ in range(200)) + shared + "pq" * i) for i in range(20)]
    found = [set(r["hashes"]) for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert set.intersection(*found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert compare_with_edits(none).count() == 0

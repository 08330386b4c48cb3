"""Models by held-out accuracy, mixing, sharding and conversations by exact rules, and the whole pipeline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import exp, log
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventflat.llm.language import document_languages, identify_languages
from eventflat.llm.licenses import find_licenses
from eventflat.llm.mixing import mix_sources, mixed_documents, source_targets
from eventflat.llm.quality import score_quality
from eventflat.llm.quotations import link_quotations
from eventflat.llm.sharding import communication_matrix, shuffle_into_shards
from tests.conftest import tables

GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")


def test_held_out_languages(spark, documents):
    found = document_languages(spark, tables("sf0.01")).where("held_out").join(documents, "doc_id")
    right = found.where("lang = lang_pred").count()
    assert right >= 0.97 * found.count()


def test_languages_of_texts_without_letters(spark, documents):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = ?"), (4, "the and of the")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(rows, documents).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert {r["lang_pred"] for r in identify_languages(rows, documents.limit(0)).collect()} == {"und"}


def test_quality_separates_labels(spark, documents):
    labels = spark.read.parquet(f"{tables('sf0.01')}/labels.parquet")
    # Half of the labels teach, the other half judge.
    found = score_quality(documents, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r["quality"]: r["share"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] >= 0.97 and share[0] <= 0.15


def test_quality_of_odd_texts(spark, documents):
    odd = spark.createDataFrame([(1, None, None), (None, "", "en"), (3, "abc", "xx")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in score_quality(odd, none).collect()] == [True] * 3


def kneser_ney(texts: list[bytes], discounts) -> Callable[[bytes], float]:
    """The odds of an n-gram's last byte, from dictionaries."""
    counts = {5: Counter(t[i : i + 5] for t in texts for i in range(len(t) - 4))}
    for n in (4, 3, 2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    off, total, freed = {}, Counter(), Counter()
    for n, grams in counts.items():
        off[n] = discounts(Counter(grams.values()))
        for g, c in grams.items():
            total[g[:-1], n] += c
            freed[g[:-1], n] += off[n][min(c, 3) - 1]

    def odds(g: bytes) -> float:
        n = len(g)
        if not n:
            return 1 / 256
        context = g[:-1], n
        if not total[context]:
            return odds(g[1:])
        c = counts[n][g]
        return ((c - off[n][min(c, 3) - 1] if c else 0) + freed[context] * odds(g[1:])) / total[context]

    return odds


def modified_discounts(sizes: Counter) -> list[float]:
    n = [max(1, sizes[i]) for i in (1, 2, 3, 4)]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(i - 0.1, max(0.1, i - (i + 1) * share * n[i] / n[i - 1])) for i in (1, 2, 3)]


@pytest.mark.parametrize("common_grams", [1 << 16, 10])
def test_perplexity_is_that_of_the_exact_model(spark, common_grams):
    # Made-up words; the last documents have n-grams, and one a byte, that the trusted ones lack.
    random = Random(3)
    texts = [" ".join("".join(random.choices("abcdefg", k=random.randint(1, 6))) for _ in range(60)) for _ in range(40)]
    texts += ["".join(random.choices("abcdefgh ", k=300)), "zzzzzz\u00e9 gfedcba", "abcd", texts[0]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs = docs.unionByName(docs.where("doc_id = 41")).repartition(3)
    labels = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    judges = {r["doc_id"] for r in labels.where("pmod(xxhash64(doc_id), 5) = 0").collect()}
    odds = kneser_ney([t.encode() for i, t in enumerate(texts[:40]) if i not in judges], modified_discounts)
    grams = [[t.encode()[i : i + 5] for i in range(len(t.encode()) - 4)] for t in texts]
    costs = [-sum(log(odds(g)) for g in gs) for gs in grams]
    mean = sum(costs[i] for i in judges) / sum(len(grams[i]) for i in judges)
    got = score_quality(docs, labels, common_grams).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        i = r["doc_id"]
        assert r["perplexity"] == (pytest.approx(exp((costs[i] + 200 * mean) / (len(grams[i]) + 200)), rel=1e-5) if grams[i] else None)


def test_licenses(spark, documents):
    # Notices as projects write them, and texts that only speak of licences.
    rows = [
        (1, "Some text.\nReleased under the MIT License."),
        (2, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
        (3, "He lost his driving licence on the way."),
        (4, "Plain text."),
        (5, None),
        (5, ""),
        (6, "Some text\n\n" + GPL_HEADER + "\n\nMore text"),
        (7, "Available under CC BY 4.0"),
        (8, "Released under the MIT License\nLicensed under CC BY-NC 4.0"),
    ]
    small = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_licenses(small.unionByName(documents.select((-F.col("doc_id") - 1).alias("doc_id"), "text"))).where("doc_id > 0")
    got = sorted((r["doc_id"], sorted(r["licenses"])) for r in found.collect())
    assert got == [(1, ["MIT"]), (2, ["Apache-2.0", "CC-BY-NC"]), (3, ["unknown"]), (4, []), (5, []), (5, []), (6, ["GPL"]), (7, ["CC-BY"]), (8, ["CC-BY-NC", "MIT"])]


def test_related_licence_families_are_told_apart(spark, documents):
    # Made-up notices in wordings that the templates don't have, with the family that each names.
    gnu = "{} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation."
    notices = [
        ("GPL", gnu.format("This program", "General")),
        ("LGPL", gnu.format("This library", "Lesser General")),
        ("AGPL", gnu.format("This server", "Affero General")),
        ("LGPL", "The module is licensed under the GNU Lesser General Public License, version 3."),
        ("AGPL", "Our code is licensed under the GNU Affero General Public License version 3 or later."),
        ("CC-BY", "All photos are licensed under CC BY 4.0."),
        ("CC-BY-SA", "Text available under CC BY-SA 3.0."),
        ("CC-BY-ND", "The report is licensed under CC BY-ND 4.0"),
        ("CC-BY-NC-SA", "Slides: licensed under CC BY-NC-SA 4.0"),
        ("CC-BY-NC-ND", "This article is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
        ("CC-BY-SA", "These notes are licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY", "The book is licensed under a Creative Commons Attribution 4.0 International License."),
        ("ISC", "This tool is licensed under the ISC license."),
        ("BSD", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that these conditions are met:"),
        ("unknown", "Licensed under the Foobar Community License 7."),
        ("unknown", "Licensed under CC BY-XY 4.0"),
    ]
    small = spark.createDataFrame([(i + 1, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = find_licenses(small.unionByName(documents.select((-F.col("doc_id") - 1).alias("doc_id"), "text"))).where("doc_id > 0")
    got = {r["doc_id"]: r["licenses"] for r in found.collect()}
    named = [(family, got[i + 1]) for i, (family, _) in enumerate(notices)]
    # No notice names a wrong family, and nearly all name the right one.
    assert [n for n in named if n[1] not in ([n[0]], ["unknown"])] == []
    assert sum(n[1] == [n[0]] for n in named) >= len(named) - 1, named


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = {"a": 1000, "b": 10, "c": 300, "d": 0, None: 50}
    got = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()}
    weights = dict(zip(sizes, (3, 1, 2, 3, 1), strict=True))
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert got == pytest.approx({s: 2 * sizes[s] if s in full else weights[s] * level for s in sizes})


def test_mix_fills_budgets_with_whole_documents(spark, documents):
    odd = spark.createDataFrame([(None, None, None, None, None), (7, "", "en", "src1", 0)], DOCS)
    docs = documents.unionByName(odd)
    taken = mix_sources(docs)
    assert taken.where("taken > 2 * size or taken < 0").count() == 0 and taken.count() == docs.count()
    assert taken.where("size > 0 and taken % size != 0").count() == 0
    by_target = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("longest"))
    assert by_target.where("abs(taken - target) > 1 + longest / 2").count() == 0
    words = F.size(F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    clashing = docs.withColumns({c: F.lit(1) for c in ("row", "copies", "given", "_row")})
    mixed = mixed_documents(clashing)
    assert mixed.columns == clashing.columns
    assert mixed.agg(F.sum(words)).first()[0] == taken.agg(F.sum("taken")).first()[0]
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text").unionAll(docs.select("doc_id", "text"))).count() == 0


def test_shards_are_exact(spark):
    rows = spark.range(1003).select((F.col("id") % 400).alias("doc_id"), F.lit("other").alias("slot"), F.lit(None).alias("part"), F.lit(1).alias("_part"))
    got = shuffle_into_shards(rows, ["doc_id"], 7).collect()
    slots = Counter((r["shard"], r["slot"]) for r in got)
    sizes = Counter(r["shard"] for r in got)
    assert set(sizes.values()) == {143, 144} and set(slots) == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert Counter(r["doc_id"] for r in got) == Counter(i % 400 for i in range(1003))
    assert shuffle_into_shards(rows.limit(0), ["doc_id"]).count() == 0


def test_communication_matrix_follows_the_law():
    matrices = [communication_matrix([30, 50, 21], 4, seed) for seed in range(400)]
    for m in matrices:
        assert [sum(row) for row in m] == [30, 50, 21] and [sum(c) for c in zip(*m, strict=True)] == [26, 25, 25, 25]
    firsts = [m[0][0] for m in matrices]
    mean = sum(firsts) / 400
    assert mean == pytest.approx(30 * 26 / 101, abs=0.35)
    assert sum((x - mean) ** 2 for x in firsts) / 400 == pytest.approx(30 * 26 / 101 * 75 / 101 * 71 / 100, rel=0.3)


def test_conversations_in_reply_order(spark):
    # A made-up exchange; ids give no hint of the order.
    rows = [
        ("c", 9, "Where is it?"),
        ("c", 4, "> where  is it?\nIn the box."),
        ("c", 7, "> > Where is it?\n> In the box.\nWhich box?"),
        ("c", 1, "> Unknown words.\nHello"),
        ("c", 2, None),
        ("d", 3, "> In the box.\nAnother place"),
        ("e", 1, "> b\na"),
        ("e", 2, "> a\nb"),
    ]
    messages = spark.createDataFrame(rows, "conversation string, message long, text string").withColumn("role", F.lit("user"))
    got = {(r["conversation"], r["message"]): (r["root"], r["depth"], r["text"]) for r in link_quotations(messages).collect()}
    assert got == {
        ("c", 9): (9, 0, "Where is it?"),
        ("c", 4): (9, 1, "In the box."),
        ("c", 7): (9, 2, "Which box?"),
        ("c", 1): (1, 0, "Hello"),
        ("c", 2): (2, 0, ""),
        ("d", 3): (3, 0, "Another place"),
        ("e", 1): (None, None, "a"),
        ("e", 2): (None, None, "b"),
    }


def test_replies_to_parts_of_messages(spark):
    # A made-up exchange with partial quotations and answers between them.
    rows = [
        (8, "When do we meet?\n\nWho brings\nthe cake?\n\nThanks"),
        (3, "> When do we meet?\nAt noon.\n\n> Who brings the cake?\nI do."),
        (5, "> > When do we meet?\n> At noon.\n> > Who brings the cake?\n> I do.\nGood.\nThanks"),
        (1, "> I do.\nWith cherries?"),
        (2, "> Good.\n> Thanks\nBye"),
    ]
    messages = spark.createDataFrame(rows, "message long, text string").select("*", F.lit("c").alias("conversation"), F.lit("user").alias("role"))
    got = {r["message"]: (r["parent"], r["root"], r["depth"]) for r in link_quotations(messages).collect()}
    assert got == {8: (None, 8, 0), 3: (8, 8, 1), 5: (3, 8, 2), 1: (3, 8, 2), 2: (5, 8, 3)}


def test_pipeline(spark):
    result = corpus_pipeline.run(spark, tables("sf0.001"))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1

"""Licence notices in documents.

A logistic regression over the words and word pairs of customary notices tells licence families from other text, paragraph
by paragraph.  Wrapped lines are joined first, and each line is also judged alone, since a list of notices may
have no blank lines.  It learns from notice templates, whole and in part, and from a bounded sample of
corpus paragraphs.  Its confidence limit is the highest that held-out
paragraphs of the sample reach, so ordinary text stays below.  A family is reported only if the paragraph also has most words of one
of its templates, and every word pair that sets this template apart from similar ones of other families: "gnu lesser" is
not "gnu general".  A notice that no family explains is ``unknown``.

Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.text_arrays import row_key

#: Customary notices and main sentences by licence family, lower-cased and without punctuation.
TEMPLATES = [
    ("MIT", "released under the mit license"),
    ("MIT", "licensed under the mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("MIT", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("Apache-2.0", "licensed under the apache license version 2 0"),
    ("Apache-2.0", "you may not use this file except in compliance with the license"),
    ("BSD", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("BSD", "licensed under the 3 clause bsd license"),
    ("ISC", "licensed under the isc license"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("EPL-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("CC0", "licensed under cc0 1 0 universal"),
    ("Unlicense", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "copyright all rights reserved"),
    ("proprietary", "all rights reserved"),
]
for family, name in [("GPL", "general"), ("LGPL", "lesser general"), ("AGPL", "affero general")]:
    TEMPLATES += [
        (family, f"this work is licensed under the gnu {name} public license version 3"),
        (family, f"this program is free software you can redistribute it under the terms of the gnu {name} public license"),
    ]
for family, name in [
    ("CC-BY", "attribution"),
    ("CC-BY-SA", "attribution sharealike"),
    ("CC-BY-ND", "attribution noderivatives"),
    ("CC-BY-NC", "attribution noncommercial"),
    ("CC-BY-NC-SA", "attribution noncommercial sharealike"),
    ("CC-BY-NC-ND", "attribution noncommercial noderivatives"),
]:
    for version, scope in [("3 0", "unported"), ("4 0", "international")]:
        TEMPLATES += [
            (family, f"licensed under {family.lower().replace('-', ' ')} {version}"),
            (family, f"licensed under a creative commons {name} {version} {scope} license"),
        ]
#: A paragraph with one of these speaks of licences, whether or not a template explains it.
ANCHORS = ("license", "licence", "permission is", "redistribution", "rights reserved")
OTHER, UNKNOWN = "other", "unknown"
#: Corpus paragraphs that the classifier learns from.
SAMPLE_PARAGRAPHS = 3000
#: One in so many of them isn't learnt from but sets the confidence limit.
HELD_OUT = 4
#: Least part of a template's words that a confirmed paragraph has.
AGREEMENT = 0.8
#: Paragraphs end at lines without words and at line ends that end a sentence; other line ends are wraps.
PARAGRAPH_END = r"(?<=[.!?])[ \t]*[\r\n]\s*|\r?\n[^\p{L}\p{N}\r\n]*\r?\n\s*"
#: Template words that ordinary text is full of.
FREQUENT = {"under", "this", "with", "without", "the", "by", "you", "may", "not", "use", "any", "all", "and", "for", "that"}


def telling_words() -> list[str]:
    """Words of which every paragraph that reaches the agreement limit with a template has one.

    Such a paragraph lacks at most a few of the template's words, so one more than these is enough.
    """
    found = set()
    for _, template in TEMPLATES:
        words = sorted(set(template.split()), key=lambda w: (w in FREQUENT, -len(w), w))
        lacking = sum((len(words) - k) / len(words) >= AGREEMENT for k in range(1, len(words)))
        found |= set(words[: lacking + 1])
    return sorted(found)


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _may_be_notice(text: Column) -> Column:
    """True for all text that speaks of licences or can agree with a template."""
    found = F.rlike(F.lower(text), F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(telling_words())})(?![\p{{L}}\p{{N}}])"))
    return found | _has_anchor(text)


def _has_anchor(text: Column) -> Column:
    found = F.lit(False)
    for anchor in ANCHORS:
        found = found | F.contains(F.lower(text), F.lit(anchor))
    return found


def word_pairs(text: str) -> set[str]:
    words = text.split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def distinguishing_pairs(family: str, template: str) -> list[str]:
    """Word pairs that a template has and a similar template of another family lacks."""
    words, found = set(template.split()), set()
    for other, similar in TEMPLATES:
        if other != family and len(words & set(similar.split())) >= AGREEMENT * len(words):
            found |= word_pairs(template) - word_pairs(similar)
    return sorted(found)


def _agreement(words: Column, pairs: Column | None = None, family: Column | None = None) -> Column:
    """The largest part of a template's words that is among ``words``.

    With ``family`` only its templates count, and only those whose distinguishing pairs are all among ``pairs``; 0 if there is none.
    """
    def listed(texts: list[str]) -> Column:
        return F.split(F.lit("|".join(texts)), "[|]") if texts else F.array().cast("array<string>")

    known = F.array(*[
        F.struct(F.lit(f).alias("f"), listed(sorted(set(t.split()))).alias("w"), listed(distinguishing_pairs(f, t)).alias("own"))
        for f, t in TEMPLATES
    ])
    if family is not None:
        known = F.filter(known, lambda t: (t["f"] == family) & (F.size(F.array_except(t["own"], pairs)) == 0))
    shares = F.transform(known, lambda t: F.size(F.array_intersect(t["w"], words)) / F.size(t["w"]))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def train(docs: DataFrame):
    """(fitted stages, family names by number, confidence limit)."""
    spark = docs.sparkSession
    templates = spark.createDataFrame(TEMPLATES, "family string, template string").withColumn("words", F.split("template", " "))
    # A notice may be cut or stand within a longer sentence, so long parts of templates are examples too.
    n = F.size("words")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(F.lit(3), n - 4)))).alias("start")
    cut = templates.select("family", "words", starts).select(
        "family", F.expr("slice(words, start + 1, size(words) - start)").alias("words")
    )
    # One paragraph of each text, drawn by hash; the smallest hashes make the sample.
    lines = F.filter(F.split("text", PARAGRAPH_END), lambda p: ~_has_anchor(p) & (F.trim(p) != ""))
    one = F.get(lines, F.pmod(F.xxhash64("text"), F.greatest(F.size(lines), F.lit(1))).cast("int"))
    # Only hashes below twice the sample's share are ordered.
    highest = int((1 << 63) * min(1.0, 2 * SAMPLE_PARAGRAPHS / max(1, docs.count())))
    drawn = docs.select(F.shiftrightunsigned(F.xxhash64("text"), 1).alias("drawn"), "text").where(
        F.col("text").isNotNull() & (F.col("drawn") <= highest - 1)
    )
    drawn = drawn.orderBy("drawn").limit(SAMPLE_PARAGRAPHS)
    other = drawn.select(one.alias("line")).where("line is not null").select(F.lit(OTHER).alias("family"), normal_words(F.col("line")).alias("words"))
    # A notice among them would be learnt as other text.
    other = other.where(_agreement(F.col("words")) < AGREEMENT)
    # Without any documents one empty example still gives the class.
    empty = spark.range(1).select(F.lit(OTHER).alias("family"), F.array().cast("array<string>").alias("words"))
    rows = cut.unionByName(other).unionByName(empty).repartition(4).cache()
    held_out = (F.col("family") == OTHER) & (F.pmod(F.xxhash64("words"), F.lit(HELD_OUT)) == 0) & (F.size("words") > 0)
    # Other words say nothing about the family, so the model grows with the notices alone.
    grams = sorted(set().union(*[word_pairs(t) | set(t.split()) for _, t in TEMPLATES]))
    stages = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="select *, concat(words, pairs) as grams from __THIS__"),
        CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="features").setBinary(True),
        LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(rows.where(~held_out))
    names = list(fitted.stages[0].labels)
    best = F.array_max(F.transform(vector_to_array("probability"), lambda p, i: F.when(i != names.index(OTHER), p)))
    limit = fitted.transform(rows.where(held_out)).agg(F.max(best)).first()[0]
    rows.unpersist()
    return fitted, names, max(0.5, limit or 0.0)


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, notices) for every row of ``docs`` (doc_id, text).

    ``notices`` lists each licence paragraph with its family, the classifier's confidence and the agreement
    with the family's nearest template; ``licenses`` lists the distinct families.  A
    paragraph that speaks of licences but that classifier or templates don't confirm, whole or in any line, has family
    ``unknown``.  Both lists are empty for other texts, null included.  Other columns are ignored.
    """
    fitted, names, limit = train(docs)
    paragraphs = F.when(_may_be_notice(F.col("text")), F.filter(F.split("text", PARAGRAPH_END), _may_be_notice))
    tagged = docs.select("doc_id", row_key().alias("row"), paragraphs.alias("paragraphs"))
    notes = tagged.where("paragraphs is not null").select("row", F.explode(F.array_distinct("paragraphs")).alias("whole")).distinct()
    lines = F.filter(F.split("whole", "[\\r\\n]+"), _may_be_notice)
    notes = notes.select("row", "whole", F.explode(F.array_distinct(F.concat(F.array("whole"), lines))).alias("paragraph"))
    probability = vector_to_array("probability")
    families = F.array(*[F.lit(n) for n in names])
    scored = fitted.transform(notes.select("row", "whole", "paragraph", normal_words(F.col("paragraph")).alias("words"), F.lit(OTHER).alias("family")))
    best = F.array_max(
        F.transform(F.slice(probability, 1, len(names)), lambda p, i: F.when(F.get(families, i) != OTHER, F.struct(p.alias("p"), F.get(families, i).alias("f"))))
    )
    agreement = _agreement(F.col("words"), F.col("pairs"), F.col("best.f"))
    judged = scored.withColumn("best", best).withColumn("agreement", agreement)
    confirmed = (F.col("best.p") >= limit) & (F.col("agreement") >= AGREEMENT)
    notice = F.struct(
        F.when(confirmed, F.col("best.f")).otherwise(UNKNOWN).alias("family"),
        F.col("best.p").alias("confidence"),
        F.col("agreement"),
        F.col("paragraph"),
    )
    # Confirmed lines stand for their paragraph, unless it as a whole names another family.
    one = F.col("paragraph") == F.col("whole")
    by_paragraph = judged.select("row", "whole", one.alias("one"), notice.alias("notice")).groupBy("row", "whole").agg(
        F.collect_list(F.when(~F.col("one") & (F.col("notice.family") != UNKNOWN), F.col("notice"))).alias("lines"),
        F.max(F.when(F.col("one"), F.col("notice"))).alias("notice"),
    )
    named = F.exists("lines", lambda x: (x["family"] == F.col("notice.family")) | (F.col("notice.family") == UNKNOWN))
    silent = (F.col("notice.family") == UNKNOWN) & ~_has_anchor(F.col("whole"))
    found = F.concat("lines", F.when(named | silent, F.slice(F.array("notice"), 1, 0)).otherwise(F.array("notice")))
    # A text's own notices come together here, never more than its lines.
    by_row = by_paragraph.select("row", F.explode(found).alias("notice")).groupBy("row").agg(
        F.array_sort(F.collect_set("notice")).alias("notices")
    )
    return (
        tagged.select("doc_id", "row")
        .join(by_row, "row", "left")
        .select(
            "doc_id",
            F.coalesce(F.array_distinct(F.transform("notices", lambda x: x["family"])), F.array().cast("array<string>")).alias("licenses"),
            F.coalesce("notices", F.array().cast("array<struct<family:string,confidence:double,agreement:double,paragraph:string>>")).alias("notices"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

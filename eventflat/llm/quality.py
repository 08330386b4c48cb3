"""Text quality by the perplexity of an n-gram model.

An interpolated modified Kneser-Ney model over five bytes is trained on trusted documents.
Its counts and odds are DataFrames that grow with the text, and every n-gram has its own row.  The n-grams of the
documents are counted for each document and joined to their costs, sharded by n-gram.  Only a fixed number of the commonest
are looked up in place, since all rows of a common n-gram would meet in one task.
A document is rejected when the model finds it less likely, for each byte, than
nearly all trusted text of its language.  A fifth of the trusted documents set that limit and are kept from
training, since a model finds text that it has seen too likely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.llm.components import broadcast_if_small, stored
from eventflat.llm.text_arrays import ROW, row_key, slabs

ORDER = 5
#: Costs are whole numbers of this part of a nat, so that their sums don't depend on the order.
STEPS = 1_000_000
#: The commonest n-grams of the documents, which every task looks up itself.
COMMON_GRAMS = 1 << 16
#: Trusted documents of a language with a lower cost than its limit, and how far beyond this quantile,
#: in distances from the median, the limit lies.
QUANTILE, SLACK = 0.99, 1.0
#: Every document counts as if it had so many more bytes at its language's mean cost; a few odd words are no evidence.
PRIOR_BYTES = 200


def _suffix(n: int) -> Column:
    """The last ``n`` bytes of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed n-grams by start, whether each lies within one text)."""
    size = max(0, len(data) - ORDER + 1)
    packed = np.zeros(size, np.uint64)
    for i in range(ORDER):
        packed = (packed << np.uint64(8)) | data[i : i + size]
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:size]
    return packed, np.arange(size) + ORDER <= text_end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n) summed over a task, or over a part of it once that has millions of n-grams."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for _, data, offsets in slabs(batch.column("text")):
            packed, whole = _grams(data, offsets)
            fresh, n = np.unique(packed[whole], return_counts=True)
            both = np.concatenate((grams, fresh))
            order = np.argsort(both, kind="stable")
            both, n = both[order], np.concatenate((counts, n))[order]
            first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))) if len(both) else order
            grams, counts = both[first], np.add.reduceat(n, first) if len(first) else n
            if len(grams) > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)], names=["gram", "n"])
                grams, counts = grams[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)], names=["gram", "n"])


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) of all n-grams of the highest order in ``texts`` (text)."""
    return texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """How much to take off counts of one, two, and three or more."""
    return _discounts_of(counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first())


def _discounts_of(having: Iterable[int]) -> list[float]:
    """The discounts, from how many n-grams have a count of one, two, three and four."""
    n1, n2, n3, n4 = (max(1, x) for x in having)
    share = n1 / (n1 + 2 * n2)
    return [min(i - 0.1, max(0.1, i - (i + 1) * share * b / a)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _odds_of_last(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Odds of each last byte (column) after each context (row), seen or not, from counts and the odds without the context."""
    off = np.array([0, *_discounts_of((counts == i).sum() for i in (1, 2, 3, 4))])[np.minimum(counts, 3)]
    total = counts.sum(1, keepdims=True)
    leave = np.where(total > 0, off.sum(1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - off) / np.maximum(total, 1) + leave * below


def _pair_odds(counts: DataFrame) -> DataFrame:
    """(gram, p) of all 65,536 pairs of bytes, from the counts (gram, n) of those seen."""
    found = counts.toPandas()  # at most as many rows
    pairs = np.zeros(1 << 16, np.int64)
    pairs[found["gram"]] = found["n"]
    pairs = pairs.reshape(256, 256)
    single = _odds_of_last((pairs > 0).sum(0)[None, :], np.full((1, 256), 1 / 256))
    table = pa.table({"gram": np.arange(1 << 16), "p": _odds_of_last(pairs, single).ravel()})
    return stored(counts.sparkSession.createDataFrame(table).coalesce(1), "ngram-odds")


def train(texts: DataFrame) -> tuple[dict[int, DataFrame], dict[int, DataFrame]]:
    """(odds (gram, p) of seen n-grams by n, odds (context, leave) of leaving a context by its length) from all of ``texts`` (text).

    The odds of pairs of bytes are complete, so shorter n-grams aren't needed.
    """
    counts = {ORDER: stored(count_grams(texts), "ngrams")}
    for n in range(ORDER - 1, 1, -1):
        counts[n] = counts[n + 1].groupBy(_suffix(n).alias("gram")).agg(F.count("*").alias("n"))
    seen, left = {2: _pair_odds(counts[2])}, {}
    for n in range(3, ORDER + 1):
        off = _discounts(counts[n])
        discount = F.element_at(F.array(*map(F.lit, off)), F.least(F.col("n"), F.lit(3)).cast("int"))
        grams = counts[n].withColumn("context", F.shiftright("gram", 8)).withColumn("off", discount)
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("leave"))
        contexts = stored(contexts, "ngram-contexts")
        joined = _with_shorter(grams.join(contexts, "context"), seen[n - 1], n)
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("leave") * F.col("below")
        seen[n] = stored(joined.select("gram", p.alias("p")), "ngram-odds")
        left[n - 1] = contexts.select("context", "leave")
    return seen, left


def _with_shorter(grams: DataFrame, shorter: DataFrame, n: int) -> DataFrame:
    """``grams`` with the odds of their last n - 1 bytes as ``below``."""
    shorter = shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
    # Pairs of bytes are few whatever the text.
    return grams.withColumn("suffix", _suffix(n - 1)).join(F.broadcast(shorter) if n == 3 else shorter, "suffix")


def gram_costs(grams: DataFrame, seen: dict[int, DataFrame], left: dict[int, DataFrame]) -> DataFrame:
    """(gram, cost) for each of the distinct ``grams`` (gram); unseen ones leave their context for a shorter one."""
    wanted = {ORDER: grams.select("gram")}
    for n in range(ORDER - 1, 2, -1):
        wanted[n] = wanted[n + 1].select(_suffix(n).alias("gram")).distinct()
    odds = seen[2]
    for n in range(3, ORDER + 1):
        found = wanted[n].join(seen[n], "gram", "left").withColumn("context", F.shiftright("gram", 8)).join(left[n - 1], "context", "left")
        backed_off = F.coalesce("leave", F.lit(1.0)) * F.col("below")
        odds = _with_shorter(found, odds, n).select("gram", F.coalesce("p", backed_off).alias("p"))
    return odds.select("gram", F.round(-F.log("p") * STEPS).cast("long").alias("cost"))


def _score(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """The cost of each text's common n-grams, and its other n-grams with their counts."""
    keys, costs = common.value
    for batch in batches:
        totals, grams, times, lengths = [np.zeros(0)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, data, offsets in slabs(batch.column("text"), 1 << 18):
            packed, whole = _grams(data, offsets)
            found, which = np.unique(packed[whole], return_inverse=True)
            n_texts = len(offsets) - 1
            text = np.repeat(np.arange(n_texts), np.diff(offsets))[: len(packed)][whole]
            spot = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            known = keys[spot] == found
            totals.append(np.bincount(text, np.where(known, costs[spot], 0)[which], n_texts))
            rare = ~known[which]
            pairs, n = np.unique(text[rare] * len(found) + which[rare], return_counts=True)
            owner, gram = np.divmod(pairs, max(1, len(found)))
            grams.append(found[gram])
            times.append(n)
            lengths.append(np.bincount(owner, minlength=n_texts))
        ends = pa.array(np.cumsum(np.concatenate(lengths)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int64))) for x in (grams, times)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("at", "row", "doc_id", "lang", "n_scored")), pa.array(np.concatenate(totals).astype(np.int64)), *lists],
            names=["at", "row", "doc_id", "lang", "n_scored", "cost", "grams", "times"],
        )


def document_costs(docs: DataFrame, texts: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """(row, doc_id, lang, n_scored, cost) for every row of ``docs``, by a model of ``texts``; the cost is in nats."""
    grams = stored(count_grams(docs), "document-ngrams")
    costs = stored(gram_costs(grams, *train(texts)).join(grams, "gram"), "ngram-costs")
    common = costs.orderBy(F.desc("n"), "gram").limit(common_grams).select("gram", "cost").toArrow().sort_by("gram")
    common = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy().astype(np.uint64), common["cost"].to_numpy()))
    rows = docs.select(
        F.monotonically_increasing_id().alias("at"),
        row_key().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.greatest(F.octet_length("text") - (ORDER - 1), F.lit(0)).cast("long").alias("n_scored"),
        "text",
    )
    kinds = "at long, row long, doc_id long, lang string, n_scored long, cost long, grams array<long>, times array<long>"
    scored = stored(rows.mapInArrow(lambda b: _score(b, common), kinds), "document-ngrams")
    common.destroy()
    rare = scored.select("at", F.inline(F.arrays_zip("grams", "times"))).withColumnRenamed("grams", "gram")
    rare = rare.join(costs.select("gram", F.col("cost").alias("each")), "gram").groupBy("at").agg(F.sum(F.col("times") * F.col("each")).alias("rare"))
    cost = (F.col("cost") + F.coalesce("rare", F.lit(0))) / STEPS
    return scored.join(rare, "at", "left").select("row", "doc_id", "lang", "n_scored", cost.alias("cost"))


def score_quality(docs: DataFrame, labels: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """(row, doc_id, lang, perplexity, limit, kept) for every row of ``docs`` (doc_id, text, lang).

    Trusted are the documents that ``labels`` (doc_id, quality) gives quality 1 and nothing else.
    ``perplexity`` is that of a byte, smoothed for short texts; ``limit`` is the highest that is kept in the
    document's language.  A language without trusted text has the limit of all trusted text.
    Texts under five bytes, null included, have no perplexity and are kept, as is everything if nothing is trusted.
    """
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    judges = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    teaching, judging = (broadcast_if_small(trusted.where(part)) for part in (~judges, judges))
    scores = stored(document_costs(docs, docs.join(teaching, "doc_id", "left_semi"), common_grams), "scores")
    known = scores.join(judging, "doc_id", "left_semi").where("n_scored > 0")
    overall = known.agg((F.sum("cost") / F.sum("n_scored")).alias("mean")).first()["mean"]
    if overall is None:
        return scores.select(
            "row", "doc_id", "lang", *[F.lit(None).cast("double").alias(c) for c in ("perplexity", "limit")], F.lit(True).alias("kept")
        )
    means = known.groupBy("lang").agg((F.sum("cost") / F.sum("n_scored")).alias("mean"))

    def smoothed(df: DataFrame) -> DataFrame:
        mean = F.coalesce("mean", F.lit(overall))
        rate = (F.col("cost") + PRIOR_BYTES * mean) / (F.col("n_scored") + PRIOR_BYTES)
        return df.join(means, "lang", "left").withColumn("rate", F.when(F.col("n_scored") > 0, rate))

    middle, high = (F.percentile_approx("rate", q, 10_000) for q in (0.5, QUANTILE))
    limit = (high + SLACK * (high - middle)).alias("most")
    limits = smoothed(known).groupBy("lang").agg(limit)
    general = smoothed(known).agg(limit).first()["most"]
    most = F.coalesce("most", F.lit(general))
    return (
        smoothed(scores)
        .join(limits, "lang", "left")
        .select(
            "row",
            "doc_id",
            "lang",
            F.exp("rate").alias("perplexity"),
            F.exp(most).alias("limit"),
            F.coalesce(F.col("rate") <= most, F.lit(True)).alias("kept"),
        )
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    rejected = score_quality(docs, labels).where("not kept").select(F.col("row").alias(ROW)).distinct()
    return docs.join(broadcast_if_small(rejected), row_key() == F.col(ROW), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels).drop("row")

"""Reports over the queued deliveries: decoding, redelivery and arrival profiles.

Each function takes a folder holding the tables and returns a DataFrame.  Decoding is
the only Python step.  It runs where the deliveries are read, spread over all cores;
repeated deliveries (a few percent of rows) are dropped after it, on the original
text, rather than before it behind an extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflat.functions.columns import (
    classify_tokens,
    iso_utc_text,
    parse_instant,
    payload_leaf_tokens,
    sha256_hex,
    starts_with_json,
    utc_date,
)
from eventflat.model import FLAT_FIXED_COLUMNS
from eventflat.operators.decode import (
    FORM_NOT_OBJECT,
    FORM_TEXT_LIST,
    JSON_OPTIONS,
    body_json,
    parse_bodies,
    scan_declared_schema,
)
from eventflat.operators.flatten import param_keys
from eventflat.operators.parallelism import spread
from eventflat.operators.report import top_counts
from eventflat.operators.sequence import number_rows
from eventflat.operators.upsert import latest_per_key
from eventflat.plans import raw_table
from eventflat.session import new_work_dir
from eventflat.sources.tables import SnapshotTable, read_table

_MICROS = 1_000_000.0


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages")


def _latency_s() -> F.Column:
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / F.lit(_MICROS)


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivery as a raw record: id, receipt text, body JSON, corrupt text.

    Bodies are decoded where they are read, spread over all cores, and repeated
    deliveries are dropped afterwards on the original text.
    """
    parsed = parse_bodies(_queue(spark, tables_dir).select("message_id", "received_at", "body"))
    unique = parsed.dropDuplicates(["message_id", "received_at", "body"])
    return unique.select(
        "message_id",
        iso_utc_text(F.col("received_at")).alias("received_at"),
        body_json(F.col("decoded")).alias("body"),
        "corrupt_body",
    )


def decode_kv_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of every distinct body whose items arrive as ``[{key=value}]`` text."""
    # Repeats are dropped on the text alone, so that no decoded items move or wait to be sorted.
    bodies = _queue(spark, tables_dir).select("body").distinct()
    parsed = parse_bodies(bodies, scanned=False).filter(F.col("items_form") == FORM_TEXT_LIST)
    exploded = parsed.select(
        sha256_hex(F.col("body")).alias("body_sha256"),
        F.posexplode(F.col("decoded").getField("items")).alias("item_pos", "item"),
    )
    item = F.col("item")
    return exploded.select(
        "body_sha256",
        "item_pos",
        *[item.getField(f).alias(f) for f in ["item_id", "item_name", "item_brand", "price", "quantity", "coupon"]],
        F.when(item.getField("item_params").isNotNull(), F.size(item.getField("item_params"))).alias("param_count"),
    )


def payload_form_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and distinct messages by how their items arrive."""
    parsed = parse_bodies(_queue(spark, tables_dir).select("message_id", "body"))
    return parsed.groupBy(F.col("items_form").alias("form")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages")
    )


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct leaf token of ``[{key=value}]`` item texts, classified."""
    bodies = _queue(spark, tables_dir).select("body").distinct()
    probe = T.StructType([T.StructField("items", T.VariantType())])
    items = F.from_json(F.col("body"), probe, JSON_OPTIONS).getField("items")
    text = F.when(
        F.schema_of_variant(items) == "STRING", F.try_variant_get(items, "$", "string")
    )
    texts = bodies.select(text.alias("text")).filter(F.col("text").isNotNull()).distinct()
    tokens = texts.select(F.explode(payload_leaf_tokens(F.col("text"))).alias("token")).distinct()
    classified = tokens.select("token", classify_tokens(F.col("token")).alias("c"))
    return classified.select("token", F.col("c.kind").alias("kind"), F.col("c.value").alias("value"))


def json_scan_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct body read against the event schema, item text left as it is."""
    scanned = scan_declared_schema(spread(_queue(spark, tables_dir).select("body")))
    return scanned.select(
        sha256_hex(F.col("body")).alias("body_sha256"),
        "event_timestamp", "user_id", "event_name", "platform", "replay_timestamp", "item_count",
    ).dropDuplicates(["body_sha256"])


def quarantine_corrupt_bodies(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct deliveries whose body or payload cannot be decoded, with a reason.

    The deliveries are loaded into a raw table, ``work_dir``/raw, which keeps only the latest version of each
    message.  Every corrupt delivery goes to ``work_dir``/quarantine beside it; these rows are returned as read back.
    """
    root = work_dir or new_work_dir(spark, "quarantined-load")
    queue = _queue(spark, tables_dir)
    raw_table.ingest(spark, queue, SnapshotTable(spark, f"{root}/raw", key="message_id"))
    parsed = (
        parse_bodies(queue.select("message_id", "received_at", "body"))
        .filter(F.col("corrupt_body").isNotNull())
        .dropDuplicates(["message_id", "received_at", "body"])
    )
    reason = (
        F.when(F.col("items_form") != FORM_NOT_OBJECT, F.lit("items_invalid"))
        .when(starts_with_json(F.col("body")), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    out = parsed.select("message_id", "received_at", "body", reason.alias("reason"))
    out.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def read_message_batches(spark: SparkSession, tables_dir: str, batch_size: int = 10, work_dir: str | None = None) -> DataFrame:
    """Number every delivery in arrival order and cut polls of ``batch_size``."""
    queue = _queue(spark, tables_dir).select("message_id", "received_at", "body")
    order = [F.col("received_at").asc(), F.col("message_id").asc(), F.col("body").asc()]
    numbered = number_rows(queue, order, f"{work_dir or new_work_dir(spark, 'batches')}/numbered")
    return numbered.select(
        "message_id", "received_at", F.floor(F.col("row_no") / F.lit(batch_size)).cast("long").alias("batch_no")
    )


def stamp_received_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt instants rendered as ISO 8601 UTC text with six fractional digits."""
    pairs = _queue(spark, tables_dir).select("message_id", "received_at").distinct()
    return pairs.select("message_id", "received_at", iso_utc_text(F.col("received_at")).alias("received_at_text"))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: deliveries, distinct bodies, first and last receipt, top attempt."""
    return _queue(spark, tables_dir).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        # Distinct bodies are counted by their SHA-256, so the shuffle carries 64 bytes
        # per delivery rather than the body text.
        F.count_distinct(sha256_hex(F.col("body"))).alias("bodies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max("receive_count").alias("max_receive_count"),
    )


def stale_copies_ignored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose every queued copy is older than the stored raw row."""
    latest = _queue(spark, tables_dir).groupBy("message_id").agg(F.max("received_at").alias("queue_latest"))
    stored = read_table(spark, tables_dir, "raw_snapshot").select(
        "message_id", F.col("received_at").alias("stored_received_at")
    )
    joined = latest.join(stored, "message_id")
    return joined.filter(F.col("queue_latest") < parse_instant(F.col("stored_received_at"))).select(
        "message_id", "queue_latest", "stored_received_at"
    )


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered with two or more distinct bodies; flags ties at the latest time."""
    per_body = (
        _queue(spark, tables_dir)
        .groupBy("message_id", sha256_hex(F.col("body")).alias("body_sha256"))
        .agg(F.max("received_at").alias("body_latest"))
    )
    latest = F.max("body_latest").over(Window.partitionBy("message_id"))
    marked = per_body.withColumn("at_latest", F.col("body_latest") == latest)
    summary = marked.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("at_latest")).alias("ties"),
    )
    return summary.filter(F.col("versions") >= 2).select(
        "message_id", "versions", (F.col("ties") >= 2).alias("tied_latest")
    )


def delivery_latency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of receipt: deliveries, mean and maximum send-to-receipt delay."""
    queue = _queue(spark, tables_dir)
    return queue.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(_latency_s()).alias("mean_latency_s"),
        F.max(_latency_s()).alias("max_latency_s"),
    )


def top_message_groups(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` message groups with the most deliveries, with their share of all rows."""
    queue = _queue(spark, tables_dir)
    total = queue.count()
    counts = queue.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages")
    )
    top = top_counts(counts, "group_id", "deliveries", n)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "group_id",
        "deliveries",
        "messages",
        (F.col("deliveries") / F.lit(float(total) if total else None)).alias("share"),
    )


def exact_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows occurring more than once with every column equal."""
    queue = _queue(spark, tables_dir)
    # Rows are compared with the body replaced by its SHA-256, which keeps the shuffle
    # small; equal hashes mean equal bodies.
    keys = [sha256_hex(F.col(c)).alias("body_sha256") if c == "body" else F.col(c) for c in queue.columns]
    grouped = queue.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") >= 2).select("message_id", "received_at", "body_sha256", "copies")


def first_receipts(queue: DataFrame) -> DataFrame:
    """Per message id: earliest receipt and number of deliveries."""
    return queue.groupBy("message_id").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")
    )


def new_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued message ids the stored raw table does not hold yet."""
    stored = read_table(spark, tables_dir, "raw_snapshot").select("message_id")
    return first_receipts(_queue(spark, tables_dir)).join(stored, "message_id", "left_anti")


def new_messages_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New message ids per UTC day of their first receipt."""
    new_ids = new_message_ids(spark, tables_dir)
    return new_ids.groupBy(utc_date(F.col("first_received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_ids")
    )


def count_new_message_ids(spark: SparkSession, tables_dir: str, first_load: bool = False) -> DataFrame:
    """Distinct queued ids and how many are new to the stored raw table."""
    ids = _queue(spark, tables_dir).select("message_id").distinct()
    if first_load:
        flagged = ids.withColumn("is_new", F.lit(True))
    else:
        stored = read_table(spark, tables_dir, "raw_snapshot").select(
            "message_id", F.lit(True).alias("stored")
        ).distinct()
        flagged = ids.join(stored, "message_id", "left").withColumn("is_new", F.col("stored").isNull())
    return flagged.agg(
        F.count(F.lit(1)).alias("queued_ids"), F.count_if(F.col("is_new")).alias("new_ids")
    )


def latest_delivery_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of each message; repeats collapse, ties pick one whole row."""
    queue = _queue(spark, tables_dir)
    return latest_per_key(
        queue,
        "message_id",
        [F.col("received_at").desc_nulls_last(), F.xxhash64(*[F.col(c) for c in queue.columns]).desc()],
    )


def schema_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter keys of queued deliveries with no flat column, and the day each first appears."""
    decoded = parse_bodies(_queue(spark, tables_dir).select("received_at", "body"))
    keys = F.array_distinct(
        F.filter(
            param_keys(F.col("decoded").getField("items")),
            lambda k: k.isNotNull(),
        )
    )
    per_key = decoded.select(F.explode(keys).alias("key"), "received_at")
    flat_columns = read_table(spark, tables_dir, "flat_snapshot").columns
    drift = per_key.filter(~F.col("key").isin(flat_columns)) if flat_columns else per_key
    return drift.groupBy("key").agg(
        utc_date(F.min("received_at")).alias("first_day"), F.count(F.lit(1)).alias("deliveries")
    )


def late_events(spark: SparkSession, tables_dir: str, threshold_micros: int = 86_400_000_000) -> DataFrame:
    """Deliveries whose event happened more than ``threshold_micros`` before sending."""
    scanned = scan_declared_schema(spread(_queue(spark, tables_dir).select("message_id", "received_at", "body", "sent_at")))
    lag = F.unix_micros(F.col("sent_at")) - F.col("event_timestamp")
    # Repeats are found on the few late rows, by the body's hash.
    unique = (
        scanned.withColumn("body", sha256_hex(F.col("body")))
        .select("message_id", "received_at", "body", "sent_at", "event_timestamp")
        .dropDuplicates(["message_id", "received_at", "body"])
    )
    return unique.filter(F.col("event_timestamp").isNotNull() & (lag > F.lit(threshold_micros))).select(
        "message_id",
        "received_at",
        "event_timestamp",
        "sent_at",
        (lag / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 send-to-receipt delay per platform.

    A message counts, with all its deliveries, for the platform that its latest version names.
    """
    deliveries = _queue(spark, tables_dir)
    platform = scan_declared_schema(spread(deliveries.select("message_id", "received_at", "body"))).select(
        "message_id", "received_at", F.struct("platform").alias("sent_from")
    )
    latest = platform.groupBy("message_id").agg(F.max_by("sent_from", "received_at").alias("latest"))
    delays = deliveries.select(F.col("message_id").alias("id"), _latency_s().alias("latency"))
    queue = (
        delays.filter(F.col("latency").isNotNull())
        .join(latest, F.col("id").eqNullSafe(F.col("message_id")))
        .select(F.col("latest.platform").alias("platform"), "latency")
    )
    q = F.percentile_approx(F.col("latency"), [0.5, 0.9, 0.99], 10_000)
    agg = queue.groupBy("platform").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
    return agg.select(
        "platform", "deliveries",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_messages_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct message ids per UTC day, with exact delivery counts.

    HyperLogLog++ with 0.8% standard error keeps the estimate within 2% at 95%.
    """
    queue = _queue(spark, tables_dir)
    return queue.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct("message_id", 0.008).alias("ids"), F.count(F.lit(1)).alias("deliveries")
    )


def param_keys_of_queue(queue: DataFrame) -> DataFrame:
    """Distinct non-null parameter keys of the decoded queued deliveries."""
    decoded = parse_bodies(queue.select("body").distinct(), scanned=False)
    return decoded.select(
        F.explode(
            param_keys(F.col("decoded").getField("items"))
        ).alias("key")
    ).filter(F.col("key").isNotNull()).distinct()


def param_key_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter keys that cannot name a flat column as they are, and why."""
    raw = read_table(spark, tables_dir, "raw_snapshot")
    raw_keys = raw.select(
        F.explode(
            param_keys(F.col("body").getField("items"))
        ).alias("key")
    ).filter(F.col("key").isNotNull())
    keys = raw_keys.union(param_keys_of_queue(_queue(spark, tables_dir))).distinct()
    folded = keys.withColumn("folded", F.lower(F.col("key")))
    spellings = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    fixed = [c.lower() for c in FLAT_FIXED_COLUMNS]
    kind = (
        F.when(F.col("folded").isin(fixed), F.lit("fixed_column"))
        .when((F.col("key") != F.col("folded")) & (F.col("spellings") >= 2), F.lit("case"))
    )
    return folded.join(spellings, "folded").select("key", kind.alias("kind")).filter(F.col("kind").isNotNull())


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of run counts over the three tables."""
    queue = _queue(spark, tables_dir)
    raw = read_table(spark, tables_dir, "raw_snapshot")
    flat = read_table(spark, tables_dir, "flat_snapshot")
    deliveries = queue.agg(F.count(F.lit(1)).alias("deliveries"))
    new_ids = count_new_message_ids(spark, tables_dir).select("new_ids")
    raw_rows = (
        queue.select("message_id").union(raw.select("message_id")).agg(F.count_distinct("message_id").alias("raw_rows"))
    )
    flat_rows = flat.agg(F.count(F.lit(1)).alias("flat_rows"))
    row = {
        "deliveries": deliveries.first()[0],
        "new_ids": new_ids.first()[0],
        "raw_rows": raw_rows.first()[0],
        "flat_rows": flat_rows.first()[0],
        "flat_columns": len(flat.columns),
    }
    schema = "deliveries bigint, new_ids bigint, raw_rows bigint, flat_rows bigint, flat_columns int"
    return spark.createDataFrame([tuple(row.values())], schema)

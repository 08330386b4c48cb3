"""Decode queued deliveries into raw records.

A body is JSON text.  When it is an object (text after the object is ignored) its
event fields are read against the declared schema.  Its ``items`` is either a real
JSON array, read as typed items directly, or a string of ``[{key=value}]`` text.
Only such strings go to the decoding UDF, whose JSON output is read against the same
item schema, so both forms coerce identically (a float into ``quantity`` or text
into a double becomes null, numbers into string fields keep their text).

The body is parsed twice by Spark's JSON reader: once typed, and, only for rows whose
typed ``items`` came back null, once with ``items`` as a variant to learn whether it
was a string.  Both parses and all coercions stay on the JVM; Python sees only the
payload strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflat.functions.columns import decode_payload_json, iso_utc_text
from eventflat.operators.parallelism import spread
from eventflat.model import BODY_SCHEMA, EVENT_FIELDS, ITEMS_TYPE

# Name of the reader's corrupt-record field; set only when the body is not a JSON object.
_NOT_OBJECT = "__eventflat_not_object__"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_PROBE_OPTIONS = dict(JSON_OPTIONS, columnNameOfCorruptRecord=_NOT_OBJECT)

# Probe schema: with repeated keys allowed, a variant field takes any JSON value, so the
# corrupt-record field is set exactly when the body is not a JSON object.
_ITEMS_AS_VARIANT = T.StructType([
    T.StructField("items", T.VariantType()),
    T.StructField(_NOT_OBJECT, T.StringType()),
])
_DECODED_PAYLOAD = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("items", ITEMS_TYPE),
])

# How the items of a delivery arrive.
FORM_NOT_OBJECT = "not_object"
FORM_ABSENT = "absent"
FORM_ARRAY = "array"
FORM_TEXT_LIST = "text_list"
FORM_TEXT_NULL = "text_null"
FORM_TEXT_INVALID = "text_invalid"

_P = "__eventflat_dec_"

# Everything up to a JSON number that Spark's reader would print otherwise, such as 1.50, 1e3 or -0, and that number.
# Strings and plain integers are passed over whole; each match starts where the last one ended.
_REPRINTED_NUMBER = (
    r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\[\s\S])*+"|(?!-0(?![0-9]))-?[0-9]++(?![.eE]))*+)'
    r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
)

# White space that the payload decoder trims.
_BLANK = r"[\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]*+"


def _c(name: str) -> Column:
    return F.col(f"`{_P}{name}`")


def payload_kind(text: Column) -> Column:
    """What an items text decodes to: ``list``, ``null`` or ``invalid``.  Its ends tell, so nothing is decoded."""
    return (
        F.when(text.rlike(rf"\A{_BLANK}(?:null|\(not set\))?{_BLANK}\z"), F.lit("null"))
        .when(text.rlike(rf"\A{_BLANK}\[") & text.rlike(rf"\]{_BLANK}\z"), F.lit("list"))
        .when(text.isNotNull(), F.lit("invalid"))
    )


def _keep_repeated_keys(df: DataFrame) -> None:
    """Let variants hold objects that repeat a key, the last value winning, as typed reads do."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_bodies(df: DataFrame, body: str = "body", scanned: bool = True) -> DataFrame:
    """Add the decoded body and its diagnostics to every row.

    Adds ``decoded`` (struct of the body schema, null when the body is not a JSON
    object), ``items_form`` (one of the ``FORM_*`` values) and ``corrupt_body`` (the
    body text when the body is not an object, or its items string decodes to neither
    null nor a list).  Item texts are decoded only where ``decoded`` is used.  Pass ``scanned=False``
    for a frame that comes out of a shuffle; only a plain scan is spread over more cores.
    """
    _keep_repeated_keys(df)
    b = F.col(body)
    staged = (
        (spread(df) if scanned else df).withColumn(f"{_P}probe", F.from_json(b, _ITEMS_AS_VARIANT, _PROBE_OPTIONS))
        .withColumn(
            f"{_P}is_object",
            _c("probe").isNotNull() & _c("probe").getField(_NOT_OBJECT).isNull(),
        )
        .withColumn(f"{_P}typed", F.from_json(b, BODY_SCHEMA, JSON_OPTIONS))
        .withColumn(
            f"{_P}vtype",
            F.when(
                _c("is_object") & _c("typed").getField("items").isNull(),
                F.schema_of_variant(_c("probe").getField("items")),
            ),
        )
        .withColumn(
            f"{_P}text",
            F.when(_c("vtype") == "STRING", F.try_variant_get(_c("probe").getField("items"), "$", "string")),
        )
        .withColumn(f"{_P}payload", F.from_json(decode_payload_json(_c("text")), _DECODED_PAYLOAD))
    )
    typed = _c("typed")
    kind = payload_kind(_c("text"))
    items = F.coalesce(typed.getField("items"), _c("payload").getField("items"))
    form = (
        F.when(~_c("is_object"), F.lit(FORM_NOT_OBJECT))
        .when(typed.getField("items").isNotNull(), F.lit(FORM_ARRAY))
        .when(_c("vtype").startswith("ARRAY"), F.lit(FORM_ARRAY))
        .when(_c("vtype").isNull() | (_c("vtype") == "VOID"), F.lit(FORM_ABSENT))
        .when(_c("vtype") != "STRING", F.lit(FORM_TEXT_INVALID))
        .when(kind == "list", F.lit(FORM_TEXT_LIST))
        .when(kind == "null", F.lit(FORM_TEXT_NULL))
        .otherwise(F.lit(FORM_TEXT_INVALID))
    )
    corrupt = F.when(
        ~_c("is_object") | ((_c("vtype") == "STRING") & (kind == "invalid")), b
    )
    decoded = F.when(
        _c("is_object"),
        F.struct(*[typed.getField(f).alias(f) for f in EVENT_FIELDS], items.alias("items")),
    )
    out = staged.withColumn("decoded", decoded).withColumn("items_form", form).withColumn("corrupt_body", corrupt)
    return out.drop(*[c for c in out.columns if c.startswith(_P)])


def scan_declared_schema(df: DataFrame, body: str = "body") -> DataFrame:
    """Read each body against the event schema without decoding item text.

    Adds the five event fields and ``item_count``: the length of ``items`` when it is
    a JSON array of objects (null elements included), else null.  A number in a text field keeps
    the digits it was sent with.  Bodies that are not JSON objects give nulls.
    """
    _keep_repeated_keys(df)
    b = F.col(body)
    # Quoted, a number reaches text fields as it stands; a fraction is no event time either way.
    quoted = F.regexp_replace(b, _REPRINTED_NUMBER, '$1"$2"')
    staged = df.withColumn(f"{_P}probe", F.from_json(b, _ITEMS_AS_VARIANT, _PROBE_OPTIONS)).withColumn(
        f"{_P}typed", F.from_json(quoted, BODY_SCHEMA, JSON_OPTIONS)
    )
    t = _c("typed")
    is_object = _c("probe").isNotNull() & _c("probe").getField(_NOT_OBJECT).isNull()
    cols = [F.when(is_object, t.getField(f)).alias(f) for f in EVENT_FIELDS]
    items = t.getField("items")
    cols.append(F.when(is_object & items.isNotNull(), F.size(items)).alias("item_count"))
    return staged.select(*[c for c in df.columns], *cols)


def to_raw_records(deliveries: DataFrame, keep: list[str] | None = None, scanned: bool = True) -> DataFrame:
    """Queued deliveries to raw records: message id, receipt text, decoded body, corrupt text.

    Keeps ``received_ts`` (the receipt instant) for ordering upserts, and the columns
    named in ``keep``.
    """
    keep = list(keep or [])
    parsed = parse_bodies(deliveries.select("message_id", "received_at", "body", *keep), scanned=scanned)
    return parsed.select(
        *keep,
        "message_id",
        iso_utc_text("received_at").alias("received_at"),
        F.col("decoded").alias("body"),
        "corrupt_body",
        F.col("received_at").alias("received_ts"),
    )


def body_json(body: Column) -> Column:
    """JSON text of a decoded body, every field present and nulls written as null."""
    return F.to_json(body, {"ignoreNullFields": "false"})

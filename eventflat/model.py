"""Data model of the e-commerce event tables.

The raw table keeps one nested record per queue message; the flat table keeps one
wide row per (message, item id).  Every field is nullable, keys included, because
producers send whatever their SDK emits.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four value slots of an item parameter; exactly one is expected to be filled.
PARAM_VALUE_SLOTS = ["string_value", "int_value", "float_value", "double_value"]

PARAM_VALUE_SCHEMA = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

ITEM_PARAM_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE_SCHEMA),
])

# The 26 scalar item fields, in table order, with their types.
ITEM_FIELD_TYPES = [
    ("item_id", T.StringType()),
    ("item_name", T.StringType()),
    ("item_brand", T.StringType()),
    ("item_variant", T.StringType()),
    ("item_category", T.StringType()),
    ("item_category2", T.StringType()),
    ("item_category3", T.StringType()),
    ("item_category4", T.StringType()),
    ("item_category5", T.StringType()),
    ("price_in_usd", T.DoubleType()),
    ("price", T.DoubleType()),
    ("quantity", T.LongType()),
    ("item_revenue_in_usd", T.DoubleType()),
    ("item_revenue", T.DoubleType()),
    ("item_refund_in_usd", T.DoubleType()),
    ("item_refund", T.DoubleType()),
    ("coupon", T.StringType()),
    ("affiliation", T.StringType()),
    ("location_id", T.StringType()),
    ("item_list_id", T.StringType()),
    ("item_list_name", T.StringType()),
    ("item_list_index", T.StringType()),
    ("promotion_id", T.StringType()),
    ("promotion_name", T.StringType()),
    ("creative_name", T.StringType()),
    ("creative_slot", T.StringType()),
]
ITEM_FIELDS = [name for name, _ in ITEM_FIELD_TYPES]

ITEM_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in ITEM_FIELD_TYPES]
    + [T.StructField("item_params", T.ArrayType(ITEM_PARAM_SCHEMA))]
)
ITEMS_TYPE = T.ArrayType(ITEM_SCHEMA)

# The five scalar event fields, in table order.
EVENT_FIELD_TYPES = [
    ("event_timestamp", T.LongType()),
    ("user_id", T.StringType()),
    ("event_name", T.StringType()),
    ("platform", T.StringType()),
    ("replay_timestamp", T.StringType()),
]
EVENT_FIELDS = [name for name, _ in EVENT_FIELD_TYPES]

BODY_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in EVENT_FIELD_TYPES]
    + [T.StructField("items", ITEMS_TYPE)]
)

# Stored raw table.  corrupt_body keeps the text of a body that could not be decoded.
RAW_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.StringType()),
    T.StructField("body", BODY_SCHEMA),
    T.StructField("corrupt_body", T.StringType()),
])

# A queued delivery as the queue hands it over.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
])

# Fixed leading columns of the flat table: id, message, receipt, 5 event and 26 item fields.
FLAT_FIXED_COLUMNS = ["id", "message_id", "received_at"] + EVENT_FIELDS + ITEM_FIELDS
FLAT_FIXED_TYPES = (
    [("id", T.StringType()), ("message_id", T.StringType()), ("received_at", T.StringType())]
    + EVENT_FIELD_TYPES
    + ITEM_FIELD_TYPES
)

# Columns tried in order when a report needs one category column for the whole table.
CATEGORY_CANDIDATES = ["item_category", "item_category2", "item_list_name"]

# Text used in place of a missing item id when building the flat row id.
NO_ITEM_MARKER = "__no_item__"
# Separator between message id and item id in the flat row id.
ID_SEPARATOR = "::"

# Tokens that a [{key=value}] payload treats as null.
NULL_TOKENS = ("null", "(not set)", "")

# Field of a body that may arrive as [{key=value}] text and is decoded.
PAYLOAD_FIELDS = ["items"]

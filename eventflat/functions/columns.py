"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression (JVM side, inside whole-stage code
generation) except the three Arrow-batched UDFs at the end, which wrap the small
payload helpers of :mod:`eventflat.functions.kv_payload`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflat.functions import kv_payload
from eventflat.model import ID_SEPARATOR, NO_ITEM_MARKER, PARAM_VALUE_SLOTS

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(ts) -> tuple[Column, Column]:
    """(days since epoch, microseconds into that UTC day), exact for any instant."""
    micros = F.unix_micros(_col(ts))
    rem = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = ((micros - rem) / F.lit(_MICROS_PER_DAY)).cast("long")
    return days, rem


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days, _ = _micros_of_day(ts)
    return F.date_from_unix_date(days.cast("int"))


def iso_utc_text(ts) -> Column:
    """Instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, independent of the session time zone.

    Built from epoch microseconds, so daylight-saving gaps in the session zone
    cannot shift it, and text order equals time order.
    """
    days, rem = _micros_of_day(ts)
    date_text = F.date_from_unix_date(days.cast("int")).cast("string")
    hours = F.floor(rem / F.lit(_MICROS_PER_HOUR)).cast("int")
    minutes = F.floor(F.pmod(rem, F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE)).cast("int")
    seconds = F.floor(F.pmod(rem, F.lit(_MICROS_PER_MINUTE)) / F.lit(_MICROS_PER_SECOND)).cast("int")
    fraction = F.pmod(rem, F.lit(_MICROS_PER_SECOND)).cast("int")
    return F.format_string("%sT%02d:%02d:%02d.%06d+00:00", date_text, hours, minutes, seconds, fraction)


def parse_instant(text) -> Column:
    """Instant denoted by ISO 8601 text with an offset; null when the text is not a time."""
    return _col(text).try_cast(T.TimestampType())


def sha256_hex(c) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string column."""
    return F.sha2(_col(c), 256)


def flat_id(message_id, item_id) -> Column:
    """Stable flat row id: SHA-256 of ``message_id::item_id``, a marker for a missing item id."""
    return F.sha2(
        F.concat_ws(ID_SEPARATOR, _col(message_id), F.coalesce(_col(item_id), F.lit(NO_ITEM_MARKER))),
        256,
    )


def param_value_text(value) -> Column:
    """First filled slot of a four-slot parameter value, as text.

    Integers print in decimal; doubles in Spark's shortest round-trip form, switching
    to ``d.dE±n`` at or above 1e7 and below 1e-3.
    """
    v = _col(value)
    return F.coalesce(*[v.getField(slot).cast("string") for slot in PARAM_VALUE_SLOTS])


# --- Arrow-batched UDFs -------------------------------------------------------------

# Ship the UDFs and their helpers by value, so executors need not have this package
# installed to run them.
cloudpickle.register_pickle_by_value(kv_payload)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def decode_payload_json(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``[{key=value}]`` text to ``{"kind": ..., "items": [...]}`` JSON text; null stays null."""
    members = kv_payload.Members()
    for texts in batches:
        yield pd.Series([kv_payload.payload_to_json(t, members) for t in texts], dtype=object)


# A filter on what was decoded would otherwise be moved below the decoding, and decode everything a second time.
decode_payload_json = decode_payload_json.asNondeterministic()


@F.pandas_udf(T.ArrayType(T.StringType()))
def payload_leaf_tokens(texts: pd.Series) -> pd.Series:
    """Trimmed leaf scalars of each payload text."""
    return pd.Series([kv_payload.leaf_tokens(t) for t in texts], dtype=object)


_TOKEN_CLASS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])


@F.pandas_udf(_TOKEN_CLASS)
def classify_tokens(tokens: pd.Series) -> pd.DataFrame:
    """Kind and normalized text of each token."""
    pairs = [kv_payload.classify_token(t) if t is not None else (None, None) for t in tokens]
    return pd.DataFrame(pairs, columns=["kind", "value"])


@F.pandas_udf(T.BooleanType())
def starts_with_json(texts: pd.Series) -> pd.Series:
    """Whether each text begins with a complete JSON value; trailing text is allowed."""
    return pd.Series([kv_payload.starts_with_json_value(t) for t in texts], dtype=object)

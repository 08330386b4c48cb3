"""Fields that producers send but the declared schema of a body drops.

Each task walks the bodies of its rows beside the schema and counts what has no place in it, by path and type; only
these counts are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflat.functions.columns import utc_date
from eventflat.functions.kv_payload import payload_to_json
from eventflat.model import BODY_SCHEMA
from eventflat.operators.parallelism import spread
from eventflat.sources.tables import read_table

_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "list", type(None): "null"}
#: Counts are handed on when a task holds so many, as names may differ in every body.
HELD_COUNTS = 100_000


def undeclared_values(body: dict, schema: T.StructType = BODY_SCHEMA) -> Iterator[tuple[str, str]]:
    """(path, type) of every value in ``body`` that the schema has no field for.

    All that is inside such a value counts too.  Where a value's kind differs from the declared one, nothing inside it does.
    """
    waiting = [("", body, schema)]
    while waiting:
        path, value, declared = waiting.pop()
        if declared is None and path:
            yield path, _TYPES[type(value)]
        if isinstance(value, dict) and (declared is None or isinstance(declared, T.StructType)):
            known = {f.name: f.dataType for f in declared.fields} if declared else {}
            waiting += [(f"{path}.{name}" if path else name, member, known.get(name)) for name, member in value.items()]
        elif isinstance(value, list) and (declared is None or isinstance(declared, T.ArrayType)):
            element = declared.elementType if declared else None
            waiting += [(f"{path}[]", member, element) for member in value]


def read_object(text: str) -> dict | None:
    """The JSON object that ``text`` begins with, its items decoded if they are text; None if it isn't one."""
    try:
        body = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))[0]
        if isinstance(body, dict) and isinstance(body.get("items"), str):
            body["items"] = json.loads(payload_to_json(body["items"])).get("items")
    except (ValueError, RecursionError):
        return None
    return body if isinstance(body, dict) else None


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values and rows for each path and type, with the earliest day."""
    counts: dict[tuple[str, str], list] = {}

    def taken() -> pa.RecordBatch:
        rows = [(*key, *value) for key, value in counts.items()]
        counts.clear()
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.date32()]
        names = ["path", "type", "occurrences", "deliveries", "first_day"]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for text, day in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found: dict[tuple[str, str], int] = {}
            for key in undeclared_values(read_object(text or "") or {}):
                found[key] = found.get(key, 0) + 1
            for key, n in found.items():
                held = counts.setdefault(key, [0, 0, day])
                held[0] += n
                held[1] += 1
                held[2] = min((d for d in (held[2], day) if d), default=None)
        if len(counts) > HELD_COUNTS:
            yield taken()
    yield taken()


def count_undeclared(deliveries: DataFrame) -> DataFrame:
    """(path, type, occurrences, deliveries, first_day) of the undeclared values in ``deliveries`` (body, received_at)."""
    rows = spread(deliveries.select("body", utc_date(F.col("received_at")).alias("day")))
    counts = rows.mapInArrow(_count, "path string, type string, occurrences long, deliveries long, first_day date")
    return counts.groupBy("path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("deliveries").alias("deliveries"), F.min("first_day").alias("first_day")
    )


def undeclared_body_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the queued bodies that decoding drops, with its types, counts and first day."""
    return count_undeclared(read_table(spark, tables_dir, "queue_messages"))

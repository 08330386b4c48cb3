"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    # A zone far from UTC, so statements that forget UTC would fail.
    con.execute("SET TimeZone='Pacific/Kiritimati'")
    for name in ("queue_messages", "raw_snapshot", "flat_snapshot"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


_SCIENTIFIC = re.compile(r"-?\d+(\.\d+)?E-?\d+")


def norm(v):
    if isinstance(v, str) and _SCIENTIFIC.fullmatch(v):
        # Spark prints large and small doubles as 1.5E7; DuckDB prints them in full.
        return repr(float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, duck_cols, duck_rows):
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = rows_of(spark_df.collect())
    want = rows_of(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]

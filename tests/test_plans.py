"""Physical plans: no Python after ingest, pruned scans, no shuffle in the flatten."""

from __future__ import annotations

from eventflat.operators.flatten import flatten_items
from eventflat.plans import flat_reports, raw_reports

from .conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_runs_without_python_or_shuffle(spark):
    raw = spark.read.parquet(f"{tables('sf0.01')}/raw_snapshot.parquet")
    plan = _plan(flatten_items(raw, keys=["discount_rate", "warehouse"]))
    assert "EvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_reports_read_only_their_columns(spark):
    t = tables("sf0.01")
    plan = _plan(flat_reports.count_by_event_name(spark, t))
    assert "ReadSchema: struct<event_name:string>" in plan
    plan = _plan(raw_reports.items_per_message(spark, t))
    assert "EvalPython" not in plan
    assert "item_name" not in plan.split("ReadSchema:")[1].split("\n")[0]

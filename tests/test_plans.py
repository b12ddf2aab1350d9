"""Plan shapes that matter at scale: pruned scans, built-in expressions, aggregation before the join."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_snapshot_reads_only_needed_columns_and_no_python(spark, folder):
    plan = _plan(tables.user_stats(spark, folder, as_of="2024-04-01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The raw tables have 10-11 columns; the snapshot needs at most 8 of the orders columns
    # and 5 of each event table.
    assert "properties" not in plan
    assert "context_user_agent" not in plan
    assert "page_url" not in plan


def test_aggregates_sit_below_the_join(spark, folder):
    plan = _plan(tables.user_stats(spark, folder, as_of="2024-04-01"))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"), plan.find("ShuffledHashJoin")) if i >= 0)
    assert "HashAggregate" in plan[join_at:]


def test_every_result_avoids_python_udfs(spark, folder):
    for fn in (tables.fact_events, tables.fact_orders, tables.daily_event_counts, tables.session_rollup,
               tables.raw_quality_report, tables.user_key_splits, tables.snapshot_summary):
        plan = _plan(fn(spark, folder))
        assert "EvalPython" not in plan, fn.__name__


def test_filter_reaches_the_parquet_scan(spark, folder):
    from pyspark.sql import functions as F

    df = tables.fact_orders(spark, folder).where(F.col("user_id") == "0000000042")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,0000000042)]" in _plan(df)


def test_click_paths_sort_globally_and_batch_python(spark, folder, monkeypatch):
    """The Python step is stored once, so its plan is the one that is checkpointed."""
    frame = type(spark.range(1))
    checkpoint, stored = frame.checkpoint, []

    def recorded(df, *args, **kwargs):
        stored.append(_plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    result = _plan(tables.event_transitions(spark, folder))
    assert len(stored) == 1
    assert "MapInPandas" in stored[0] or "MapInArrow" in stored[0]
    assert "BatchEvalPython" not in stored[0] + result
    assert "rangepartitioning" in stored[0].lower()
    assert "MapIn" not in result

"""Invariants over the test tables: rows are conserved, keys are unique, rounding is order-free."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import facts, metrics, prepare
from shoplens.sources.raw import read_raw_table


@pytest.fixture(scope="module")
def raw(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    return tuple(read_raw_table(spark, folder, t) for t in ("page_views", "tracks", "order_completed"))


def _facts(raw, partitions=None):
    pages, tracks, orders = raw
    if partitions:
        pages, tracks, orders = (df.repartition(partitions) for df in (pages, tracks, orders))
    p, t, o = prepare.prepare_inputs(pages, tracks, orders)
    return facts.fact_events(p, t), facts.fact_orders(o)


def test_rows_are_conserved(raw):
    events, orders = _facts(raw)
    pages, tracks, raw_orders = raw
    assert events.count() == pages.count() + tracks.count()
    assert orders.count() == raw_orders.count()
    snap = metrics.user_stats(events, orders, as_of="2024-04-01")
    totals = snap.agg(F.sum("total_events"), F.count("*"), F.count_distinct("user_key")).collect()[0]
    assert totals[0] == events.count()
    assert totals[1] == totals[2]


def test_rounded_snapshot_is_identical_under_any_partitioning(spark, session_conf, raw):
    results = []
    for partitions, shuffle in ((None, "8"), (3, "1"), (17, "31")):
        session_conf("spark.sql.shuffle.partitions", shuffle)
        events, orders = _facts(raw, partitions)
        snap = metrics.user_stats(events, orders, as_of="2024-04-01", revenue_scale=2)
        results.append(sorted(tuple(r) for r in snap.collect()))
    assert results[0] == results[1] == results[2]

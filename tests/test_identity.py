"""Identity stitching checked against a plain union-find over the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.operators.identity import identity_stitching, stitched_user_stats
from shoplens.operators.facts import fact_events, fact_orders
from shoplens.operators.prepare import prepare_inputs

ROW = "anonymous_id string, user_id string, email string"


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, u, e in rows:
        labels = [x for x in (a and f"anonymous_id:{a}", u and f"user_id:{u}", e and f"email:{e.lower()}") if x]
        for x in labels:
            parent.setdefault(x, x)
        for x in labels[1:]:
            ra, rb = find(labels[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def _check(spark, rows):
    df = spark.createDataFrame(rows, ROW)
    got = {
        f"{r.id_type}:{r.id_value}": (r.person_id, r.component_size)
        for r in identity_stitching(df).collect()
    }
    assert got == _union_find(rows)


def test_hub_node(spark):
    # One account seen on 30 devices (a shared kiosk), plus a chain hanging off one device.
    rows = [(f"dev{i:02d}", "kiosk", None) for i in range(30)]
    rows += [("dev00", None, "x@y"), (None, "u2", "X@Y"), ("other", "u3", None)]
    _check(spark, rows)


def test_long_chain_needs_several_rounds(spark):
    # A chain d0-u0-d1-u1-... links 40 nodes through alternating devices and accounts.
    rows = []
    for i in range(20):
        rows.append((f"d{i:02d}", f"u{i:02d}", None))
        rows.append((f"d{i + 1:02d}", f"u{i:02d}", None))
    rows += [(None, None, "Solo@X.com"), ("lone", None, None), (None, None, None), ("d00", None, "A@b.c")]
    _check(spark, rows)


def test_email_case_joins_and_null_rows(spark):
    # Made-up devices, accounts and emails for the test.
    rows = [("a1", None, "Kim@X.com"), ("a2", None, "KIM@x.com"), ("a3", "u9", None), (None, "u9", "z@z"),
            (None, None, None), ("a1", "u1", None)]
    _check(spark, rows)


def test_test_tables(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    frames = [spark.read.parquet(f"{folder}/{t}.parquet").select("anonymous_id", "user_id", "email")
              for t in ("identifies", "page_views", "tracks", "order_completed")]
    rows = [tuple(r) for f in frames for r in f.collect()]
    got = {
        f"{r.id_type}:{r.id_value}": (r.person_id, r.component_size)
        for r in identity_stitching(*frames).collect()
    }
    assert got == _union_find(rows)


def test_stitched_stats_keep_order_only_persons(spark):
    ident = "anonymous_id string, user_id string, email string, context_session_id string, timestamp string"
    pages = spark.createDataFrame(
        [("a1", None, None, "s1", "2024-01-01 10:00:00", "/"), ("a1", "u1", None, "s2", "2024-01-02 10:00:00", "/"),
         (None, None, None, "s9", "2024-01-03 10:00:00", "/")],
        f"{ident}, page_url string",
    )
    tracks = spark.createDataFrame([], f"{ident}, event_name string")
    orders = spark.createDataFrame(
        [("o1", None, "u1", None, "s2", "2024-01-02 11:00:00", "5.5", "1"),
         ("o2", "a7", None, None, None, "2024-01-04 11:00:00", "7", "1"),
         ("o2", "a7", None, None, None, "2024-01-04 11:00:00", "7", "1")],
        f"order_id string, {ident}, order_value string, items_purchased string",
    )
    p, t, o = prepare_inputs(pages, tracks, orders)
    persons = identity_stitching(pages, orders)
    got = {r.person_id: r for r in stitched_user_stats(fact_events(p, t), fact_orders(o), persons).collect()}
    assert set(got) == {"anonymous_id:a1", "anonymous_id:a7", None}
    assert (got["anonymous_id:a1"].total_events, got["anonymous_id:a1"].total_sessions) == (2, 2)
    assert (got["anonymous_id:a1"].total_orders, got["anonymous_id:a1"].total_revenue) == (1, 5.5)
    assert (got["anonymous_id:a7"].total_events, got["anonymous_id:a7"].total_orders) == (0, 1)
    assert got["anonymous_id:a7"].total_revenue == 14.0
    assert got[None].total_events == 1 and got[None].total_revenue is None
    assert persons.where(F.col("person_id").isNull()).count() == 0


def test_rounds_leave_only_the_final_labels(spark, scratch):
    sc = spark.sparkContext
    before = sc.getCheckpointDir()
    sc.setCheckpointDir(scratch)
    try:
        rows = [(f"d{i}", f"u{i // 2}", None) for i in range(8)]
        _check(spark, rows)
        stored = [name for _, folders, _ in os.walk(scratch) for name in folders if "-" in name and name.split("-")[0] in ("edges", "labels", "lowest")]
        assert [name.split("-")[0] for name in stored] == ["labels"]
    finally:
        sc.setCheckpointDir(before)

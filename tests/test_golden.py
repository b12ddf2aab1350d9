"""A small hand-checked case covering every counting rule of the snapshot."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens import fact_events, fact_orders, prepare_inputs, user_stats, user_stats_from_raw
from shoplens.sources.schemas import FACT_EVENTS_SCHEMA, FACT_ORDERS_SCHEMA, USER_STATS_SCHEMA

# Made-up clickstream rows for the test: accounts, emails and sessions are invented.
PAGES = [
    ("a1", "u1", "Ann@Example.com", "s1", "2024-01-01 10:00:00", "/home"),
    ("a1", "u1", "ann@example.com", "s2", "2024-01-05 23:59:59", "/p/1"),
    ("a2", "u2", "bo@example.com", "s3", "2024-01-10 08:00:00", "/home"),
    ("a8", None, None, "s8", "2024-01-02 09:00:00", "/home"),
    ("a9", None, None, "s9", "2024-01-03 09:00:00", "/home"),
    ("a3", "u3", "cy@example.com", None, "2024-01-20 12:00:00", "/home"),
    ("a5", "u5", "ed@example.com", None, "2024-01-25 00:00:00", "/home"),
    ("a6", "u6", "fi@example.com", "s6", "2024-01-28 06:00:00", "/home"),
]
TRACKS = [
    ("a1", "u1", "ann@example.com", "s1", "2024-01-01 10:05:00", "product_added"),
    ("a1", "u1", "ann@example.com", "s1", "2024-01-01 10:05:00", "product_added"),
    ("a1", "u1", None, "s4", "2024-01-07 07:00:00", "product_viewed"),
    ("a2", "u2", "bo@example.com", "s3", "not-a-time", "product_viewed"),
]
ORDERS = [
    ("o1", "a1", "u1", "ANN@example.com", "s1", "2024-01-01 10:10:00", "100.00", "2"),
    ("o1", "a1", "u1", "ANN@example.com", "s1", "2024-01-01 10:10:00", "100.00", "2"),
    ("o2", "a1", "u1", "ann@example.com", "s2", "2024-01-06 00:00:01", "50.00", "2.7"),
    ("o3", "a1", "u1", "ann@example.com", "s7", "2024-01-15 12:00:00", "20.00", "1"),
    ("o4", "a3", "u3", "cy@example.com", None, "2024-01-21 12:00:00", "n/a", "many"),
    ("o5", "a4", "u4", "di@example.com", "s5", "2024-01-22 12:00:00", "75.00", "1"),
    (None, "a6", "u6", "fi@example.com", "s6", "2024-01-28 06:30:00", "10.00", "1"),
]
ID = "anonymous_id string, user_id string, email string, context_session_id string, timestamp string"


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


# user_key, first event, last event, sessions, events, first order, last order, revenue, orders,
# aov, conversion, days since event, days since order
EXPECTED = {
    "u1||ann@example.com": ("2024-01-01 10:00:00", "2024-01-05 23:59:59", 2, 4, "2024-01-01 10:10:00",
                            "2024-01-15 12:00:00", 270.0, 3, 90.0, 1.5, 27, 17),
    "u1||": ("2024-01-07 07:00:00", "2024-01-07 07:00:00", 1, 1, None, None, None, None, None, None, 25, None),
    "u2||bo@example.com": ("2024-01-10 08:00:00", "2024-01-10 08:00:00", 1, 2, None, None, None, None, None,
                           None, 22, None),
    "||": ("2024-01-02 09:00:00", "2024-01-03 09:00:00", 2, 2, None, None, None, None, None, None, 29, None),
    "u3||cy@example.com": ("2024-01-20 12:00:00", "2024-01-20 12:00:00", 0, 1, "2024-01-21 12:00:00",
                           "2024-01-21 12:00:00", None, 1, None, 0.0, 12, 11),
    "u5||ed@example.com": ("2024-01-25 00:00:00", "2024-01-25 00:00:00", 0, 1, None, None, None, None, None,
                           0.0, 7, None),
    "u6||fi@example.com": ("2024-01-28 06:00:00", "2024-01-28 06:00:00", 1, 1, "2024-01-28 06:30:00",
                           "2024-01-28 06:30:00", 10.0, 0, None, 0.0, 4, 4),
}


@pytest.fixture()
def raw(spark):
    pages = spark.createDataFrame(PAGES, f"{ID}, page_url string")
    tracks = spark.createDataFrame(TRACKS, f"{ID}, event_name string")
    orders = spark.createDataFrame(
        ORDERS, f"order_id string, {ID}, order_value string, items_purchased string"
    )
    return pages, tracks, orders


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_snapshot(spark, session_conf, raw, ansi):
    session_conf("spark.sql.ansi.enabled", ansi)
    got = {r.user_key: r for r in user_stats_from_raw(*raw, as_of="2024-02-01").collect()}
    assert set(got) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        r = got[key]
        actual = (
            r.event_first_timestamp, r.event_last_timestamp, r.total_sessions, r.total_events,
            r.order_first_timestamp, r.order_last_timestamp, r.total_revenue, r.total_orders,
            r.aov, r.conversion_rate, r.days_since_last_event, r.days_since_last_order,
        )
        expected = (_ts(exp[0]), _ts(exp[1]), *exp[2:4], _ts(exp[4]), _ts(exp[5]), *exp[6:])
        assert actual == expected, key
        assert r.snapshot_date == dt.date(2024, 2, 1)


def test_golden_facts_and_schemas(spark, raw):
    pages, tracks, orders = prepare_inputs(*raw)
    events = fact_events(pages, tracks)
    facts_orders = fact_orders(orders)
    assert events.count() == 12
    assert facts_orders.count() == 7
    assert [(f.name, f.dataType) for f in events.schema] == [(f.name, f.dataType) for f in FACT_EVENTS_SCHEMA]
    assert [(f.name, f.dataType) for f in facts_orders.schema] == [(f.name, f.dataType) for f in FACT_ORDERS_SCHEMA]
    items = {r.order_id: r.items_purchased for r in facts_orders.collect()}
    assert items["o2"] == 2 and items["o4"] is None
    snap = user_stats(events, facts_orders, as_of="2024-02-01")
    assert [(f.name, f.dataType) for f in snap.schema] == [(f.name, f.dataType) for f in USER_STATS_SCHEMA]


def test_golden_rounded_revenue_is_exact(spark, raw):
    pages, tracks, orders = prepare_inputs(*raw)
    snap = user_stats(fact_events(pages, tracks), fact_orders(orders), as_of="2024-02-01", revenue_scale=2)
    got = {r.user_key: (r.total_revenue, r.aov) for r in snap.collect()}
    assert got["u1||ann@example.com"] == (270.0, 90.0)
    assert got["u3||cy@example.com"] == (None, None)


def test_rounded_revenue_special_values(spark):
    # Made-up orders covering NaN, infinities, a value beyond decimal(38,18) and exact cents.
    rows = [
        ("k1", "o1", "0.1"), ("k1", "o2", "0.2"), ("k1", "o3", "0.005"),
        ("k2", "o1", "NaN"), ("k2", "o2", "5"),
        ("k3", "o1", "Infinity"), ("k3", "o2", "1"),
        ("k4", "o1", "Infinity"), ("k4", "o2", "-Infinity"),
        ("k5", "o1", "1e25"), ("k5", "o2", "1"),
        ("k6", "o1", None), ("k6", "o2", "n/a"),
    ]
    from pyspark.sql import functions as F

    from shoplens.functions import to_double
    from shoplens.operators.rollups import user_order_rollup

    facts_orders = spark.createDataFrame(rows, "user_key string, order_id string, v string").select(
        "user_key", "order_id", F.lit(None).cast("timestamp").alias("timestamp"), to_double("v").alias("order_value")
    )
    got = {r.user_key: r.total_revenue for r in user_order_rollup(facts_orders, revenue_scale=2).collect()}
    assert got["k1"] == 0.31
    assert got["k2"] != got["k2"]
    assert got["k3"] == float("inf")
    assert got["k4"] != got["k4"]
    assert got["k5"] == 1e25
    assert got["k6"] is None

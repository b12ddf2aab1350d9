"""Reports over small built inputs with the dirt the real feeds carry."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import facts, prepare, reports

ID = "message_id string, anonymous_id string, user_id string, email string, context_session_id string, timestamp string"
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def test_quality_report_counts(spark):
    # Made-up deliveries: an exact copy, a redelivery with a later receipt, junk values.
    rows = [
        ("m1", "o1", "a", "u", "e", "s", "2024-01-01 00:00:00", "1,249.00", "2.7", T0),
        ("m1", "o1", "a", "u", "e", "s", "2024-01-01 00:00:00", "1,249.00", "2.7", T0),
        ("m1", "o1", "a", "u", "e", "s", "2024-01-01 00:00:00", "1,249.00", "2.7", T0 + dt.timedelta(days=1)),
        ("m2", None, "b", None, None, None, "", "NaN", "many", T0),
        ("m3", "o3", "c", None, None, "s", None, "-5", "-1.5", T0),
        ("m4", "o4", "d", "u", None, "s", "2024-1-5 9:03:00", None, "3", T0),
    ]
    orders = spark.createDataFrame(
        rows,
        "message_id string, order_id string, anonymous_id string, user_id string, email string, "
        "context_session_id string, timestamp string, order_value string, items_purchased string, "
        "received_at timestamp",
    )
    r = reports.quality_counts(orders, "order_completed").collect()[0]
    assert (r.row_count, r.repeated_rows) == (6, 1)
    assert (r.bad_timestamps, r.null_timestamps, r.null_sessions, r.anonymous_rows) == (2, 1, 1, 2)
    assert (r.bad_order_values, r.fractional_items, r.null_order_ids) == (3, 4, 1)


def test_session_rollup_and_splits(spark):
    pages = spark.createDataFrame(
        [("p1", "a", "u1", "X@y", "s1", "2024-01-01 10:00:00", "/"), ("p2", "a", "u1", None, "s1", "junk", "/"),
         ("p3", "b", None, None, None, "2024-01-01 10:00:00", "/")],
        f"{ID}, page_url string",
    ).drop("message_id")
    tracks = spark.createDataFrame(
        [("t1", "a", "u1", "x@Y ", "s1", "2024-01-01 11:00:00", "page_view")], f"{ID}, event_name string"
    ).drop("message_id")
    orders = spark.createDataFrame(
        [("o1", "a", "u1", "x@y", "s1", "2024-01-01 12:00:00", "4", "1"),
         ("o2", "z", "u2", "q@q", "s2", "2024-01-02 12:00:00", "n/a", "1")],
        "order_id string, anonymous_id string, user_id string, email string, context_session_id string, "
        "timestamp string, order_value string, items_purchased string",
    )
    p, t, o = prepare.prepare_inputs(pages, tracks, orders)
    ev, od = facts.fact_events(p, t), facts.fact_orders(o)
    sessions = {r.session_id: r for r in reports.session_rollup(facts.page_events(p), facts.track_events(t), od).collect()}
    s1 = sessions["s1"]
    assert (s1.events, s1.page_views, s1.user_keys, s1.orders, s1.revenue) == (3, 2, 3, 1, 4.0)
    assert s1.first_event_at == dt.datetime(2024, 1, 1, 10) and s1.last_event_at == dt.datetime(2024, 1, 1, 11)
    s2 = sessions["s2"]
    assert (s2.events, s2.page_views, s2.first_event_at, s2.orders, s2.revenue) == (0, 0, None, 1, None)
    splits = {r.user_id: r for r in reports.user_key_splits(ev, od).collect()}
    assert set(splits) == {"u1"}
    assert (splits["u1"].user_keys, splits["u1"].event_rows, splits["u1"].order_rows) == (3, 3, 1)
    assert splits["u1"].keys_without_email == 1


def test_daily_sketches_merge_over_ranges(spark):
    from pyspark.sql import functions as F

    # Made-up events: 300 keys over three days, with overlap between days.
    rows = []
    for day in (1, 2, 3):
        for k in range(100 * (day - 1), 100 * (day - 1) + 150):
            rows.append((f"u{k}", None, f"s{k}-{day}", dt.date(2024, 1, day)))
    ev = spark.createDataFrame(rows, "user_id string, email string, session_id string, event_date date")
    daily = {r.event_date.day: r for r in reports.approx_daily_active_keys(ev).collect()}
    assert [(daily[d].events, daily[d].user_keys, daily[d].sessions) for d in (1, 2, 3)] == [(150, 150, 150)] * 3
    sketches = reports.daily_key_sketches(ev)
    total = reports.active_keys_between(sketches, "2024-01-01", "2024-01-03").collect()[0]
    assert (total.events, total.user_keys, total.sessions) == (450, 350, 450)
    none = reports.active_keys_between(sketches.where(F.lit(False)), "2024-01-01", "2024-01-03").collect()[0]
    assert (none.events, none.user_keys, none.sessions) == (0, 0, 0)


def test_blank_session_ids_count_as_one_session(spark):
    rows = [(dt.date(2024, 1, 1), "", "u", None), (dt.date(2024, 1, 1), "", "u", None), (dt.date(2024, 1, 2), None, "u", None)]
    events = spark.createDataFrame(rows, "event_date date, session_id string, user_id string, email string")
    found = {r.event_date.day: r.sessions for r in reports.approx_daily_active_keys(events).collect()}
    assert found == {1: 1, 2: 0}


def test_orders_fall_into_bands_by_their_first_row(spark):
    # Made-up orders; o1 is reported twice.
    day = dt.datetime(2024, 1, 1, 5)
    rows = [("m2", day, "o1", day, 30.0), ("m1", day, "o1", day, 25.0), ("m3", day, "o2", None, -5.0), ("m4", day, "o3", day, float("nan")), ("m5", day, None, day, 9.0), ("m6", day, "o4", day, 400.0)]
    orders = spark.createDataFrame(rows, "message_id string, received_at timestamp, order_id string, timestamp timestamp, order_value double")
    found = {(r.order_date, r.band, r.orders, r.revenue) for r in reports.order_value_bands(orders).collect()}
    assert found == {(day.date(), 2, 1, 25.0), (None, 0, 1, -5.0), (day.date(), None, 1, None), (day.date(), 5, 1, 400.0)}

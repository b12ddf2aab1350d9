"""Funnel, cohort and lateness reports over small built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import behaviour, facts, prepare

ID = "anonymous_id string, user_id string, email string, context_session_id string, timestamp string"


def _facts(spark, pages, tracks, orders):
    p, t, o = prepare.prepare_inputs(
        spark.createDataFrame(pages, f"{ID}, page_url string"),
        spark.createDataFrame(tracks, f"{ID}, event_name string"),
        spark.createDataFrame(orders, f"order_id string, {ID}, order_value string, items_purchased string"),
    )
    return facts.fact_events(p, t), facts.fact_orders(o)


def test_funnel_folds_spellings_and_counts_session_days(spark):
    # Made-up sessions and orders for the test.
    tracks = [
        ("a", "u", None, "s1", "2024-01-01 10:00:00", "Product Viewed"),
        ("a", "u", None, "s1", "2024-01-01 10:01:00", "PRODUCT_ADDED"),
        ("a", "u", None, "s1", "2024-01-01 10:02:00", "checkout_started "),
        ("b", None, None, "s2", "2024-01-01 11:00:00", "product_viewed"),
        ("b", None, None, "s2", "2024-01-02 11:00:00", None),
        ("c", None, None, None, "2024-01-01 11:00:00", "product_viewed"),
    ]
    orders = [("o1", "a", "u", None, "s1", "2024-01-01 10:03:00", "9", "1"),
              ("o2", "b", None, None, "s2", "2024-01-03 10:03:00", "9", "1")]
    ev, od = _facts(spark, [], tracks, orders)
    got = {r.event_date: tuple(r)[1:] for r in behaviour.checkout_funnel(ev, od).collect()}
    assert got == {
        dt.date(2024, 1, 1): (2, 2, 1, 1, 1, 1),
        dt.date(2024, 1, 2): (1, 0, 0, 0, 0, 0),
    }


def test_cohorts_count_returning_keys(spark):
    pages = [
        ("a", "u1", None, "s", "2024-01-01 10:00:00", "/"),  # Monday, week of 2024-01-01
        ("a", "u1", None, "s", "2024-01-09 10:00:00", "/"),  # one week later
        ("a", "u1", None, "s", "2024-01-30 10:00:00", "/"),  # four weeks later
        ("b", "u2", None, "s", "2024-01-07 23:00:00", "/"),  # Sunday, same first week
        ("b", "u2", None, "s", "not-a-time", "/"),
        ("c", "u3", None, "s", "2024-01-08 00:00:00", "/"),  # next cohort
    ]
    ev, _ = _facts(spark, pages, [], [])
    got = {r.cohort_week: tuple(r)[1:] for r in behaviour.cohort_retention(ev).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 1, 0, 1, 0), dt.date(2024, 1, 8): (1, 0, 0, 0, 0)}


def test_lateness_bands(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [
        ("2024-01-01 12:00:00", t0 + dt.timedelta(seconds=5)),
        ("2024-01-01 12:00:00", t0 + dt.timedelta(hours=2)),
        ("2024-01-01 12:00:00", t0 + dt.timedelta(days=3)),
        ("2024-01-01 12:00:00", t0 + dt.timedelta(days=30)),
        ("2024-01-01 12:00:10", t0),
        ("junk", t0),
    ]
    raw = spark.createDataFrame(rows, "timestamp string, received_at timestamp")
    got = sorted((r.lateness, r.rows) for r in behaviour.late_arrivals(raw, "tracks").collect())
    assert got == [("1d_to_7d", 1), ("1h_to_1d", 1), ("client_ahead", 1), ("over_7d", 1), ("under_1h", 1), ("unparsed", 1)]


def test_funnel_by_source_splits_sessions_by_sdk(spark):
    # Made-up tracked actions from two SDKs, one without an SDK name.
    cols = "anonymous_id string, user_id string, email string, context_session_id string, timestamp string, " \
           "event_name string, context_library_name string"
    tracks = spark.createDataFrame(
        [
            ("a", "u", None, "s1", "2024-01-01 10:00:00", "Product Viewed", "web"),
            ("a", "u", None, "s1", "2024-01-01 10:01:00", "product_added", "ios"),
            ("a", "u", None, "s1", "2024-01-01 10:02:00", "checkout_started", "web"),
            ("b", None, None, "s2", "2024-01-01 11:00:00", "product_viewed", None),
            ("b", None, None, "s2", "bad time", "product_added", None),
        ],
        cols,
    )
    orders = spark.createDataFrame(
        [("o1", "a", "u", None, "s1", "2024-01-01 10:05:00", "9", "1")],
        "order_id string, anonymous_id string, user_id string, email string, context_session_id string, "
        "timestamp string, order_value string, items_purchased string",
    )
    od = facts.fact_orders(prepare.typed_orders(orders))
    got = {r.source: tuple(r)[2:] for r in behaviour.funnel_by_source(prepare.typed_tracks(tracks), od).collect()}
    assert got == {"web": (1, 1, 0, 1, 1, 0), "ios": (1, 0, 1, 0, 1, 0), None: (1, 1, 0, 0, 0, 0)}


def test_repeat_purchase_interval_matches_consecutive_gaps(spark):
    import random

    # Made-up orders: repeated deliveries, NULL ids, NULL times and one very active key.
    rnd = random.Random(3)
    rows = []
    for k in range(40):
        key = "hot" if k == 0 else f"k{k}"
        for o in range(60 if k == 0 else rnd.randint(1, 5)):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 80))
            ts = dt.datetime.combine(day, dt.time(rnd.randint(0, 23)))
            rows.append((key, f"{key}-o{o}", ts))
            if rnd.random() < 0.2:
                rows.append((key, f"{key}-o{o}", ts + dt.timedelta(days=rnd.randint(0, 3))))
    rows += [("k1", None, dt.datetime(2024, 1, 2)), ("k2", "k2-x", None)]
    od = spark.createDataFrame(rows, "user_key string, order_id string, timestamp timestamp").withColumn(
        "order_date", F.to_date("timestamp")
    )
    placed = {}
    for key, oid, ts in rows:
        if oid is None or ts is None:
            continue
        placed[(key, oid)] = min(ts, placed.get((key, oid), ts))
    by_key = {}
    for (key, _), ts in placed.items():
        by_key.setdefault(key, []).append(ts.date())
    expected = {}
    for days in by_key.values():
        days.sort()
        month = days[0].replace(day=1)
        b, r, n, total = expected.get(month, (0, 0, 0, 0))
        gaps = [(y - x).days for x, y in zip(days, days[1:])]
        expected[month] = (b + 1, r + (len(days) >= 2), n + len(gaps), total + sum(gaps))
    got = {row.first_order_month: row for row in behaviour.repeat_purchase_interval(od).collect()}
    assert set(got) == set(expected)
    for month, (b, r, n, total) in expected.items():
        row = got[month]
        assert (row.buyers, row.repeat_buyers, row.intervals) == (b, r, n)
        assert row.avg_days_between_orders == (total / n if n else None)


def test_basket_size_quartiles_match_python(spark):
    # Made-up orders: redelivered ids, NULL counts and one busy day.
    rows = [(f"o{i}", dt.date(2024, 1, 1 + (i % 3 != 0)), i % 5) for i in range(40)]
    rows += [("o1", dt.date(2024, 1, 5), 9), ("oz", dt.date(2024, 1, 2), None), (None, dt.date(2024, 1, 2), 3)]
    od = spark.createDataFrame(rows, "order_id string, order_date date, items_purchased int")
    first = {}
    for oid, day, items in rows:
        if oid is None:
            continue
        d0, i0 = first.get(oid, (day, items))
        first[oid] = (min(d0, day), max((i for i in (i0, items) if i is not None), default=None))
    by_day = {}
    for day, items in first.values():
        by_day.setdefault(day, []).append(items)

    def quantile(values, q):
        v = sorted(values)
        pos = q * (len(v) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(v) - 1)
        return v[lo] + (v[hi] - v[lo]) * (pos - lo)

    got = {r.order_date: r for r in behaviour.basket_size_trend(od).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        r = got[day]
        assert r.orders == len(values)
        values = [v for v in values if v is not None]
        assert (r.q1_items, r.median_items, r.q3_items) == tuple(quantile(values, q) for q in (0.25, 0.5, 0.75))
        assert abs(r.mean_items - sum(values) / len(values)) < 1e-12

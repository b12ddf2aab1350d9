"""Event transitions equal a brute-force per-session walk, however the sort is partitioned."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from shoplens.operators.paths import event_transitions

SCHEMA = "session_id string, timestamp timestamp, event_name string, event_date date"
NAMES = ["product_viewed", "Product Viewed", "product_added", "checkout_started", None, "cart_viewed "]


def _canon(name):
    return None if name is None else re.sub(r"\s+", "_", name.strip(" ").lower())


def _rows(seed=5):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    # One hot session holds most events; others are short. Equal times occur often.
    for i in range(400):
        ts = t0 + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append(("hot", ts, rnd.choice(NAMES), ts.date()))
    for s in range(60):
        for _ in range(rnd.randint(1, 6)):
            ts = t0 + dt.timedelta(minutes=rnd.randint(0, 3000))
            rows.append((f"s{s:02d}", ts, rnd.choice(NAMES), ts.date()))
    rows += [(None, t0, "product_viewed", t0.date()), ("s00", None, "product_added", None)]
    return rows


def _brute(rows):
    by_session = {}
    for s, ts, name, day in rows:
        if s is None or ts is None:
            continue
        by_session.setdefault(s, []).append((ts, _canon(name), day))
    out = Counter()
    for events in by_session.values():
        events.sort(key=lambda e: (e[0], (0, "") if e[1] is None else (1, e[1])))
        for (_, a, _), (_, b, day) in zip(events, events[1:]):
            out[(day, a, b)] += 1
    return dict(out)


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_matches_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.event_date, r.from_event, r.to_event): r.transitions for r in event_transitions(df, partitions).collect()}
    assert got == _brute(rows)


def test_far_future_times_and_no_reuse_of_exchanges(spark, session_conf):
    session_conf("spark.sql.exchange.reuse", "false")
    rows = [("s", f"{year}-01-01 00:00:00", name) for year, name in ((2024, "a"), (2300, "b"), (9999, "c"))]
    events = spark.createDataFrame(rows, "session_id string, at string, event_name string")
    events = events.selectExpr("session_id", "to_timestamp(at) AS timestamp", "event_name", "CAST(at AS date) AS event_date")
    found = {(r.from_event, r.to_event, r.transitions) for r in event_transitions(events).select("from_event", "to_event", "transitions").collect()}
    assert found == {("a", "b", 1), ("b", "c", 1)}

"""Campaigns, inactivity sessions and trait histories on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators.prepare import typed_orders, typed_page_views, typed_tracks
from shoplens.operators.timeline import campaign_attribution, campaign_of, inactivity_sessions, user_trait_history
from shoplens.sources.schemas import RAW_SCHEMAS


def _table(spark, table, rows):
    names = RAW_SCHEMAS[table].names
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], RAW_SCHEMAS[table])


def _at(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize(("url", "campaign"), [("http://s?utm_campaign=A%20b&x=1", "A%20b"), ("http://s?a=1&utm_campaign=c#top", "c"), ("http://s?utm_campaign=&utm_campaign=d", None), ("http://s?my_utm_campaign=e", None), (None, None)])
def test_campaign_of(spark, url, campaign):
    assert spark.createDataFrame([(url,)], "url string").select(campaign_of("url")).first()[0] == campaign


def test_orders_go_to_the_last_campaign_before(spark):
    day = _at("2024-01-05 00:00:00")
    views = [{"message_id": str(i), "received_at": day, "anonymous_id": "d", "timestamp": at, "page_url": url} for i, (at, url) in enumerate([
        ("2024-01-01 10:00:00", "?utm_campaign=old"), ("2024-01-03 09:00:00", "?utm_campaign=a"), ("2024-01-03 09:00:00", "?utm_campaign=b"), ("2024-01-03 09:30:00", "?plain"), ("2024-01-03 11:00:00", "?utm_campaign=late")])]
    orders = [("o1", "2024-01-03 09:00:00", "d", "5"), ("o1", "2024-01-03 12:00:00", "d", "7"), ("o2", "2024-01-02 00:00:00", "d", "1"), ("o3", "2024-01-01 09:59:59", "d", "x"), ("o4", "soon", "d", "2"), ("o5", "2024-01-03 12:00:00", None, "2"), (None, "2024-01-03 12:00:00", "d", "2")]
    orders = [{"message_id": str(i), "received_at": day + dt.timedelta(hours=i), "order_id": o, "timestamp": at, "anonymous_id": who, "order_value": value} for i, (o, at, who, value) in enumerate(orders)]
    found = campaign_attribution(typed_page_views(_table(spark, "page_views", views)), typed_orders(_table(spark, "order_completed", orders)))
    assert {r.campaign: (r.orders, r.revenue) for r in found.collect()} == {"b": (1, 5.0), "old": (1, 1.0), None: (3, 4.0)}


def test_only_longer_pauses_end_a_session(spark):
    times = ["2024-01-01 23:40:00", "2024-01-02 00:10:00", "2024-01-02 00:10:00", "2024-01-02 00:40:01", "2024-01-05 00:00:00", None]
    tracks = [{"message_id": str(i), "received_at": _at("2024-01-09 00:00:00"), "anonymous_id": "d", "timestamp": at, "context_session_id": str(i % 2)} for i, at in enumerate(times)]
    views = [{**tracks[0], "timestamp": "2024-01-02 00:40:02", "context_session_id": None}, {**tracks[0], "anonymous_id": None}]
    found = inactivity_sessions(typed_page_views(_table(spark, "page_views", views)), typed_tracks(_table(spark, "tracks", tracks)))
    assert sorted(map(tuple, found.collect())) == [
        ("d", _at("2024-01-01 23:40:00"), _at("2024-01-02 00:10:00"), 3, 0, 2),
        ("d", _at("2024-01-02 00:40:01"), _at("2024-01-02 00:40:02"), 2, 1, 1),
        ("d", _at("2024-01-05 00:00:00"), _at("2024-01-05 00:00:00"), 1, 0, 1),
    ]


def test_trait_periods_meet(spark):
    first = _at("2024-01-01 00:00:00")
    sent = [("a", 0, None), ("b", 5, ("free", None, None)), ("a", 9, ("pro", "DE", True)), ("c", 30, ("free", None, None)), ("e", 40, ("pro", None, None)), ("d", 40, ("free", "FR", None)), ("f", 99, (None, "FR", None))]
    rows = [{"message_id": m, "user_id": "u", "received_at": first + dt.timedelta(hours=h), "context_traits": traits} for m, h, traits in sent]
    rows.append({"message_id": "g", "user_id": None, "received_at": first, "context_traits": ("pro", "DE", True)})
    found = user_trait_history(_table(spark, "identifies", rows + rows[:2])).orderBy("valid_from").collect()
    hours = [None if at is None else (at - first) // dt.timedelta(hours=1) for r in found for at in (r.valid_from, r.valid_to)]
    assert hours == [0, 5, 5, 40, 40, None]
    assert [(r.user_id, r.plan, r.country, r.marketing_opt_in) for r in found] == [("u", None, None, None), ("u", "free", None, None), ("u", "pro", "FR", None)]
    assert user_trait_history(_table(spark, "identifies", rows).where(F.lit(False))).count() == 0

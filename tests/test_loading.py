"""Loading raw calls day by day: any order of days, repeated days, and displaced rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from shoplens.plans import loading
from shoplens.plans.loading import load_day, load_log, loaded_messages, message_load_job, quarantined_messages

SCHEMA = "message_id string, received_at timestamp, timestamp string, user_id string, day int"


def _calls():
    # Made up for the test: messages with up to four deliveries, some with an unusable time.
    rng = random.Random(4)
    rows = []
    for i in range(60):
        for _ in range(rng.randrange(1, 5)):
            at = dt.datetime(2024, 1, rng.randrange(1, 6), rng.randrange(24), rng.randrange(60))
            sent = rng.choice(["2024-01-01 10:00:00", "2024-1-1 9:00:00", None, "2024-01-02 00:00:00"])
            rows += [(f"m{i}", at, sent, f"u{len(rows)}", i)] * rng.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5], [5, 4, 3, 2, 1], [3, 5, 1, 3, 2, 4, 5, 1]])
def test_order_and_repetition_of_days_change_nothing(spark, scratch, order):
    rows = _calls()
    times: dict[str, set] = {}
    first: dict[str, tuple] = {}
    for row in rows:
        times.setdefault(row[0], set()).add(row[1])
        if row[0] not in first or row[1] < first[row[0]][1]:
            first[row[0]] = row
    calls = spark.createDataFrame(rows, SCHEMA)
    for day in order:
        load_day(calls, scratch, "tracks", f"2024-01-{day:02}")
    usable = {i for i, row in first.items() if row[2] and len(row[2]) == 19}
    log = {r.message_id: (r.received_at, r.deliveries, r.quarantined) for r in load_log(spark, scratch, "tracks", calls.schema).collect()}
    assert log == {i: (row[1], len(times[i]), i not in usable) for i, row in first.items()}
    loaded = loaded_messages(spark, scratch, "tracks", calls.schema).collect()
    assert sorted((r.message_id, r.received_at, str(r.timestamp), r.user_id, r.day) for r in loaded) == sorted(first[i] for i in usable)
    assert sorted(map(tuple, quarantined_messages(spark, scratch, "tracks", calls.schema).collect())) == sorted(first[i] for i in first.keys() - usable)


MESSAGE_LOAD_SQL = """
WITH rows AS (
  SELECT 'identifies' AS table_name, message_id, received_at, "timestamp" AS sent FROM identifies
  UNION ALL SELECT 'order_completed', message_id, received_at, "timestamp" FROM order_completed
  UNION ALL SELECT 'page_views', message_id, received_at, "timestamp" FROM page_views
  UNION ALL SELECT 'tracks', message_id, received_at, "timestamp" FROM tracks
)
SELECT table_name, message_id, min(received_at), count(DISTINCT received_at),
  coalesce(NOT regexp_full_match(arg_min(coalesce(sent, ''), received_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    OR try_strptime(arg_min(coalesce(sent, ''), received_at), '%Y-%m-%d %H:%M:%S') IS NULL, TRUE)
FROM rows WHERE received_at < TIMESTAMPTZ '2024-01-05 00:00:00+00' GROUP BY ALL
"""


def test_job_equals_sql(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    found = message_load_job(spark, folder, days=[f"2024-01-{day:02}" for day in (4, 1, 2, 3, 2)]).collect()
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for table in ("identifies", "order_completed", "page_views", "tracks"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        expected = db.execute(MESSAGE_LOAD_SQL).fetchall()
    assert sorted((r[0], r[1], r[2].replace(tzinfo=None), *r[3:]) for r in found) == sorted((r[0], r[1], r[2].replace(tzinfo=None), *r[3:]) for r in expected)


def test_a_day_looks_up_only_its_own_messages(spark, monkeypatch):
    stored = spark.range(5000).selectExpr("concat('m', id) AS message_id", "timestamp '2024-01-01' AS received_at")
    received = spark.createDataFrame([("m7",), ("m7",), ("m4999",), ("new",)], "message_id string")
    assert sorted(row.message_id for row in loading._with_ids_of(stored, received).collect()) == ["m4999", "m7"]
    monkeypatch.setattr(loading, "FILTER_IDS", 2)  # a coarser filter lets more pass, but loses none
    assert {"m4999", "m7"} <= {row.message_id for row in loading._with_ids_of(stored, received).collect()}

"""The whole run for a warehouse: facts, dimensions and the per-user table, with a load report.

``fact_events``, ``fact_orders`` and the latest ``user_stats`` refer to ``dim_user``, ``dim_session`` and
``dim_date``. All tables are Parquet below one location. A rerun replaces them; of ``user_stats`` it
replaces only the run date. Before the run reports success, every key of the stored facts is looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.operators import facts, metrics, prepare
from shoplens.sinks.locations import fresh_location
from shoplens.sinks.parquet import read_snapshot, replace_snapshot_date, write_table
from shoplens.sources.raw import RawTables, read_raw_tables
from shoplens.sources.schemas import FACT_EVENTS_SCHEMA, FACT_ORDERS_SCHEMA


def dim_user(raw: RawTables) -> DataFrame:
    """Every user key in any input, with the traits of its latest identify call."""
    key = user_key("user_id", "email").alias("user_key")
    traits = raw.identifies.schema["context_traits"].dataType
    calls = raw.identifies.select(key, F.struct("received_at", "message_id").alias("call"), "context_traits")
    no_call = [F.lit(None).cast(calls.schema["call"].dataType).alias("call"), F.lit(None).cast(traits).alias("context_traits")]
    for other in (raw.page_views, raw.tracks, raw.order_completed):
        calls = calls.union(other.select(key, *no_call))
    latest = calls.groupBy("user_key").agg(F.max_by(F.struct("context_traits"), "call").alias("latest"))
    return latest.select("user_key", *(F.col(f"latest.context_traits.{name}").alias(name) for name in ("plan", "country", "marketing_opt_in")))


def dim_session(raw: RawTables) -> DataFrame:
    """Every session id that was sent, with the time span in which its calls were received."""
    seen = [df.select(F.col("context_session_id").alias("session_id"), "received_at") for df in (raw.page_views, raw.tracks, raw.order_completed)]
    rows = seen[0].union(seen[1]).union(seen[2]).where("session_id IS NOT NULL")
    return rows.groupBy("session_id").agg(F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))


def dim_date(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Every date of the facts, with the parts that reports group by; weeks begin on Monday."""
    dates = fact_events.select(F.col("event_date").alias("date")).union(fact_orders.select("order_date")).where("date IS NOT NULL").distinct()
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "week").alias("week_start"),
        (F.weekday("date") + 1).alias("weekday"),
    )


def check_keys(fact: DataFrame, key: Column, dimension: DataFrame, dimension_key: str, what: str) -> None:
    """Raise an error unless each non-NULL ``key`` of ``fact`` occurs exactly once in ``dimension``."""
    used = fact.select(key.alias("_key")).where("_key IS NOT NULL").distinct()
    known = dimension.groupBy(F.col(dimension_key).alias("_known")).agg(F.count("*").alias("_rows"))
    wrong = used.join(known, F.col("_key") == F.col("_known"), "left").where("_rows IS NULL OR _rows > 1")
    example = wrong.first()
    if example is not None:
        raise ValueError(f"{what}: '{example['_key']}' occurs {example['_rows'] or 0} times in its dimension instead of once")


def star_schema_job(spark: SparkSession, source: str, destination: str | None = None, as_of: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store the six tables below ``destination``, check their keys, and return each table's number of rows.

    ``as_of`` is the snapshot's date, by default today's UTC date. A missing column in any raw table fails the
    run before anything is written.
    """
    as_of = str(as_of or dt.datetime.now(dt.timezone.utc).date())
    destination = (destination or fresh_location(spark, "star-schema")).rstrip("/")
    raw = read_raw_tables(spark, source, fmt, with_identifies=True)
    pages, tracks, orders = prepare.prepare_inputs(raw.page_views, raw.tracks, raw.order_completed)
    write_table(facts.fact_events(pages, tracks), f"{destination}/fact_events")
    write_table(facts.fact_orders(orders), f"{destination}/fact_orders")
    events = spark.read.schema(FACT_EVENTS_SCHEMA).parquet(f"{destination}/fact_events")
    placed = spark.read.schema(FACT_ORDERS_SCHEMA).parquet(f"{destination}/fact_orders")
    replace_snapshot_date(metrics.user_stats(events, placed, as_of=as_of), f"{destination}/user_stats", as_of)
    stored = {"fact_events": events, "fact_orders": placed, "user_stats": read_snapshot(spark, f"{destination}/user_stats", as_of=as_of)}
    for name, dimension in (("dim_user", dim_user(raw)), ("dim_session", dim_session(raw)), ("dim_date", dim_date(events, placed))):
        write_table(dimension, f"{destination}/{name}")
        stored[name] = spark.read.schema(dimension.schema).parquet(f"{destination}/{name}")

    check_keys(events, user_key("user_id", "email"), stored["dim_user"], "user_key", "user key of fact_events")
    check_keys(placed, F.col("user_key"), stored["dim_user"], "user_key", "user key of fact_orders")
    check_keys(events.select("session_id").union(placed.select("session_id")), F.col("session_id"), stored["dim_session"], "session_id", "session id")
    check_keys(events.select("event_date").union(placed.select("order_date")), F.col("event_date"), stored["dim_date"], "date", "date")
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    report = counts[0]
    for count in counts[1:]:
        report = report.union(count)
    return report


STAR_SCHEMA_SQL = """
WITH keys AS (
  SELECT user_id, email FROM identifies UNION ALL SELECT user_id, email FROM page_views
  UNION ALL SELECT user_id, email FROM tracks UNION ALL SELECT user_id, email FROM order_completed
), sessions AS (
  SELECT context_session_id FROM page_views UNION ALL SELECT context_session_id FROM tracks UNION ALL SELECT context_session_id FROM order_completed
), times AS (
  SELECT "timestamp" AS sent FROM page_views UNION ALL SELECT "timestamp" FROM tracks UNION ALL SELECT "timestamp" FROM order_completed
), events AS (SELECT user_id, email FROM page_views UNION ALL SELECT user_id, email FROM tracks)
SELECT 'fact_events' AS table_name, count(*) AS row_count FROM events
UNION ALL SELECT 'fact_orders', count(*) FROM order_completed
UNION ALL SELECT 'user_stats', count(DISTINCT coalesce(user_id, '') || '||' || lower(coalesce(email, ''))) FROM events
UNION ALL SELECT 'dim_user', count(DISTINCT coalesce(user_id, '') || '||' || lower(coalesce(email, ''))) FROM keys
UNION ALL SELECT 'dim_session', count(DISTINCT context_session_id) FROM sessions
UNION ALL SELECT 'dim_date', count(DISTINCT CASE WHEN regexp_full_match(sent, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(sent, '%Y-%m-%d %H:%M:%S')::DATE END) FROM times
"""

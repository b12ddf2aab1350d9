"""Streaming per-user snapshot and daily event counts.

Both results need exact distinct counts (sessions and orders per key; user
keys and sessions per day and event name), which a plain streaming
aggregation cannot keep. Each distinct count is therefore fed by a branch
that first drops repeated (group, value) pairs with Spark's streaming
deduplication (its state remembers every pair once, in the state store,
partitioned across executors and checkpointed). The branches are stacked
with a kind tag and aggregated once per group in update mode; a distinct
count is then just the number of rows of its kind. Nothing is watermarked,
so rows arriving a month late still update their own group.

At scale, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so the deduplication
state lives on local disk rather than on the executor heap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.keys import user_key
from shoplens.operators.metrics import with_derived_metrics
from shoplens.streaming.changelog import batch_writer, latest_rows, start_with_state_partitions
from shoplens.streaming.facts import raw_stream, streaming_fact_events, streaming_fact_orders



def _null_ts() -> F.Column:
    return F.lit(None).cast("timestamp")


def _null_double() -> F.Column:
    return F.lit(None).cast("double")


# Rows kept per user key by the streaming snapshot, and per day and event name by the daily counts.
USER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("event_first_timestamp", T.TimestampType()),
        T.StructField("event_last_timestamp", T.TimestampType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("order_rows", T.LongType()),
        T.StructField("order_first_timestamp", T.TimestampType()),
        T.StructField("order_last_timestamp", T.TimestampType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("distinct_orders", T.LongType()),
    ]
)
DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("user_keys", T.LongType()),
        T.StructField("sessions", T.LongType()),
    ]
)


def user_totals_stream(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Running per-key totals over streaming facts, including keys that so far only have orders."""
    events = fact_events.withColumn("user_key", user_key("user_id", "email"))
    every_event = events.select("user_key", F.lit("e").alias("kind"), "timestamp", _null_double().alias("order_value"))
    new_sessions = (
        events.where(F.col("session_id").isNotNull())
        .select("user_key", "session_id")
        .dropDuplicates(["user_key", "session_id"])
        .select("user_key", F.lit("s").alias("kind"), _null_ts().alias("timestamp"), _null_double().alias("order_value"))
    )
    every_order = fact_orders.select("user_key", F.lit("o").alias("kind"), "timestamp", "order_value")
    new_orders = (
        fact_orders.where(F.col("order_id").isNotNull())
        .select("user_key", "order_id")
        .dropDuplicates(["user_key", "order_id"])
        .select("user_key", F.lit("d").alias("kind"), _null_ts().alias("timestamp"), _null_double().alias("order_value"))
    )
    kind = F.col("kind")
    ts = F.col("timestamp")
    return (
        every_event.unionByName(new_sessions)
        .unionByName(every_order)
        .unionByName(new_orders)
        .groupBy("user_key")
        .agg(
            F.count_if(kind == "e").alias("total_events"),
            F.min(F.when(kind == "e", ts)).alias("event_first_timestamp"),
            F.max(F.when(kind == "e", ts)).alias("event_last_timestamp"),
            F.count_if(kind == "s").alias("total_sessions"),
            F.count_if(kind == "o").alias("order_rows"),
            F.min(F.when(kind == "o", ts)).alias("order_first_timestamp"),
            F.max(F.when(kind == "o", ts)).alias("order_last_timestamp"),
            F.sum(F.when(kind == "o", F.col("order_value"))).alias("total_revenue"),
            F.count_if(kind == "d").alias("distinct_orders"),
        )
    )


def start_user_stats_stream(
    spark: SparkSession,
    pages_path: str,
    tracks_path: str,
    orders_path: str,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-key totals in ``store`` while raw page views, tracks and orders arrive.

    ``state_partitions`` sets the number of state-store partitions; it is fixed
    when the query first starts and kept in its checkpoint.
    """
    pages = raw_stream(spark, pages_path, "page_views", max_files_per_trigger=max_files_per_trigger)
    tracks = raw_stream(spark, tracks_path, "tracks", max_files_per_trigger=max_files_per_trigger)
    orders = raw_stream(spark, orders_path, "order_completed", max_files_per_trigger=max_files_per_trigger)
    totals = user_totals_stream(streaming_fact_events(pages, tracks), streaming_fact_orders(orders))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(store, ["user_key"], USER_TOTALS_SCHEMA))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, spark, state_partitions)


def read_streamed_user_stats(spark: SparkSession, store: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The per-user snapshot from the maintained totals: keys with events, derived metrics for ``as_of``."""
    totals = latest_rows(spark, store, ["user_key"], USER_TOTALS_SCHEMA).where(F.col("total_events") > 0)
    has_orders = F.col("order_rows") > 0
    activity = totals.select(
        "user_key",
        "event_first_timestamp",
        "event_last_timestamp",
        F.col("total_sessions").cast("long").alias("total_sessions"),
        F.col("total_events").cast("long").alias("total_events"),
        "order_first_timestamp",
        "order_last_timestamp",
        F.when(has_orders, F.col("total_revenue")).alias("total_revenue"),
        F.when(has_orders, F.col("distinct_orders").cast("long")).alias("total_orders"),
    )
    return with_derived_metrics(activity, as_of)


def daily_counts_stream(fact_events: DataFrame) -> DataFrame:
    """Running events, distinct user keys and distinct sessions per (event date, event name)."""
    events = fact_events.select(
        "event_date", "event_name", "session_id", user_key("user_id", "email").alias("user_key")
    )
    group = ["event_date", "event_name"]
    every = events.select(*group, F.lit("e").alias("kind"))
    new_keys = events.select(*group, "user_key").dropDuplicates([*group, "user_key"]).select(
        *group, F.lit("k").alias("kind")
    )
    new_sessions = (
        events.where(F.col("session_id").isNotNull())
        .select(*group, "session_id")
        .dropDuplicates([*group, "session_id"])
        .select(*group, F.lit("s").alias("kind"))
    )
    kind = F.col("kind")
    return (
        every.unionByName(new_keys)
        .unionByName(new_sessions)
        .groupBy(*group)
        .agg(
            F.count_if(kind == "e").alias("events"),
            F.count_if(kind == "k").alias("user_keys"),
            F.count_if(kind == "s").alias("sessions"),
        )
    )


def start_daily_event_counts_stream(
    spark: SparkSession,
    pages_path: str,
    tracks_path: str,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-day, per-event-name counts in ``store`` while page views and tracks arrive.

    ``state_partitions`` is as in :func:`start_user_stats_stream`.
    """
    pages = raw_stream(spark, pages_path, "page_views", max_files_per_trigger=max_files_per_trigger)
    tracks = raw_stream(spark, tracks_path, "tracks", max_files_per_trigger=max_files_per_trigger)
    counts = daily_counts_stream(streaming_fact_events(pages, tracks))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(store, ["event_date", "event_name"], DAILY_COUNTS_SCHEMA))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, spark, state_partitions)


def read_streamed_daily_event_counts(spark: SparkSession, store: str) -> DataFrame:
    """The daily counts maintained so far."""
    rows = latest_rows(spark, store, ["event_date", "event_name"], DAILY_COUNTS_SCHEMA)
    return rows.select(
        "event_date",
        "event_name",
        F.col("events").cast("long").alias("events"),
        F.col("user_keys").cast("long").alias("user_keys"),
        F.col("sessions").cast("long").alias("sessions"),
    )

"""A current list of abandoned checkouts, with the email to write to.

One running aggregation per session keeps what is known of it: whether a checkout was started,
whether an order came, and the newest email. Orders may arrive before or after their checkout, and
any time later; an order takes a listed session off the list. All of it is made of maxima, so rows
that are delivered twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.prepare import with_parsed_timestamp
from shoplens.streaming.changelog import batch_writer, latest_rows, start_with_state_partitions
from shoplens.streaming.facts import raw_stream

CHECKOUT_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("started", T.BooleanType()),
        T.StructField("ordered", T.BooleanType()),
        T.StructField("last_checkout_at", T.TimestampType()),
        T.StructField("email", T.StringType()),
    ]
)


def checkout_sessions(tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """What is known of each session with tracked actions or orders; takes raw streams or tables."""
    started = F.translate(F.lower(F.trim("event_name")), " ", "_") == "checkout_started"
    actions = with_parsed_timestamp(tracks, dst="parsed").select(
        F.col("context_session_id").alias("session_id"),
        F.coalesce(started, F.lit(False)).alias("started"),
        F.lit(False).alias("ordered"),
        F.when(started, F.col("parsed")).alias("at"),
        F.when(F.col("email").isNotNull(), F.struct("received_at", "message_id", "email")).alias("sender"),
    )
    nothing = [F.lit(None).cast(actions.schema[name].dataType).alias(name) for name in ("at", "sender")]
    placed = orders.select(F.col("context_session_id").alias("session_id"), F.lit(False).alias("started"), F.lit(True).alias("ordered"), *nothing)
    known = actions.union(placed).where("session_id IS NOT NULL").groupBy("session_id")
    found = known.agg(F.max("started").alias("started"), F.max("ordered").alias("ordered"), F.max("at").alias("last_checkout_at"), F.max("sender").alias("sender"))
    return found.select("session_id", "started", "ordered", "last_checkout_at", "sender.email")


def start_abandoned_checkouts_stream(
    spark: SparkSession,
    tracks_path: str,
    orders_path: str,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the list in ``store`` while raw tracks and orders arrive; parameters are as for the per-user snapshot."""
    tracks = raw_stream(spark, tracks_path, "tracks", max_files_per_trigger=max_files_per_trigger)
    orders = raw_stream(spark, orders_path, "order_completed", max_files_per_trigger=max_files_per_trigger)
    writer = checkout_sessions(tracks, orders).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_writer(store, ["session_id"], CHECKOUT_SCHEMA))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, spark, state_partitions)


def read_abandoned_checkouts(spark: SparkSession, store: str) -> DataFrame:
    """Sessions that started a checkout and haven't ordered so far."""
    sessions = latest_rows(spark, store, ["session_id"], CHECKOUT_SCHEMA)
    return sessions.where("started AND NOT ordered").select("session_id", "last_checkout_at", "email")


ABANDONED_CHECKOUTS_SQL = """
SELECT context_session_id AS session_id,
  max(CASE WHEN replace(lower(trim(event_name)), ' ', '_') = 'checkout_started' AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END) AS last_checkout_at,
  arg_max(email, (received_at, message_id)) FILTER (email IS NOT NULL) AS email
FROM tracks
WHERE context_session_id IS NOT NULL AND context_session_id NOT IN (SELECT context_session_id FROM order_completed WHERE context_session_id IS NOT NULL)
GROUP BY context_session_id
HAVING bool_or(replace(lower(trim(event_name)), ' ', '_') = 'checkout_started')
"""

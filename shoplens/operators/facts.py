"""Event and order facts.

``fact_events`` unifies page views and tracked actions into one table with a
session id, url, event name and UTC event date; ``fact_orders`` gives one row
per reported order with its user key. Both keep every input row: repeated
deliveries, repeated order ids and NULL ids all stay, because the snapshot's
counting rules depend on them.

Both facts expect inputs typed by :mod:`shoplens.operators.prepare`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import utc_date

PAGE_VIEW_EVENT = "page_view"


def page_events(page_views: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page views shaped as events: session id, url and the event name ``'page_view'``; ``keep`` names further columns."""
    return page_views.select(
        "anonymous_id",
        "user_id",
        "email",
        F.col("context_session_id").alias("session_id"),
        "timestamp",
        F.col("page_url").alias("url"),
        F.lit(PAGE_VIEW_EVENT).alias("event_name"),
        *keep,
    )


def track_events(tracks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tracked actions shaped as events: event name as sent (case and spaces kept), no url; ``keep`` names further columns."""
    return tracks.select(
        "anonymous_id",
        "user_id",
        "email",
        F.col("context_session_id").alias("session_id"),
        "timestamp",
        "event_name",
        F.lit(None).cast("string").alias("url"),
        *keep,
    )


def union_events(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Append track events to page events by column name, keeping duplicates.

    The two sides list ``url`` and ``event_name`` in opposite order, so a
    positional union would swap them.
    """
    return pages.unionByName(tracks, allowMissingColumns=True)


def with_fact_date(df: DataFrame, name: str, ts: str = "timestamp") -> DataFrame:
    """Add the UTC calendar date of ``ts`` as ``name`` (NULL with the time)."""
    return df.withColumn(name, utc_date(ts))


def fact_events(page_views: DataFrame, tracks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events fact over typed page views and tracks; one row per input row. ``keep`` names further columns of both."""
    events = union_events(page_events(page_views, keep), track_events(tracks, keep))
    return with_fact_date(events, "event_date")


def fact_orders(orders: DataFrame) -> DataFrame:
    """Orders fact over typed completed orders; one row per input row, user key attached."""
    return orders.select(
        "order_id",
        "timestamp",
        utc_date("timestamp").alias("order_date"),
        F.col("context_session_id").alias("session_id"),
        "user_id",
        "email",
        "anonymous_id",
        user_key("user_id", "email").alias("user_key"),
        "order_value",
        "items_purchased",
    )

"""Derived per-user metrics and the per-user snapshot.

The snapshot's counting rules are deliberate, including the ones that look
surprising:

* a key with events but no orders has NULL (not 0) orders, revenue, average
  order value, order times and order recency;
* conversion is orders per session and can exceed 1; it is NULL for a
  non-buyer with sessions and 0.0 for any key whose session ids are all NULL;
* recency counts calendar days between UTC dates and is negative for future
  times; the run date filters nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parsing import days_between
from shoplens.operators.rollups import user_activity_join, user_event_rollup, user_order_rollup
from shoplens.sources.schemas import USER_STATS_SCHEMA

USER_STATS_COLUMNS = USER_STATS_SCHEMA.fieldNames()


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The run date as a date literal; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def average_order_value() -> Column:
    """Revenue / distinct orders when orders > 0, else NULL."""
    return F.when(F.col("total_orders") > 0, F.try_divide(F.col("total_revenue"), F.col("total_orders"))).cast(
        "double"
    )


def conversion_rate() -> Column:
    """Orders per session when sessions > 0 (NULL without orders), else 0.0."""
    return (
        F.when(
            F.col("total_sessions") > 0,
            F.try_divide(F.col("total_orders").cast("double"), F.col("total_sessions").cast("double")),
        )
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def event_recency(as_of: dt.date | str | None) -> Column:
    """Calendar days from the last event's UTC date to the run date."""
    return days_between(as_of_column(as_of), "event_last_timestamp")


def order_recency(as_of: dt.date | str | None) -> Column:
    """Calendar days from the last order's UTC date to the run date; NULL without one."""
    return days_between(as_of_column(as_of), "order_last_timestamp")


def with_derived_metrics(activity: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add aov, conversion, recency and the snapshot date to joined rollups."""
    return activity.select(
        "user_key",
        "event_first_timestamp",
        "event_last_timestamp",
        "total_sessions",
        "total_events",
        "order_first_timestamp",
        "order_last_timestamp",
        "total_revenue",
        "total_orders",
        average_order_value().alias("aov"),
        conversion_rate().alias("conversion_rate"),
        event_recency(as_of).alias("days_since_last_event"),
        order_recency(as_of).alias("days_since_last_order"),
        as_of_column(as_of).alias("snapshot_date"),
    )


def user_stats(
    fact_events: DataFrame,
    fact_orders: DataFrame,
    as_of: dt.date | str | None = None,
    revenue_scale: int | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Per-user snapshot from the two facts, one row per user key with an event.

    ``revenue_scale`` rounds revenue exactly to that many decimals before the
    average is taken, which makes reruns bit-identical. ``approximate`` swaps
    the exact distinct session and order counts for HyperLogLog++ sketches,
    which avoids the extra shuffle of an exact distinct count on huge inputs.
    """
    events = user_event_rollup(fact_events, approximate=approximate)
    orders = user_order_rollup(fact_orders, revenue_scale=revenue_scale, approximate=approximate)
    return with_derived_metrics(user_activity_join(events, orders), as_of)

"""Shopping behaviour reports: checkout funnel, weekly cohort retention, late arrivals.

All three are two-level aggregations: rows are first reduced to one row per
(day, session), (key, week) or (table, day, band), and only those small rows
are shuffled again, so hot sessions, keys or days cost one partial row per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import utc_date
from shoplens.operators.prepare import client_time

# Funnel steps, as canonical event names, in funnel order.
FUNNEL_STEPS = ("product_viewed", "product_added", "checkout_started")
# Weeks after the first active week at which retention is reported.
RETENTION_WEEKS = (1, 2, 4, 8)


def canonical_event_name(name: Column | str) -> Column:
    """Fold SDK spellings together: trim, lower-case, and turn inner white space into '_'.

    'Product Viewed', 'PRODUCT_VIEWED' and 'product_viewed ' all become 'product_viewed'.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", "_")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def checkout_funnel(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per event date: sessions, and sessions reaching each funnel step and an order that day.

    A session counts on every UTC date it has an event; ``ordered_sessions``
    counts those with a completed order dated the same day, and
    ``full_funnel_sessions`` those that reached every step and ordered.
    Events without a session id or a parsed time are left out.
    """
    name = canonical_event_name("event_name")
    ev = (
        fact_events.where(F.col("session_id").isNotNull() & F.col("event_date").isNotNull())
        .select(
            F.col("event_date").alias("day"),
            "session_id",
            name.alias("name"),
            F.lit(1).alias("is_event"),
            F.lit(0).alias("ordered"),
        )
    )
    od = fact_orders.where(F.col("session_id").isNotNull() & F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("day"),
        "session_id",
        F.lit(None).cast("string").alias("name"),
        F.lit(0).alias("is_event"),
        F.lit(1).alias("ordered"),
    )
    name_col = F.col("name")
    per_session = (
        ev.unionByName(od)
        .groupBy("day", "session_id")
        .agg(
            F.max("is_event").alias("active"),
            *[F.max(name_col.eqNullSafe(F.lit(s)).cast("int")).alias(s) for s in FUNNEL_STEPS],
            F.max("ordered").alias("ordered"),
        )
        .where(F.col("active") == 1)
    )
    all_steps = F.lit(True)
    for s in FUNNEL_STEPS:
        all_steps = all_steps & (F.col(s) == 1)
    return per_session.groupBy(F.col("day").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(s).cast("long").alias(f"{s}_sessions") for s in FUNNEL_STEPS],
        F.sum("ordered").cast("long").alias("ordered_sessions"),
        F.count_if(all_steps & (F.col("ordered") == 1)).cast("long").alias("full_funnel_sessions"),
    )


def funnel_by_source(typed_tracks: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per event date and client SDK: sessions whose tracked actions reach each funnel step.

    Only tracked actions carry the SDK (``context_library_name``); a
    session-day with actions from two SDKs counts under both, and a NULL SDK
    forms its own group. ``ordered_sessions`` counts session-days with a
    completed order dated the same day. Comparing SDKs side by side shows a
    client that stops sending a step.
    """
    name = canonical_event_name("event_name")
    day = utc_date("timestamp")
    tracked = typed_tracks.where(F.col("context_session_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        day.alias("day"),
        F.col("context_library_name").alias("source"),
        F.col("context_session_id").alias("session_id"),
        *[name.eqNullSafe(F.lit(s)).cast("int").alias(s) for s in FUNNEL_STEPS],
    )
    per_session = tracked.groupBy("day", "source", "session_id").agg(*[F.max(s).alias(s) for s in FUNNEL_STEPS])
    orders = (
        fact_orders.where(F.col("session_id").isNotNull() & F.col("order_date").isNotNull())
        .select(F.col("order_date").alias("day"), "session_id")
        .distinct()
        .withColumn("ordered", F.lit(1))
    )
    joined = per_session.join(orders, ["day", "session_id"], "left").withColumn(
        "ordered", F.coalesce(F.col("ordered"), F.lit(0))
    )
    all_steps = F.lit(True)
    for s in FUNNEL_STEPS:
        all_steps = all_steps & (F.col(s) == 1)
    return joined.groupBy(F.col("day").alias("event_date"), "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(s).cast("long").alias(f"{s}_sessions") for s in FUNNEL_STEPS],
        F.sum("ordered").cast("long").alias("ordered_sessions"),
        F.count_if(all_steps & (F.col("ordered") == 1)).cast("long").alias("full_funnel_sessions"),
    )


def cohort_retention(fact_events: DataFrame) -> DataFrame:
    """Per first active week (Monday, UTC) of a user key: cohort size and keys active again later.

    ``week_n_keys`` counts cohort keys with an event ``n`` weeks after their
    first active week. Events without a parsed time are left out. The first
    week comes from a window over each key's distinct active weeks, which are
    bounded by the calendar, not by the key's event count.
    """
    key_weeks = (
        fact_events.where(F.col("event_date").isNotNull())
        .select(user_key("user_id", "email").alias("user_key"), week_start("event_date").alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_key"))
    offsets = key_weeks.select(
        first.alias("cohort_week"), (F.datediff(F.col("week"), first) / 7).cast("int").alias("offset")
    )
    return offsets.groupBy("cohort_week").agg(
        F.count_if(F.col("offset") == 0).cast("long").alias("cohort_keys"),
        *[F.count_if(F.col("offset") == n).cast("long").alias(f"week_{n}_keys") for n in RETENTION_WEEKS],
    )


def repeat_purchase_interval(fact_orders: DataFrame) -> DataFrame:
    """Per month of a buyer key's first order: buyers, repeat buyers and the mean gap between orders.

    Each distinct order id of a key is placed at its earliest parsed time, and
    the gap between consecutive orders is counted in UTC calendar days. The
    gaps of one key add up to the days between its first and last order, so
    the mean gap over a cohort is ``sum(last - first) / sum(orders - 1)``:
    two plain aggregations, with no ordering of a key's orders and no task
    that has to hold all orders of a very active key.
    """
    orders = fact_orders.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull())
    per_order = orders.groupBy("user_key", "order_id").agg(F.min("timestamp").alias("placed_at"))
    per_key = per_order.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(utc_date("placed_at")).alias("first_day"),
        F.max(utc_date("placed_at")).alias("last_day"),
    )
    span = F.datediff(F.col("last_day"), F.col("first_day"))
    cohorts = per_key.groupBy(F.trunc("first_day", "month").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_buyers"),
        F.sum(F.col("orders") - 1).cast("long").alias("intervals"),
        F.sum(span).cast("long").alias("_span_days"),
    )
    return cohorts.select(
        "first_order_month",
        "buyers",
        "repeat_buyers",
        "intervals",
        F.when(F.col("intervals") > 0, F.col("_span_days") / F.col("intervals")).alias("avg_days_between_orders"),
    )


def basket_size_trend(fact_orders: DataFrame) -> DataFrame:
    """Per order date: distinct orders and the quartiles and mean of their item counts.

    Each distinct order id counts once, on its earliest order date, with the
    largest item count reported for it; rows without an order id or a date are
    left out. Orders without any item count are counted but have no part in the
    quartiles and the mean. The exact quartiles interpolate linearly; Spark's
    exact percentile keeps one counter per distinct item count, so a busy day
    costs no more memory than a quiet one.
    """
    per_order = (
        fact_orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), F.max("items_purchased").alias("items"))
    )
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile("items", 0.25).alias("q1_items"),
        F.percentile("items", 0.5).alias("median_items"),
        F.percentile("items", 0.75).alias("q3_items"),
        F.avg("items").alias("mean_items"),
    )


def _lateness_band(delay_seconds: Column) -> Column:
    return (
        F.when(delay_seconds.isNull(), "unparsed")
        .when(delay_seconds < 0, "client_ahead")
        .when(delay_seconds < 3600, "under_1h")
        .when(delay_seconds < 86400, "1h_to_1d")
        .when(delay_seconds < 7 * 86400, "1d_to_7d")
        .otherwise("over_7d")
    )


def late_arrivals(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows of one raw table per UTC receipt date and lateness band (receipt minus client time)."""
    client = client_time(raw)
    delay = F.unix_seconds(F.col("received_at")) - F.unix_seconds(client)
    return (
        raw.select(utc_date("received_at").alias("received_date"), _lateness_band(delay).alias("lateness"))
        .groupBy("received_date", "lateness")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "received_date", "lateness", "rows")
    )


def late_arrival_report(page_views: DataFrame, tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """Lateness profile of the three raw feeds, to size streaming state and reprocessing windows."""
    return (
        late_arrivals(page_views, "page_views")
        .unionByName(late_arrivals(tracks, "tracks"))
        .unionByName(late_arrivals(orders, "order_completed"))
    )

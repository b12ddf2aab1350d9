"""Data-quality, reconciliation and activity reports over the raw tables and facts.

All reports are aggregations that Spark runs with map-side partial
aggregation, so a hot key (the kiosk account, the shared anonymous key) is
reduced inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import to_double, utc_date
from shoplens.operators.prepare import client_time
from shoplens.operators.rollups import user_event_rollup

ANONYMOUS_KEY = "||"


def _sum_int(c: Column) -> Column:
    return F.sum(c.cast("long"))


def quality_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """One row of dirt counts for one raw table.

    Repeated rows are found by grouping on the delivery id and the receipt time:
    the collector stamps every delivery, so rows equal in both are copies. Wide
    columns such as URLs and JSON properties are therefore never read.
    All other counts cover every row, copies included.
    """
    sent = F.col("timestamp")
    flags = {
        "bad_timestamps": sent.isNotNull() & client_time(raw).isNull(),
        "null_timestamps": sent.isNull(),
        "null_sessions": F.col("context_session_id").isNull(),
        "anonymous_rows": F.col("user_id").isNull() & F.col("email").isNull(),
    }
    is_orders = "order_value" in raw.columns
    if is_orders:
        value_text = F.col("order_value").cast("string")
        items = to_double(F.col("items_purchased").cast("string"))
        flags["bad_order_values"] = value_text.isNotNull() & to_double(value_text).isNull()
        flags["fractional_items"] = (
            items.isNotNull() & ~F.isnan(items) & (F.abs(items) != F.lit(float("inf"))) & ((items % 1) != 0)
        )
        flags["null_order_ids"] = F.col("order_id").isNull()
    per_copy = raw.groupBy("message_id", "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), *[_sum_int(f).alias(n) for n, f in flags.items()]
    )
    order_cols = ["bad_order_values", "fractional_items", "null_order_ids"]
    return per_copy.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_copies").alias("row_count"),
        *[F.sum(n).alias(n) for n in ("bad_timestamps", "null_timestamps", "null_sessions", "anonymous_rows")],
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        *[(F.sum(n) if is_orders else F.lit(None).cast("long")).alias(n) for n in order_cols],
    ).select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        *[
            F.coalesce(n, F.lit(0)).cast("long").alias(n)
            for n in ("bad_timestamps", "null_timestamps", "null_sessions", "anonymous_rows", "repeated_rows")
        ],
        *[(F.coalesce(n, F.lit(0)) if is_orders else F.col(n)).cast("long").alias(n) for n in order_cols],
    )


def raw_quality_report(page_views: DataFrame, tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per raw input: rows, values that will become NULL, missing ids, anonymous and repeated rows."""
    return (
        quality_counts(page_views, "page_views")
        .unionByName(quality_counts(tracks, "tracks"))
        .unionByName(quality_counts(orders, "order_completed"))
    )


def _order_rollup_with_rows(fact_orders: DataFrame) -> DataFrame:
    value = F.col("order_value")
    return fact_orders.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(value).alias("total_revenue"),
        F.sum(F.when(~F.isnan(value), value)).alias("_clean_revenue"),
    )


def orders_outside_snapshot(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """User keys with orders but no events, whose revenue the snapshot leaves out."""
    event_keys = fact_events.select(user_key("user_id", "email").alias("user_key")).distinct()
    return (
        _order_rollup_with_rows(fact_orders)
        .join(event_keys, "user_key", "left_anti")
        .select("user_key", "order_rows", "total_orders", "total_revenue")
    )


def snapshot_summary(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One-row reconciliation of the snapshot against its facts.

    Both rollups are joined in full on the user key (one row per key on each
    side), and a single global aggregation then counts keys, edge cases and
    revenue on both sides of the snapshot's left join.
    """
    events = user_event_rollup(fact_events).withColumn("_has_events", F.lit(True))
    orders = _order_rollup_with_rows(fact_orders)
    both = events.join(orders, "user_key", "full")
    in_snap = F.col("_has_events").isNotNull()
    rate = F.when(
        F.col("total_sessions") > 0, F.col("total_orders").cast("double") / F.col("total_sessions").cast("double")
    ).otherwise(F.lit(0.0))
    revenue = F.col("total_revenue")
    return both.agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("event_rows"),
        F.coalesce(F.sum("order_rows"), F.lit(0)).cast("long").alias("order_rows"),
        F.count_if(in_snap).cast("long").alias("user_keys"),
        F.count_if(in_snap & F.col("total_orders").isNull()).cast("long").alias("keys_without_orders"),
        F.count_if(in_snap & (F.col("total_sessions") == 0)).cast("long").alias("zero_session_keys"),
        F.count_if(in_snap & (rate > 1)).cast("long").alias("rate_above_one"),
        F.coalesce(F.sum(F.when(F.col("user_key") == ANONYMOUS_KEY, F.col("total_events"))), F.lit(0))
        .cast("long")
        .alias("anonymous_events"),
        F.count_if(~in_snap).cast("long").alias("dropped_order_keys"),
        F.sum(F.when(in_snap & revenue.isNotNull() & ~F.isnan(revenue), revenue)).alias("snapshot_revenue"),
        F.sum("_clean_revenue").alias("fact_revenue"),
    )


def user_key_splits(fact_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Accounts whose rows fall under two or more user keys (changed, varied or missing email).

    Rows are first reduced to one row per (account, key) pair, so the second
    aggregation by account sees at most a handful of rows per account.
    """
    ev = fact_events.where(F.col("user_id").isNotNull()).select(
        "user_id", user_key("user_id", "email").alias("user_key"), F.lit(1).alias("_e"), F.lit(0).alias("_o")
    )
    od = fact_orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "user_key", F.lit(0).alias("_e"), F.lit(1).alias("_o")
    )
    pairs = ev.unionByName(od).groupBy("user_id", "user_key").agg(
        F.sum("_e").alias("_e"), F.sum("_o").alias("_o")
    )
    no_email = F.col("user_key") == F.concat(F.col("user_id"), F.lit(ANONYMOUS_KEY))
    return (
        pairs.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("user_keys"),
            F.sum("_e").cast("long").alias("event_rows"),
            F.sum("_o").cast("long").alias("order_rows"),
            F.max(no_email.cast("long")).alias("keys_without_email"),
        )
        .where(F.col("user_keys") >= 2)
    )


def daily_event_counts(fact_events: DataFrame) -> DataFrame:
    """Events, distinct user keys and distinct sessions per (event date, event name)."""
    return (
        fact_events.select("event_date", "event_name", "session_id", user_key("user_id", "email").alias("user_key"))
        .groupBy("event_date", "event_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_key").alias("user_keys"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def _hashed(name: str) -> Column:
    """A 64-bit hash of a value, NULL for NULL. Sketches skip empty text, but not its hash."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def daily_key_sketches(fact_events: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Per event date: exact events and mergeable HLL sketches of user keys and session ids.

    The sketches are small binary values that can be stored and later merged
    across days (see :func:`active_keys_between`), so weekly or monthly active
    counts never rescan the events. Sketches merge map-side, so the only
    shuffle carries one sketch per date and map task.
    """
    return (
        fact_events.select("event_date", "session_id", user_key("user_id", "email").alias("user_key"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.hll_sketch_agg(_hashed("user_key"), lg_config_k).alias("user_key_sketch"),
            F.hll_sketch_agg(_hashed("session_id"), lg_config_k).alias("session_sketch"),
        )
    )


def approx_daily_active_keys(fact_events: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact events and sketched distinct user keys and sessions per event date."""
    return daily_key_sketches(fact_events, lg_config_k).select(
        "event_date",
        "events",
        F.hll_sketch_estimate("user_key_sketch").alias("user_keys"),
        F.hll_sketch_estimate("session_sketch").alias("sessions"),
    )


def active_keys_between(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Events and approximate distinct user keys and sessions over a date range, from daily sketches."""
    in_range = sketches.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return in_range.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("user_key_sketch")), F.lit(0)).alias("user_keys"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("session_sketch")), F.lit(0)).alias("sessions"),
    )


def daily_order_revenue(fact_orders: DataFrame) -> DataFrame:
    """Order rows, distinct orders, revenue, items and distinct buyers per order date."""
    return fact_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_value").alias("revenue"),
        F.sum(F.col("items_purchased").cast("long")).alias("items"),
        F.count_distinct("user_key").alias("buyers"),
    )


def session_rollup(page_events: DataFrame, track_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per session id: events, page views, time span, distinct user keys, orders and revenue.

    Sessions seen only in orders appear with zero events. A tracked action is no page view, whatever its name.
    """
    pages = page_events.withColumn("_is_page", F.lit(True))
    ev = pages.unionByName(track_events.withColumn("_is_page", F.lit(False))).where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.lit(True).alias("_is_event"),
        "_is_page",
        "timestamp",
        user_key("user_id", "email").alias("user_key"),
        F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("double").alias("order_value"),
    )
    od = fact_orders.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.lit(False).alias("_is_event"),
        F.lit(False).alias("_is_page"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        "user_key",
        "order_id",
        "order_value",
    )
    return (
        ev.unionByName(od)
        .groupBy("session_id")
        .agg(
            F.count_if("_is_event").cast("long").alias("events"),
            F.count_if("_is_page").cast("long").alias("page_views"),
            F.min("timestamp").alias("first_event_at"),
            F.max("timestamp").alias("last_event_at"),
            F.count_distinct("user_key").alias("user_keys"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
    )


def identifies_scan(identifies: DataFrame) -> DataFrame:
    """Identify calls with parsed time, user key and the traits struct flattened."""
    traits = F.col("context_traits")
    return identifies.select(
        "message_id",
        "anonymous_id",
        "user_id",
        "email",
        user_key("user_id", "email").alias("user_key"),
        client_time(identifies).alias("timestamp"),
        traits.getField("plan").alias("plan"),
        traits.getField("country").alias("country"),
        traits.getField("marketing_opt_in").alias("marketing_opt_in"),
        "received_at",
    )


def order_value_bands(orders: DataFrame, bounds: tuple[float, ...] = (0, 25, 50, 100, 250)) -> DataFrame:
    """Distinct orders and their revenue per UTC order date and order-value band.

    ``orders`` are typed completed orders. Each order id counts once, by the row received first (of
    equals, the one with the least message id). A band is the number of ``bounds`` not above the
    order's value, and NULL for a value that is NULL or NaN.
    """
    value = F.col("order.order_value")
    first = F.min_by(F.struct("timestamp", "order_value"), F.struct("received_at", "message_id")).alias("order")
    once = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(first)
    passed = sum((F.when(value >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    known = value.isNotNull() & ~F.isnan(value)
    banded = once.select(utc_date("order.timestamp").alias("order_date"), F.when(known, passed).alias("band"), F.when(known, value).alias("value"))
    return banded.groupBy("order_date", "band").agg(F.count("*").alias("orders"), F.sum("value").alias("revenue"))

"""Ready-made results over a landing location of raw shop tables.

Each function takes a ``SparkSession`` and the location that holds the raw
datasets (see :func:`shoplens.sources.raw.read_raw_table`) and returns a
DataFrame. They are thin compositions of the operators, meant for notebooks,
scheduled jobs and reconciliation checks. Most return a lazy plan; identity
stitching, the RFM results and segmentation run their iterative or
checkpointed steps when called and return a plan over the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import parse_timestamp, utc_date
from shoplens.operators import (
    behaviour,
    dimensions,
    facts,
    identity,
    metrics,
    prepare,
    propensity,
    ranking,
    recommendations,
    reports,
    rollups,
    search,
    timeline,
)
from shoplens.plans.snapshot import preview_limit, user_stats_from_raw
from shoplens.sources.raw import read_raw_table

AsOf = dt.date | str | None


def _fact_events(spark: SparkSession, location: str) -> DataFrame:
    pages = prepare.typed_page_views(read_raw_table(spark, location, "page_views"))
    tracks = prepare.typed_tracks(read_raw_table(spark, location, "tracks"))
    return facts.fact_events(pages, tracks)


def _fact_orders(spark: SparkSession, location: str) -> DataFrame:
    return facts.fact_orders(prepare.typed_orders(read_raw_table(spark, location, "order_completed")))


# ---------------------------------------------------------------- typing


def tracks_with_user_key(spark: SparkSession, location: str) -> DataFrame:
    """Every tracks row with its text user key."""
    tracks = read_raw_table(spark, location, "tracks")
    return tracks.select("message_id", "user_id", "email", user_key("user_id", "email").alias("user_key"))


def parsed_track_timestamps(spark: SparkSession, location: str) -> DataFrame:
    """Every tracks row's client timestamp text next to its parsed UTC value."""
    tracks = read_raw_table(spark, location, "tracks")
    return tracks.select(
        "message_id",
        F.col("timestamp").alias("timestamp_text"),
        parse_timestamp("timestamp").alias("timestamp"),
    )


def order_measures(spark: SparkSession, location: str) -> DataFrame:
    """Every completed order's value as double and item count as truncated int."""
    orders = prepare.with_order_measures(read_raw_table(spark, location, "order_completed"))
    return orders.select("message_id", "order_id", "order_value", "items_purchased")


def typed_page_views(spark: SparkSession, location: str) -> DataFrame:
    """Raw page views with the client timestamp parsed."""
    return prepare.typed_page_views(read_raw_table(spark, location, "page_views"))


def typed_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Raw tracks with the client timestamp parsed."""
    return prepare.typed_tracks(read_raw_table(spark, location, "tracks"))


def typed_orders(spark: SparkSession, location: str) -> DataFrame:
    """Raw completed orders with time, value and item count typed."""
    return prepare.typed_orders(read_raw_table(spark, location, "order_completed"))


# ---------------------------------------------------------------- facts


def page_events(spark: SparkSession, location: str) -> DataFrame:
    """Page views shaped as events."""
    return facts.page_events(typed_page_views(spark, location))


def track_events(spark: SparkSession, location: str) -> DataFrame:
    """Tracked actions shaped as events."""
    return facts.track_events(typed_tracks(spark, location))


def order_dates(spark: SparkSession, location: str) -> DataFrame:
    """Each completed order's parsed time and UTC calendar date."""
    orders = typed_orders(spark, location)
    return orders.select("message_id", "order_id", "timestamp", utc_date("timestamp").alias("order_date"))


def union_events(spark: SparkSession, location: str) -> DataFrame:
    """Page events followed by track events, matched by column name."""
    return facts.union_events(page_events(spark, location), track_events(spark, location))


def fact_events(spark: SparkSession, location: str) -> DataFrame:
    """The events fact."""
    return _fact_events(spark, location)


def fact_orders(spark: SparkSession, location: str) -> DataFrame:
    """The orders fact."""
    return _fact_orders(spark, location)


# ---------------------------------------------------------------- rollups and metrics


def user_event_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per user key: first and last event, distinct sessions, events."""
    return rollups.user_event_rollup(_fact_events(spark, location))


def user_order_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per user key: first and last order, revenue, distinct orders."""
    return rollups.user_order_rollup(_fact_orders(spark, location))


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Event rollup with the order rollup attached (events drive the join)."""
    return rollups.user_activity_join(
        rollups.user_event_rollup(_fact_events(spark, location)),
        rollups.user_order_rollup(_fact_orders(spark, location)),
    )


def average_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per distinct order for each user key."""
    return user_activity(spark, location).select(
        "user_key", "total_revenue", "total_orders", metrics.average_order_value().alias("aov")
    )


def conversion_rate(spark: SparkSession, location: str) -> DataFrame:
    """Orders per session for each user key."""
    return user_activity(spark, location).select(
        "user_key", "total_sessions", "total_orders", metrics.conversion_rate().alias("conversion_rate")
    )


def event_recency(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Days since each user key's last event."""
    return rollups.user_event_rollup(_fact_events(spark, location)).select(
        "user_key", "event_last_timestamp", metrics.event_recency(as_of).alias("days_since_last_event")
    )


def order_recency(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Days since each user key's last order; NULL without one."""
    return user_activity(spark, location).select(
        "user_key", "order_last_timestamp", metrics.order_recency(as_of).alias("days_since_last_order")
    )


def snapshot_stamp(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Every snapshot key with the run date."""
    return user_activity(spark, location).select(
        "user_key", metrics.as_of_column(as_of).alias("snapshot_date")
    )


def user_stats(spark: SparkSession, location: str, as_of: AsOf = None, revenue_scale: int | None = None) -> DataFrame:
    """The per-user snapshot built from the two facts."""
    return metrics.user_stats(
        _fact_events(spark, location), _fact_orders(spark, location), as_of=as_of, revenue_scale=revenue_scale
    )


def user_stats_rounded(spark: SparkSession, location: str, as_of: AsOf = None, revenue_scale: int = 2) -> DataFrame:
    """The per-user snapshot with revenue summed exactly and rounded to cents."""
    return user_stats(spark, location, as_of=as_of, revenue_scale=revenue_scale)


def approx_user_stats(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """The per-user snapshot with sketched distinct session and order counts."""
    return metrics.user_stats(
        _fact_events(spark, location), _fact_orders(spark, location), as_of=as_of, approximate=True
    )


def user_stats_from_raw_tables(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Raw tables to the snapshot in one call."""
    return user_stats_from_raw(
        read_raw_table(spark, location, "page_views"),
        read_raw_table(spark, location, "tracks"),
        read_raw_table(spark, location, "order_completed"),
        as_of=as_of,
    )


def snapshot_preview(spark: SparkSession, location: str, as_of: AsOf = None, n: int = 10) -> DataFrame:
    """The ``n`` smallest-keyed snapshot rows."""
    return preview_limit(user_stats(spark, location, as_of=as_of), n)


def top_revenue_users(spark: SparkSession, location: str, as_of: AsOf = None, k: int = 100) -> DataFrame:
    """The ``k`` snapshot users with the highest revenue."""
    return ranking.top_revenue_users(user_stats(spark, location, as_of=as_of), k)


def rfm_scores(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Exact RFM quintile scores of the snapshot's buyers."""
    return ranking.rfm_scores(user_stats(spark, location, as_of=as_of))


def approx_rfm_scores(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """RFM quintile scores from approximate quantile cuts."""
    return ranking.approx_rfm_scores(user_stats(spark, location, as_of=as_of))


# ---------------------------------------------------------------- reports


def raw_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Dirt counts per raw input."""
    return reports.raw_quality_report(
        read_raw_table(spark, location, "page_views"),
        read_raw_table(spark, location, "tracks"),
        read_raw_table(spark, location, "order_completed"),
    )


def orders_outside_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Keys with orders but no events."""
    return reports.orders_outside_snapshot(_fact_events(spark, location), _fact_orders(spark, location))


def snapshot_summary(spark: SparkSession, location: str) -> DataFrame:
    """One-row reconciliation of the snapshot against its facts."""
    return reports.snapshot_summary(_fact_events(spark, location), _fact_orders(spark, location))


def user_key_splits(spark: SparkSession, location: str) -> DataFrame:
    """Accounts split over several user keys."""
    return reports.user_key_splits(_fact_events(spark, location), _fact_orders(spark, location))


def daily_event_counts(spark: SparkSession, location: str) -> DataFrame:
    """Events, keys and sessions per event date and name."""
    return reports.daily_event_counts(_fact_events(spark, location))


def approx_daily_active_keys(spark: SparkSession, location: str) -> DataFrame:
    """Events and sketched distinct keys and sessions per event date."""
    return reports.approx_daily_active_keys(_fact_events(spark, location))


def daily_order_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Orders, revenue, items and buyers per order date."""
    return reports.daily_order_revenue(_fact_orders(spark, location))


def order_value_bands(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders and their revenue per order date and order-value band."""
    return reports.order_value_bands(typed_orders(spark, location))


def session_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Activity, orders and revenue per session id."""
    return reports.session_rollup(page_events(spark, location), track_events(spark, location), _fact_orders(spark, location))


def identifies_scan(spark: SparkSession, location: str) -> DataFrame:
    """Identify calls with parsed time, user key and flattened traits."""
    return reports.identifies_scan(read_raw_table(spark, location, "identifies"))


# ---------------------------------------------------------------- identities


def identity_stitching(spark: SparkSession, location: str) -> DataFrame:
    """Identifiers grouped into persons through shared rows."""
    return identity.identity_stitching(
        *[read_raw_table(spark, location, t) for t in ("identifies", "page_views", "tracks", "order_completed")]
    )


def stitched_user_stats(spark: SparkSession, location: str) -> DataFrame:
    """Activity and revenue per stitched person."""
    persons = identity_stitching(spark, location)
    return identity.stitched_user_stats(_fact_events(spark, location), _fact_orders(spark, location), persons)


# ---------------------------------------------------------------- dimensions and segments


def tracks_with_hashed_user_key(spark: SparkSession, location: str) -> DataFrame:
    """Every tracks row with its text key and its hashed key."""
    tracks = read_raw_table(spark, location, "tracks").select("message_id", "anonymous_id", "user_id", "email")
    return dimensions.with_hashed_user_key(tracks.withColumn("user_key", user_key("user_id", "email")))


def user_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Accounts from identify calls with their latest email and traits."""
    return dimensions.user_dimension(read_raw_table(spark, location, "identifies"))


def rfm_segments(spark: SparkSession, location: str, as_of: AsOf = None, k: int = 5) -> DataFrame:
    """Snapshot buyers clustered into ``k`` segments by recency, frequency and value."""
    from shoplens.operators import segments  # needs pandas and NumPy

    return segments.rfm_segments(user_stats(spark, location, as_of=as_of), k=k)


# ---------------------------------------------------------------- behaviour


def checkout_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Sessions per day reaching each checkout step and an order."""
    return behaviour.checkout_funnel(_fact_events(spark, location), _fact_orders(spark, location))


def funnel_by_source(spark: SparkSession, location: str) -> DataFrame:
    """Checkout funnel per day and client SDK, from tracked actions."""
    return behaviour.funnel_by_source(
        prepare.typed_tracks(read_raw_table(spark, location, "tracks")), _fact_orders(spark, location)
    )


def repeat_purchase_interval(spark: SparkSession, location: str) -> DataFrame:
    """Buyers, repeat buyers and mean days between orders per first-order month."""
    return behaviour.repeat_purchase_interval(_fact_orders(spark, location))


def basket_size_trend(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders and item-count quartiles per order date."""
    return behaviour.basket_size_trend(_fact_orders(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Weekly cohorts of user keys and how many return in later weeks."""
    return behaviour.cohort_retention(_fact_events(spark, location))


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows per feed, receipt date and lateness band."""
    return behaviour.late_arrival_report(
        read_raw_table(spark, location, "page_views"),
        read_raw_table(spark, location, "tracks"),
        read_raw_table(spark, location, "order_completed"),
    )


def event_transitions(spark: SparkSession, location: str) -> DataFrame:
    """How often each event name directly follows another within a session, per day."""
    from shoplens.operators import paths  # needs pandas and NumPy

    return paths.event_transitions(_fact_events(spark, location))


# ---------------------------------------------------------------- what was known when


def campaign_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue by the last campaign link that the ordering device opened before."""
    pages = prepare.typed_page_views(read_raw_table(spark, location, "page_views"))
    return timeline.campaign_attribution(pages, prepare.typed_orders(read_raw_table(spark, location, "order_completed")))


def inactivity_sessions(spark: SparkSession, location: str, gap: str = "30 minutes") -> DataFrame:
    """Each device's sessions, from pauses in its activity."""
    pages = prepare.typed_page_views(read_raw_table(spark, location, "page_views"))
    return timeline.inactivity_sessions(pages, prepare.typed_tracks(read_raw_table(spark, location, "tracks")), gap)


def user_trait_history(spark: SparkSession, location: str) -> DataFrame:
    """Each account's plan, country and marketing consent over time."""
    return timeline.user_trait_history(read_raw_table(spark, location, "identifies"))


def purchase_propensity(spark: SparkSession, location: str, cutoff: dt.date | str, horizon_days: int = 30) -> DataFrame:
    """How likely each user key known at ``cutoff`` is to order in the days after, and whether it did."""
    inputs = prepare.prepare_inputs(*(read_raw_table(spark, location, table) for table in ("page_views", "tracks", "order_completed")))
    return propensity.purchase_propensity(*inputs, cutoff, horizon_days)


def site_search_report(spark: SparkSession, location: str) -> DataFrame:
    """Search terms with their searches, sessions, and searches that led to a product view or a cart add."""
    return search.site_search_report(prepare.typed_tracks(read_raw_table(spark, location, "tracks")))


def product_recommendations(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Products to recommend to each user key, from the sessions in which others looked at several."""
    return recommendations.product_recommendations(read_raw_table(spark, location, "tracks"), k)

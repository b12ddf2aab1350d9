"""What was last known at a time: campaigns, inactivity sessions and trait histories.

All three carry values forward along the rows of a device or account. A single window over all
rows of a key would put a key with a large share of the rows, such as a kiosk, into one task.
:func:`carry_forward` works day by day instead and hands the last values of earlier days on
through one small row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import utc_date
from shoplens.operators.facts import fact_events
from shoplens.sinks.locations import shared_work_dir


def carry_forward(rows: DataFrame, key: str, order: list[str], values: dict[str, str], before: bool = False) -> DataFrame:
    """Add to each row the last non-NULL value, so far, of each column of ``values`` among the rows with its ``key``.

    ``values`` maps new column names to the columns they come from. ``order`` begins with a timestamp and
    tells all rows of a key apart; the row itself counts, unless ``before``. ``key`` and the timestamp
    must not be NULL. The rows are read twice, so they are stored first with ``checkpoint()``.
    """
    shared_work_dir(rows.sparkSession)
    rows = rows.withColumn("_day", utc_date(order[0])).checkpoint()
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    position = F.struct(*order)
    days = rows.groupBy(key, "_day").agg(*(F.max_by(source, F.when(F.col(source).isNotNull(), position)).alias(name) for name, source in values.items()))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col(key).alias("_key"), F.col("_day").alias("_of"), *(F.last(name, ignorenulls=True).over(earlier).alias(f"_{name}") for name in values))
    filled = rows.withColumns({name: F.last(source, ignorenulls=True).over(within) for name, source in values.items()})
    joined = filled.join(carried, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of")))
    return joined.withColumns({name: F.coalesce(name, f"_{name}") for name in values}).drop("_key", "_of", "_day", *(f"_{name}" for name in values))


def campaign_of(url: str):
    """The campaign that a page's address names, as sent; NULL without one."""
    return F.nullif(F.regexp_extract(url, "[?&]utm_campaign=([^&#]*)", 1), F.lit(""))


def campaign_attribution(page_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and their revenue by the last campaign link that the ordering device opened before.

    Takes typed inputs. Each order id counts once, by the row received first. Orders without a device, a
    parsed time or an earlier campaign link have a NULL campaign.
    """
    first = F.min_by(F.struct("anonymous_id", "timestamp", "order_value"), F.struct("received_at", "message_id")).alias("first")
    once = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(first).select("order_id", "first.*")
    links = page_views.select("anonymous_id", "timestamp", campaign_of("page_url").alias("link"), "received_at", "message_id")
    links = links.where("anonymous_id IS NOT NULL AND timestamp IS NOT NULL AND link IS NOT NULL")
    links = links.groupBy("anonymous_id", "timestamp").agg(F.max_by("link", F.struct("received_at", "message_id")).alias("link"))
    placed = once.where("anonymous_id IS NOT NULL AND timestamp IS NOT NULL")
    # At the same time the link comes first: it has no order id.
    credited = carry_forward(links.unionByName(placed, allowMissingColumns=True), "anonymous_id", ["timestamp", "order_id"], {"campaign": "link"})
    credited = credited.where("order_id IS NOT NULL").select("campaign", "order_value")
    others = once.where("anonymous_id IS NULL OR timestamp IS NULL").select(F.lit(None).cast("string").alias("campaign"), "order_value")
    return credited.union(others).groupBy("campaign").agg(F.count("*").alias("orders"), F.sum("order_value").alias("revenue"))


def inactivity_sessions(page_views: DataFrame, tracks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each device: runs of events no more than ``gap`` apart, whatever session ids were sent.

    Takes typed inputs; events without a device or a parsed time take no part.
    """
    events = fact_events(page_views.withColumn("page_url", F.lit("")), tracks).where("anonymous_id IS NOT NULL AND timestamp IS NOT NULL")
    # Rows that don't differ in what is counted are merged first, which leaves one row per second and session id.
    merged = events.groupBy("anonymous_id", "timestamp", "session_id").agg(F.count("*").alias("events"), F.count("url").alias("page_views"))
    order = ["timestamp", "session_id"]
    follows = carry_forward(merged, "anonymous_id", order, {"previous": "timestamp"}, before=True)
    goes_on = F.col("timestamp") <= F.col("previous") + F.expr(f"INTERVAL {gap}")
    starts = follows.withColumn("start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("timestamp")))
    sessions = carry_forward(starts.drop("previous"), "anonymous_id", order, {"session_start": "start"})
    return sessions.groupBy("anonymous_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.count_distinct("session_id").alias("sent_session_ids"),
    )


TRAITS = ("plan", "country", "marketing_opt_in")


def user_trait_history(identifies: DataFrame) -> DataFrame:
    """Periods in which an account's plan, country and marketing consent stayed the same.

    Each message counts once, by the row received first, if that has a ``user_id``. A trait that wasn't sent
    keeps its value. ``valid_to`` is the start of the next period, NULL for the current one, so
    the state at a time is the row with ``valid_from <= time AND (valid_to IS NULL OR time < valid_to)``.
    """
    once = identifies.groupBy("message_id").agg(F.min("received_at").alias("received_at"), F.min_by(F.struct("user_id", "context_traits"), "received_at").alias("first"))
    sent = once.where("first.user_id IS NOT NULL").select("first.user_id", "received_at", "message_id", "first.context_traits.*")
    latest = (F.max_by(trait, F.when(F.col(trait).isNotNull(), F.col("message_id"))).alias(f"sent_{trait}") for trait in TRAITS)
    times = sent.groupBy("user_id", "received_at").agg(*latest)
    states = carry_forward(times, "user_id", ["received_at"], {trait: f"sent_{trait}" for trait in TRAITS})
    states = states.select("user_id", F.col("received_at").alias("valid_from"), F.struct(*TRAITS).alias("state"))
    changes = carry_forward(states, "user_id", ["valid_from"], {"previous": "state"}, before=True)
    changes = changes.where(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("state"))).drop("previous")
    followed = carry_forward(changes, "user_id", ["valid_from"], {"replaced": "valid_from"}, before=True)
    ends = followed.where("replaced IS NOT NULL").select("user_id", F.col("replaced").alias("valid_from"), F.col("valid_from").alias("valid_to"))
    return changes.join(ends, ["user_id", "valid_from"], "left").select("user_id", "valid_from", "valid_to", "state.*")


def sales_by_buyer_traits(orders: DataFrame, identifies: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per month, country and plan that the buyer had on ordering, with subtotals.

    Takes typed orders. Each order id counts once, by the row received first. ``level`` is 0 for all orders, 1 per
    month, 2 per month and country, and 3 per month, country and plan; columns that a level doesn't use are NULL.
    """
    first = F.min_by(F.struct("user_id", "email", "timestamp", "order_value", "received_at"), F.struct("received_at", "message_id")).alias("first")
    once = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(first).select("order_id", "first.*")
    # An order that comes with a change of traits sees the new ones: without an order id, the change is first.
    periods = user_trait_history(identifies).select("user_id", F.col("valid_from").alias("received_at"), F.struct("country", "plan").alias("traits"))
    placed = carry_forward(periods.unionByName(once.where("user_id IS NOT NULL"), allowMissingColumns=True), "user_id", ["received_at", "order_id"], {"held": "traits"})
    guests = once.where("user_id IS NULL").withColumn("held", F.lit(None).cast(periods.schema["traits"].dataType))
    sales = placed.where("order_id IS NOT NULL").unionByName(guests, allowMissingColumns=True).select(
        F.trunc(utc_date("timestamp"), "month").alias("month"), "held.country", "held.plan", user_key("user_id", "email").alias("user_key"), "order_value"
    )
    grouped = sales.rollup("month", "country", "plan").agg(
        F.grouping_id().alias("unused"), F.count("*").alias("orders"), F.count_distinct("user_key").alias("buyers"), F.sum("order_value").alias("revenue")
    )
    # The grouping id has a bit for each unused column: 7, 3, 1 and 0.
    level = F.when(F.col("unused") == 7, 0).when(F.col("unused") == 3, 1).when(F.col("unused") == 1, 2).otherwise(3)
    return grouped.select(level.alias("level"), "month", "country", "plan", "orders", "buyers", "revenue")

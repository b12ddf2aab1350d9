"""Per-user-key rollups of the two facts and their join.

Aggregating each fact before the join is essential: joining the facts first
would multiply rows and revenue. Each rollup keeps exactly one distinct
aggregate, so Spark plans it as a partial aggregation on (key, distinct
column), a shuffle on that pair, and a second shuffle carrying only partial
aggregates per key. A hot key (the shared anonymous key ``'||'`` or a kiosk
account) is therefore spread by session or order id in the first shuffle and
reduced to one row per map task in the second; no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key

# Registers (as a power of two) of the sketches behind approximate distinct counts.
# A sketch lists its first values one by one, so that a key with few of them stays small and exact.
DISTINCT_SKETCH_BITS = 12


def _distinct_count(col: str, approximate: bool) -> Column:
    if approximate:
        hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))
    return F.count_distinct(F.col(col))


def user_event_rollup(fact_events: DataFrame, approximate: bool = False) -> DataFrame:
    """Per user key: first and last event time, distinct sessions, and row count.

    NULL times are skipped by min and max but the rows still count; sessions
    count distinct non-NULL ids.
    """
    return (
        fact_events.select(user_key("user_id", "email").alias("user_key"), "timestamp", "session_id")
        .groupBy("user_key")
        .agg(
            F.min("timestamp").alias("event_first_timestamp"),
            F.max("timestamp").alias("event_last_timestamp"),
            _distinct_count("session_id", approximate).alias("total_sessions"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


# Amounts of this size or more are added as doubles, apart from the exact sums.
EXACT_AMOUNT_LIMIT = 1e28


def _revenue(value: str, revenue_scale: int | None) -> Column:
    """Sum of non-NULL values; NULL if none, NaN if any NaN.

    With ``revenue_scale`` the values are summed exactly as written in decimal
    (to 18 places) and rounded half away from zero, so the result does not
    depend on row order, partitioning or batching. Whole parts and fractions
    are summed apart, which leaves room for 10 billion rows a key of any size
    below ``EXACT_AMOUNT_LIMIT``; larger amounts are added as doubles. Infinite
    values follow IEEE rules.
    """
    v = F.col(value)
    if revenue_scale is None:
        return F.sum(v)
    is_large = ~F.isnan(v) & (F.abs(v) >= F.lit(EXACT_AMOUNT_LIMIT))
    is_finite = ~F.isnan(v) & ~is_large
    # Doubles from 1e17 on have no fraction.
    has_fraction = is_finite & (F.abs(v) < F.lit(1e17))
    fraction = v.try_cast("decimal(36,18)") - v.try_cast("decimal(18,0)")
    whole_sum = F.coalesce(F.sum(F.when(is_finite, v.try_cast("decimal(28,0)"))), F.lit(0).cast("decimal(38,0)"))
    fraction_sum = F.coalesce(
        F.sum(F.when(has_fraction, fraction.cast("decimal(19,18)"))), F.lit(0).cast("decimal(29,18)")
    )
    # A double total from 1e18 on has no cents to round.
    total = F.when(
        F.abs(whole_sum) < F.lit(10**18).cast("decimal(38,0)"),
        F.round(whole_sum.try_cast("decimal(18,0)") + fraction_sum, revenue_scale).cast("double"),
    ).otherwise((whole_sum + F.round(fraction_sum, 0)).cast("double"))
    large = F.coalesce(F.sum(F.when(is_large, v)), F.lit(0.0))
    return F.when(F.count_if(F.isnan(v)) > 0, F.lit(float("nan"))).when(F.count(v) > 0, total + large)


def user_order_rollup(
    fact_orders: DataFrame,
    revenue_scale: int | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Per user key: first and last order time, summed revenue, distinct order ids.

    Revenue sums every row, repeated deliveries included, while orders count
    distinct non-NULL ids (possibly 0), so a repeated order raises revenue but
    not the order count.
    """
    return fact_orders.groupBy("user_key").agg(
        F.min("timestamp").alias("order_first_timestamp"),
        F.max("timestamp").alias("order_last_timestamp"),
        _revenue("order_value", revenue_scale).alias("total_revenue"),
        _distinct_count("order_id", approximate).alias("total_orders"),
    )


def user_activity_join(event_rollup: DataFrame, order_rollup: DataFrame) -> DataFrame:
    """Attach each key's order rollup to its event rollup.

    Events drive the join: keys without orders keep NULL order columns and keys
    with only orders are dropped. Both sides hold one row per key and are
    already hash-partitioned by it, so the join adds no shuffle of its own.
    """
    return event_rollup.join(order_rollup, "user_key", "left")

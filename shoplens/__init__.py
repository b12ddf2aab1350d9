"""shoplens: Spark-native analytics for online-shop clickstream data.

Raw page views, tracked actions and completed orders become an events fact,
an orders fact and a per-user snapshot of sessions, events, orders, revenue,
average order value, conversion and recency. Every step is a function from
DataFrames to DataFrames built from Spark's own expressions.
"""

from shoplens.operators.facts import fact_events, fact_orders
from shoplens.operators.metrics import user_stats
from shoplens.operators.prepare import prepare_inputs
from shoplens.plans.snapshot import preview_limit, user_stats_from_raw

__all__ = [
    "fact_events",
    "fact_orders",
    "prepare_inputs",
    "preview_limit",
    "user_stats",
    "user_stats_from_raw",
]

"""Raw tables to the per-user snapshot in one lazy plan, and a bounded preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shoplens.functions.parsing import DEFAULT_TIMESTAMP_PATTERN
from shoplens.operators.facts import fact_events, fact_orders
from shoplens.operators.metrics import user_stats
from shoplens.operators.prepare import prepare_inputs


def user_stats_from_raw(
    page_views: DataFrame,
    tracks: DataFrame,
    orders: DataFrame,
    as_of: dt.date | str | None = None,
    revenue_scale: int | None = None,
    pattern: str | None = DEFAULT_TIMESTAMP_PATTERN,
    approximate: bool = False,
) -> DataFrame:
    """Type the raw inputs once, build both facts and reduce them to the snapshot.

    Nothing is written and no row is dropped; a bad value becomes NULL instead
    of failing the run. The result is one analysed, unexecuted plan, so Catalyst
    prunes every raw column the snapshot does not read.
    """
    pages, tracks_t, orders_t = prepare_inputs(page_views, tracks, orders, pattern)
    return user_stats(
        fact_events(pages, tracks_t),
        fact_orders(orders_t),
        as_of=as_of,
        revenue_scale=revenue_scale,
        approximate=approximate,
    )


def preview_limit(df: DataFrame, n: int = 10, order_by: str | None = "user_key") -> DataFrame:
    """Return at most ``n`` rows as a table instead of printing them.

    With ``order_by`` the rows are the ``n`` smallest by that column, which makes
    the preview repeatable; Spark plans this as a per-partition top-k followed by
    a single merge of at most ``n`` rows per partition, never a full sort.
    """
    if order_by is not None:
        df = df.orderBy(order_by)
    return df.limit(n)

"""Typing of raw inputs.

Each raw table is typed once: the client timestamp text becomes a UTC
timestamp and, for orders, the amount and item count become numbers. Rows are
never dropped or added and every other column passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.keys import user_key
from shoplens.functions.parsing import (
    DEFAULT_TIMESTAMP_PATTERN,
    DEFAULT_TIMESTAMP_ZONE,
    parse_timestamp,
    to_double,
    to_truncated_int,
)
from shoplens.sources.schemas import require_columns


def client_time(
    df: DataFrame, name: str = "timestamp", pattern: str | None = DEFAULT_TIMESTAMP_PATTERN, zone: str = DEFAULT_TIMESTAMP_ZONE
) -> Column:
    """Column ``name`` as a timestamp: parsed if it is text, as it is if it is a timestamp already."""
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.col(name).cast("timestamp")
    return parse_timestamp(F.col(name).cast("string"), pattern, zone)


def with_parsed_timestamp(
    df: DataFrame,
    src: str = "timestamp",
    dst: str = "timestamp",
    pattern: str | None = DEFAULT_TIMESTAMP_PATTERN,
    zone: str = DEFAULT_TIMESTAMP_ZONE,
) -> DataFrame:
    """Replace or add ``dst`` with ``src`` parsed as a timestamp.

    A column that is already a timestamp passes through unchanged; text must
    match the whole pattern, otherwise the value is NULL.
    """
    return df.withColumn(dst, client_time(df, src, pattern, zone))


def with_user_key(df: DataFrame, name: str = "user_key") -> DataFrame:
    """Attach the text user key built from ``user_id`` and ``email``."""
    return df.withColumn(name, user_key("user_id", "email"))


def with_order_measures(df: DataFrame) -> DataFrame:
    """Convert ``order_value`` to double and ``items_purchased`` to a truncated int."""
    return df.withColumns(
        {
            "order_value": to_double(F.col("order_value").cast("string")),
            "items_purchased": to_truncated_int(F.col("items_purchased").cast("string")),
        }
    )


def typed_page_views(page_views: DataFrame, pattern: str | None = DEFAULT_TIMESTAMP_PATTERN) -> DataFrame:
    """Page views with the client timestamp parsed; all other columns unchanged."""
    require_columns(page_views, "page_views")
    return with_parsed_timestamp(page_views, pattern=pattern)


def typed_tracks(tracks: DataFrame, pattern: str | None = DEFAULT_TIMESTAMP_PATTERN) -> DataFrame:
    """Tracks with the client timestamp parsed; all other columns unchanged."""
    require_columns(tracks, "tracks")
    return with_parsed_timestamp(tracks, pattern=pattern)


def typed_orders(orders: DataFrame, pattern: str | None = DEFAULT_TIMESTAMP_PATTERN) -> DataFrame:
    """Completed orders with time, amount and item count typed; other columns unchanged."""
    require_columns(orders, "order_completed")
    return with_order_measures(with_parsed_timestamp(orders, pattern=pattern))


def prepare_inputs(
    page_views: DataFrame,
    tracks: DataFrame,
    orders: DataFrame,
    pattern: str | None = DEFAULT_TIMESTAMP_PATTERN,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Type the three raw inputs once, in one projection each."""
    return (
        typed_page_views(page_views, pattern),
        typed_tracks(tracks, pattern),
        typed_orders(orders, pattern),
    )

"""Schemas of the raw shop tables and of the tables the jobs produce.

Raw calls keep every client value as text; only the server fields
``message_id`` and ``received_at`` are reliably present. Columns are always
bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

TRAITS_TYPE = T.StructType(
    [
        T.StructField("plan", _S),
        T.StructField("country", _S),
        T.StructField("marketing_opt_in", T.BooleanType()),
    ]
)

# Full raw schemas, in the order the collectors deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "tracks": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("message_id", _S),
                ("anonymous_id", _S),
                ("user_id", _S),
                ("email", _S),
                ("context_session_id", _S),
                ("timestamp", _S),
                ("event_name", _S),
                ("properties", _S),
                ("context_user_agent", _S),
                ("context_library_name", _S),
                ("received_at", _TS),
            ]
        ]
    ),
    "page_views": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("message_id", _S),
                ("anonymous_id", _S),
                ("user_id", _S),
                ("email", _S),
                ("context_session_id", _S),
                ("timestamp", _S),
                ("page_url", _S),
                ("context_page_referrer", _S),
                ("context_user_agent", _S),
                ("received_at", _TS),
            ]
        ]
    ),
    "order_completed": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("message_id", _S),
                ("order_id", _S),
                ("anonymous_id", _S),
                ("user_id", _S),
                ("email", _S),
                ("context_session_id", _S),
                ("timestamp", _S),
                ("order_value", _S),
                ("items_purchased", _S),
                ("received_at", _TS),
            ]
        ]
    ),
    "identifies": T.StructType(
        [
            T.StructField("message_id", _S),
            T.StructField("anonymous_id", _S),
            T.StructField("user_id", _S),
            T.StructField("email", _S),
            T.StructField("timestamp", _S),
            T.StructField("context_traits", TRAITS_TYPE),
            T.StructField("received_at", _TS),
        ]
    ),
}

# Columns each transformation actually reads; anything else is optional.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "page_views": ("anonymous_id", "user_id", "email", "context_session_id", "timestamp", "page_url"),
    "tracks": ("anonymous_id", "user_id", "email", "context_session_id", "timestamp", "event_name"),
    "order_completed": (
        "order_id",
        "anonymous_id",
        "user_id",
        "email",
        "context_session_id",
        "timestamp",
        "order_value",
        "items_purchased",
    ),
    "identifies": ("anonymous_id", "user_id", "email", "timestamp"),
}

FACT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("anonymous_id", _S),
        T.StructField("user_id", _S),
        T.StructField("email", _S),
        T.StructField("session_id", _S),
        T.StructField("timestamp", _TS),
        T.StructField("url", _S),
        T.StructField("event_name", _S),
        T.StructField("event_date", T.DateType()),
    ]
)

FACT_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("timestamp", _TS),
        T.StructField("order_date", T.DateType()),
        T.StructField("session_id", _S),
        T.StructField("user_id", _S),
        T.StructField("email", _S),
        T.StructField("anonymous_id", _S),
        T.StructField("user_key", _S),
        T.StructField("order_value", T.DoubleType()),
        T.StructField("items_purchased", T.IntegerType()),
    ]
)

USER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("user_key", _S),
        T.StructField("event_first_timestamp", _TS),
        T.StructField("event_last_timestamp", _TS),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("order_first_timestamp", _TS),
        T.StructField("order_last_timestamp", _TS),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("aov", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
        T.StructField("days_since_last_event", T.IntegerType()),
        T.StructField("days_since_last_order", T.IntegerType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


class MissingColumnsError(ValueError):
    """A raw input lacks columns that a transformation needs."""


def require_columns(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail early, naming the table and the missing columns, when ``df`` lacks required columns."""
    needed = REQUIRED_COLUMNS[table] if required is None else required
    present = set(df.columns)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(
            f"input '{table}' is missing required column(s) {missing}; it has {sorted(present)}"
        )
    return df

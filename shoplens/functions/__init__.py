"""Column expressions shared by every job.

Everything here returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation and behaves the same with ANSI
mode on or off.
"""

from shoplens.functions.keys import hashed_user_key, user_key
from shoplens.functions.parsing import (
    DEFAULT_TIMESTAMP_PATTERN,
    DEFAULT_TIMESTAMP_ZONE,
    days_between,
    is_numeric_text,
    parse_timestamp,
    to_double,
    to_truncated_int,
    utc_date,
)

__all__ = [
    "DEFAULT_TIMESTAMP_PATTERN",
    "DEFAULT_TIMESTAMP_ZONE",
    "days_between",
    "hashed_user_key",
    "is_numeric_text",
    "parse_timestamp",
    "to_double",
    "to_truncated_int",
    "user_key",
    "utc_date",
]

"""Typing of client-sent text: timestamps, amounts, counts and dates.

Raw clickstream calls carry every client value as text. These helpers turn
that text into typed values and return NULL for anything that does not
convert, so one dirty row never fails a job, with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client timestamps are wall-clock text in this pattern, read in this zone.
DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TIMESTAMP_ZONE = "UTC"

_MICROS_PER_DAY = 86_400_000_000

# Numeric text: optional surrounding white space, an optional sign, then a
# decimal number with optional exponent, or the words NaN / Infinity.
_NUMERIC_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(
    text: Column | str,
    pattern: str | None = DEFAULT_TIMESTAMP_PATTERN,
    zone: str = DEFAULT_TIMESTAMP_ZONE,
) -> Column:
    """Parse timestamp text that exactly matches ``pattern`` as a time in ``zone``.

    The zone is appended to the text before parsing, so the result is the
    same instant whatever the session time zone is. Text that does not match
    the whole pattern (other layouts, unpadded fields, junk, blanks, invalid
    dates) gives NULL instead of an error.

    With ``pattern=None`` Spark's own timestamp parser is used instead: it
    accepts ISO-8601 forms with fractions and offsets, reads text without an
    offset in the session time zone, and ignores ``zone``.
    """
    if pattern is None:
        return _col(text).try_cast("timestamp")
    stamped = F.concat(_col(text), F.lit(" " + zone))
    return F.try_to_timestamp(stamped, F.lit(pattern + " VV"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def days_between(as_of: Column, ts: Column | str) -> Column:
    """Calendar days from the UTC date of ``ts`` to ``as_of``; negative for future times."""
    return F.datediff(as_of, utc_date(ts))


def is_numeric_text(text: Column | str) -> Column:
    """True when the text is a decimal number (sign, exponent, spaces allowed), NaN or Infinity."""
    return _col(text).rlike(_NUMERIC_TEXT)


def to_double(text: Column | str) -> Column:
    """Numeric text as double, NULL for any other text ('n/a', '1,249.00', blanks)."""
    c = _col(text)
    return F.when(is_numeric_text(c), c.try_cast("double"))


def to_truncated_int(text: Column | str) -> Column:
    """Numeric text truncated toward zero to int; NULL when not numeric or out of the int range."""
    return to_double(text).try_cast("int")


def json_text(document: Column | str, field: str) -> Column:
    """A field of a JSON object if it holds text; NULL for other values, empty text and anything but an object."""
    value = F.try_variant_get(F.try_parse_json(_col(document)), f"$.{field}", "variant")
    return F.nullif(F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")), F.lit(""))

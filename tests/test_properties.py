"""Typing rules checked against plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import parse_timestamp, to_double, to_truncated_int, user_key

_NUMERIC = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)[ \t\n\x0b\f\r]*")
_STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")

numeric_like = st.text(alphabet="0123456789+-.eE ,naNIfity", max_size=12)
stamp_like = st.one_of(
    st.datetimes(min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.text(alphabet="0123456789- :TZ.", max_size=22),
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
)


def expected_double(text):
    if text is None or not _NUMERIC.fullmatch(text):
        return None
    return float(text.strip(" \t\n\x0b\f\r"))


def expected_int(text):
    d = expected_double(text)
    if d is None or math.isnan(d) or math.isinf(d):
        return None
    t = math.trunc(d)
    return t if -(2**31) <= t < 2**31 else None


def _days_from_civil(y: int, m: int, d: int) -> int:
    """Days since 1970-01-01 in the proleptic Gregorian calendar (year 0 is 1 BC)."""
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - 719468


def expected_stamp_micros(text):
    """Epoch microseconds of text in the exact pattern with a valid proleptic date and time, else None."""
    m = _STAMP.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    month_days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if not (1 <= mo <= 12 and 1 <= d <= month_days[mo - 1] and h <= 23 and mi <= 59 and s <= 59):
        return None
    return ((_days_from_civil(y, mo, d) * 24 + h) * 60 + mi) * 60_000_000 + s * 1_000_000


SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), numeric_like), min_size=1, max_size=40))
def test_numeric_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_double("t").alias("d"), to_truncated_int("t").alias("i")).collect()
    for text, row in zip(texts, rows):
        want = expected_double(text)
        if want is None or row.d is None:
            assert row.d is None and want is None, text
        elif math.isnan(want):
            assert math.isnan(row.d), text
        else:
            assert row.d == want, text
        assert row.i == expected_int(text), text


@SETTINGS
@given(st.lists(st.one_of(st.none(), stamp_like), min_size=1, max_size=40))
def test_timestamp_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(F.unix_micros(parse_timestamp("t")).alias("us")).collect()
    for text, row in zip(texts, rows):
        assert row.us == expected_stamp_micros(text), text


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.text(max_size=8))), min_size=1, max_size=30))
def test_user_key_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "user_id string, email string")
    got = [r.k for r in df.select(user_key().alias("k")).collect()]
    assert got == [(u or "") + "||" + (e or "").lower() for u, e in pairs]

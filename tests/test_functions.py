"""Typing rules for client text, user keys and dates."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from shoplens.functions import (
    days_between,
    hashed_user_key,
    parse_timestamp,
    to_double,
    to_truncated_int,
    user_key,
    utc_date,
)

TIMESTAMP_CASES = [
    ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, 0, 0)),
    ("2024-01-05 23:59:59", dt.datetime(2024, 1, 5, 23, 59, 59)),
    ("2030-01-01 11:07:08", dt.datetime(2030, 1, 1, 11, 7, 8)),
    ("2024-01-05T10:00:00.123Z", None),
    ("2024-1-5 9:03:00", None),
    ("0000-00-00 00:00:00", None),
    ("not-a-time", None),
    ("undefined", None),
    ("", None),
    (None, None),
    ("2024-02-30 10:00:00", None),
    ("2024-01-05 24:00:00", None),
    (" 2024-01-05 10:00:00", None),
    ("2024-01-05 10:00:00 ", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_timestamp_is_strict_and_zone_independent(spark, session_conf, ansi, zone):
    session_conf("spark.sql.ansi.enabled", ansi)
    session_conf("spark.sql.session.timeZone", zone)
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    rows = df.select(
        "t", F.unix_micros(parse_timestamp("t")).alias("us"), utc_date(parse_timestamp("t")).alias("d")
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for row, (_, expected) in zip(rows, TIMESTAMP_CASES):
        if expected is None:
            assert row.us is None, row.t
            assert row.d is None
        else:
            assert row.us == int((expected - epoch).total_seconds()) * 1_000_000, row.t
            assert row.d == expected.date()


NUMBER_CASES = [
    ("91.36", 91.36, 91),
    ("-5.00", -5.0, -5),
    ("2.7", 2.7, 2),
    ("-2.7", -2.7, -2),
    (" 12 ", 12.0, 12),
    ("1e2", 100.0, 100),
    (".5", 0.5, 0),
    ("5.", 5.0, 5),
    ("+4", 4.0, 4),
    ("NaN", math.nan, None),
    ("Infinity", math.inf, None),
    ("-Infinity", -math.inf, None),
    ("3000000000", 3e9, None),
    ("n/a", None, None),
    ("", None, None),
    ("1,249.00", None, None),
    ("many", None, None),
    ("inf", None, None),
    ("nan", None, None),
    ("1.5d", None, None),
    ("0x10", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_text(spark, session_conf, ansi):
    session_conf("spark.sql.ansi.enabled", ansi)
    df = spark.createDataFrame([(v,) for v, _, _ in NUMBER_CASES], "v string")
    rows = df.select("v", to_double("v").alias("d"), to_truncated_int("v").alias("i")).collect()
    for row, (text, d, i) in zip(rows, NUMBER_CASES):
        if d is None:
            assert row.d is None, text
        elif math.isnan(d):
            assert math.isnan(row.d), text
        else:
            assert row.d == d, text
        assert row.i == i, text


def test_user_key_rules(spark):
    # Made-up identities for the test.
    cases = [
        ("0010004711", "Kalo.Mira@Example.com", "0010004711||kalo.mira@example.com"),
        ("0010004711", "KALO.MIRA@EXAMPLE.COM", "0010004711||kalo.mira@example.com"),
        ("0010004711", " a@x", "0010004711|| a@x"),
        ("0010004711", None, "0010004711||"),
        (None, "ÅSA@x.se", "||åsa@x.se"),
        (None, None, "||"),
    ]
    df = spark.createDataFrame([(u, e) for u, e, _ in cases], "user_id string, email string")
    got = [r.k for r in df.select(user_key("user_id", "email").alias("k")).collect()]
    assert got == [k for _, _, k in cases]


def test_days_between_counts_calendar_days(spark):
    df = spark.createDataFrame(
        [("2024-03-31 23:59:59",), ("2024-04-01 00:00:00",), ("2030-01-01 00:00:00",), (None,)], "t string"
    )
    rows = df.select(days_between(F.lit("2024-04-01").cast("date"), parse_timestamp("t")).alias("n")).collect()
    assert [r.n for r in rows] == [1, 0, -2101, None]


def test_hashed_user_key_matches_independent_hash(spark):
    # Made-up identities for the test.
    rows = [("u1", "Ann@X.com", "a1"), (None, None, "a2"), ("u1", None, None), ("u|1", "x", "a")]
    df = spark.createDataFrame(rows, "user_id string, email string, anonymous_id string")
    got = [r.h for r in df.select(hashed_user_key().alias("h")).collect()]
    for (u, e, a), h in zip(rows, got):
        obj = {k: v for k, v in (("user_id", u), ("email", e.lower() if e else e), ("anonymous_id", a)) if v is not None}
        expected = hashlib.sha256(json.dumps(obj, separators=(",", ":")).encode()).hexdigest()
        assert h == expected
    assert len(set(got)) == len(got)


def test_default_parser_when_no_pattern(spark, session_conf):
    session_conf("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2024-01-05T10:00:00.123Z",), ("2024-01-05 10:00:00",), ("junk",)], "t string")
    rows = df.select(F.unix_micros(parse_timestamp("t", pattern=None)).alias("us")).collect()
    base = int((dt.datetime(2024, 1, 5, 10) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert [r.us for r in rows] == [base + 123_000, base, None]

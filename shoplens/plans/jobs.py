"""Scheduled jobs: store the facts and the daily per-user snapshot.

Each job reads the raw inputs from a landing location (binding columns by
name and failing with a clear message when a required column is missing),
builds its table and stores it. Reruns are idempotent: the fact jobs replace
their table, and the snapshot job replaces only the partition of its run date.

Run from the command line::

    spark-submit --py-files shoplens.zip shoplens/plans/jobs.py snapshot \\
        --input s3a://shop/raw --output s3a://shop/gold/user_stats --as-of 2024-04-01
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import facts, prepare, timeline
from shoplens.plans.snapshot import preview_limit, user_stats_from_raw
from shoplens.plans.tuning import apply_scale_settings
from shoplens.sinks.locations import fresh_location
from shoplens.sinks.parquet import read_snapshot, replace_snapshot_date, write_table
from shoplens.sources.raw import read_raw_table, read_raw_tables
from shoplens.sources.schemas import FACT_EVENTS_SCHEMA, FACT_ORDERS_SCHEMA


def _run_date(as_of: dt.date | str | None) -> str:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date().isoformat()
    return str(as_of)


def fact_events_job(spark: SparkSession, source: str, destination: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the events fact from raw page views and tracks and store it as Parquet.

    Returns the stored table read back. Without ``destination`` the table goes
    to a new folder below the session's shared working directory.
    """
    destination = destination or fresh_location(spark, "fact_events")
    pages = prepare.typed_page_views(read_raw_table(spark, source, "page_views", fmt))
    tracks = prepare.typed_tracks(read_raw_table(spark, source, "tracks", fmt))
    write_table(facts.fact_events(pages, tracks), destination)
    return spark.read.schema(FACT_EVENTS_SCHEMA).parquet(destination)


def fact_orders_job(spark: SparkSession, source: str, destination: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the orders fact from raw completed orders and store it as Parquet; return it read back."""
    destination = destination or fresh_location(spark, "fact_orders")
    orders = prepare.typed_orders(read_raw_table(spark, source, "order_completed", fmt))
    write_table(facts.fact_orders(orders), destination)
    return spark.read.schema(FACT_ORDERS_SCHEMA).parquet(destination)


def user_stats_snapshot_job(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: dt.date | str | None = None,
    revenue_scale: int | None = None,
    fmt: str = "parquet",
    show_preview: bool = True,
) -> DataFrame:
    """The whole daily job: raw inputs to a per-user snapshot stored by snapshot date.

    Reads page views, tracks, completed orders and identify calls (checked
    but not used by the snapshot), builds the snapshot for ``as_of`` (default:
    today's UTC date) and replaces the partition of that date, so a
    rerun for the same date, also after a stop midway, leaves exactly one copy
    of that date and leaves other dates untouched. Shows a ten-row preview of
    the stored partition and returns that partition.
    """
    run_date = _run_date(as_of)
    destination = destination or fresh_location(spark, "user_stats")
    raw = read_raw_tables(spark, source, fmt, with_identifies=True)
    snapshot = user_stats_from_raw(
        raw.page_views, raw.tracks, raw.order_completed, as_of=run_date, revenue_scale=revenue_scale
    )
    replace_snapshot_date(snapshot, destination, run_date)
    stored = read_snapshot(spark, destination, as_of=run_date)
    if show_preview:
        preview_limit(stored, 10).show(truncate=False)
    return stored


def sales_report_job(spark: SparkSession, source: str, destination: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store monthly sales by the country and plan that buyers had on ordering, with subtotals; return them read back."""
    destination = destination or fresh_location(spark, "sales_report")
    orders = prepare.typed_orders(read_raw_table(spark, source, "order_completed", fmt))
    report = timeline.sales_by_buyer_traits(orders, read_raw_table(spark, source, "identifies", fmt))
    write_table(report, destination)
    return spark.read.schema(report.schema).parquet(destination)


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point for the three jobs."""
    parser = argparse.ArgumentParser(prog="shoplens.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["fact-events", "fact-orders", "snapshot"])
    parser.add_argument("--input", required=True, help="landing location holding the raw tables")
    parser.add_argument("--output", required=True, help="destination of the stored table")
    parser.add_argument("--format", default="parquet", help="format of the raw tables (parquet or csv)")
    parser.add_argument("--as-of", default=None, help="run date, yyyy-MM-dd (snapshot only; default today UTC)")
    parser.add_argument("--revenue-scale", type=int, default=None, help="round revenue to this many decimals")
    parser.add_argument(
        "--size-from-input",
        action="store_true",
        help="set shuffle partitions and adaptive execution from the raw input's size",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    try:
        if args.size_from_input:
            apply_scale_settings(spark, args.input)
        if args.job == "fact-events":
            fact_events_job(spark, args.input, args.output, args.format)
        elif args.job == "fact-orders":
            fact_orders_job(spark, args.input, args.output, args.format)
        else:
            user_stats_snapshot_job(
                spark, args.input, args.output, args.as_of, args.revenue_scale, args.format, show_preview=True
            )
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

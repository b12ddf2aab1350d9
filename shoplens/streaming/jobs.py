"""Command-line entry point for the streaming jobs.

The landing location holds one folder per raw table (``page_views``,
``tracks``, ``order_completed``) into which new files arrive. Each job keeps
its progress in ``--checkpoint``; with ``--available-now`` it processes what
has landed since the last run and stops, which makes a scheduled,
incremental daily job::

    spark-submit --py-files shoplens.zip shoplens/streaming/jobs.py user-totals \\
        --landing s3a://shop/land --output s3a://shop/gold/user_totals \\
        --checkpoint s3a://shop/chk/user_totals --available-now
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming import facts, user_stats


def start_job(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start one streaming job over the landing folders below ``landing``."""
    root = landing.rstrip("/")
    pages, tracks, orders = f"{root}/page_views", f"{root}/tracks", f"{root}/order_completed"
    if job == "fact-events":
        return facts.start_fact_events_stream(
            spark, pages, tracks, output, checkpoint, available_now, max_files_per_trigger
        )
    if job == "fact-orders":
        return facts.start_fact_orders_stream(spark, orders, output, checkpoint, available_now, max_files_per_trigger)
    if job == "user-totals":
        return user_stats.start_user_stats_stream(
            spark, pages, tracks, orders, output, checkpoint, available_now, max_files_per_trigger, state_partitions
        )
    if job == "daily-counts":
        return user_stats.start_daily_event_counts_stream(
            spark, pages, tracks, output, checkpoint, available_now, max_files_per_trigger, state_partitions
        )
    raise ValueError(f"unknown streaming job '{job}'")


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, start the job and wait for it to end."""
    parser = argparse.ArgumentParser(prog="shoplens.streaming.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["fact-events", "fact-orders", "user-totals", "daily-counts"])
    parser.add_argument("--landing", required=True, help="location with one folder of arriving files per raw table")
    parser.add_argument("--output", required=True, help="table or store the job maintains")
    parser.add_argument("--checkpoint", required=True, help="checkpoint location on shared storage")
    parser.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--state-partitions", type=int, default=None, help="state-store partitions (first start only)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shoplens-stream-{args.job}").getOrCreate()
    try:
        query = start_job(
            spark,
            args.job,
            args.landing,
            args.output,
            args.checkpoint,
            args.available_now,
            args.max_files_per_trigger,
            args.state_partitions,
        )
        query.awaitTermination()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

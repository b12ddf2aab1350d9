"""Parquet sinks: whole tables and date-partitioned snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import USER_STATS_SCHEMA

SNAPSHOT_PARTITION = "snapshot_date"


def write_table(df: DataFrame, location: str) -> None:
    """Write ``df`` as Parquet, replacing whatever an earlier run left at ``location``.

    Task output only becomes visible when the job commits, and an overwrite
    never appends: a rerun after a failure replaces the table instead of
    adding a second copy.
    """
    df.write.mode("overwrite").parquet(location)


def write_snapshot(
    df: DataFrame, location: str, partition: str = SNAPSHOT_PARTITION, sort_key: str | None = "user_key"
) -> None:
    """Write snapshot rows partitioned by date, replacing only the dates present in ``df``.

    Dynamic partition overwrite keeps every other date's folder untouched, so a
    daily rerun or a backfill of one date is idempotent. Rows are not
    re-clustered by date: a daily run holds one date, and funnelling it into
    one task would serialise the write; each task writes its own file instead.
    Each task sorts its rows by ``sort_key`` (a local sort, no shuffle), so the
    Parquet min/max statistics let a lookup by key skip most row groups.
    """
    if sort_key is not None and sort_key in df.columns:
        df = df.sortWithinPartitions(partition, sort_key)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(location)
    )


def replace_snapshot_date(df: DataFrame, location: str, date: dt.date | str, partition: str = SNAPSHOT_PARTITION, sort_key: str = "user_key") -> None:
    """Make ``df`` the stored snapshot of ``date``, also if it has no rows; other dates stay.

    All rows of ``df`` must have that date in ``partition``.
    """
    df.drop(partition).sortWithinPartitions(sort_key).write.mode("overwrite").parquet(f"{location.rstrip('/')}/{partition}={date}")


def read_snapshot(
    spark: SparkSession,
    location: str,
    as_of: dt.date | str | None = None,
    schema: T.StructType = USER_STATS_SCHEMA,
) -> DataFrame:
    """Read stored snapshots back with their column order; ``as_of`` selects one date.

    The date filter prunes partitions, so only that date's folder is listed and read.
    """
    df = spark.read.schema(schema).parquet(location)
    if as_of is not None:
        df = df.where(F.col(SNAPSHOT_PARTITION) == F.lit(str(as_of)).cast("date"))
    return df.select(*schema.fieldNames())

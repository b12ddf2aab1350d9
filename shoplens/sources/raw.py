"""Readers for the raw shop tables.

A landing location holds one dataset per raw table (``tracks``,
``page_views``, ``order_completed``, ``identifies``), by default as Parquet
under ``<location>/<table>.parquet``. Readers bind columns by name, check that
the columns the jobs need are there, and keep identifiers as text so that
account ids like ``0010004711`` keep their leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.csv import read_csv_dataset
from shoplens.sources.schemas import RAW_SCHEMAS, require_columns

def raw_table_path(location: str, table: str, fmt: str = "parquet") -> str:
    """Path of one raw dataset below a landing location."""
    return f"{location.rstrip('/')}/{table}.{fmt}"


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Check required columns and cast every known text column to string, by name.

    A ``timestamp`` column that is typed already stays as it is.
    Known columns come first in their usual order; unknown extra columns are kept
    after them, so nothing the caller sent is lost.
    """
    require_columns(df, table)
    schema = RAW_SCHEMAS[table]
    known = [f for f in schema.fields if f.name in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    cols = []
    for f in known:
        is_typed_time = isinstance(df.schema[f.name].dataType, (T.TimestampType, T.TimestampNTZType))
        if f.dataType.simpleString() == "string" and not is_typed_time:
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols, *extra)


def read_raw_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from a landing location, binding columns by name."""
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table '{table}'; expected one of {sorted(RAW_SCHEMAS)}")
    path = raw_table_path(location, table, fmt)
    if fmt == "csv":
        df = read_csv_dataset(spark, path, schema=table)
    else:
        df = spark.read.format(fmt).load(path)
    return conform_raw(df, table)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one daily run."""

    page_views: DataFrame
    tracks: DataFrame
    order_completed: DataFrame
    identifies: DataFrame | None = None


def read_raw_tables(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    with_identifies: bool = False,
) -> RawTables:
    """Read page views, tracks, completed orders and optionally identify calls."""
    return RawTables(
        page_views=read_raw_table(spark, location, "page_views", fmt),
        tracks=read_raw_table(spark, location, "tracks", fmt),
        order_completed=read_raw_table(spark, location, "order_completed", fmt),
        identifies=read_raw_table(spark, location, "identifies", fmt) if with_identifies else None,
    )

"""CSV sinks: landing raw datasets and exporting snapshots.

Writers keep values exactly: leading and trailing spaces are not trimmed (the
Spark default for writing would trim them), quotes inside fields are doubled
(RFC 4180), and timestamps carry microseconds and an explicit UTC offset, so
a read back with :func:`read_csv_export` returns the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources.csv import read_csv_dataset
from shoplens.sources.schemas import USER_STATS_SCHEMA

EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Files with line breaks in values can't be split, so their size decides how well later reads spread.
ROWS_PER_FILE = 500_000


def _exact_writer(df: DataFrame):
    return (
        df.write.option("header", True)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )


def land_csv_dataset(spark: SparkSession, source: str, destination: str, multi_line: bool | None = None) -> None:
    """Copy a raw CSV dataset to ``destination`` as CSV with a header, replacing what was there.

    Every row and every text value is kept as it is: all columns are read and
    written as text, so no type conversion can alter a value. The copy runs as
    a distributed job, one task per input split. Spark clears the destination
    before writing, so an interrupted landing can leave it partial; rerunning
    the landing replaces whatever is there.
    """
    rows = read_csv_dataset(spark, source, schema=None, multi_line=multi_line)
    _exact_writer(rows).mode("overwrite").csv(destination)


def export_csv(df: DataFrame, location: str) -> None:
    """Export a table as CSV files with a header, replacing an earlier export."""
    _exact_writer(df).mode("overwrite").csv(location)


def read_csv_export(
    spark: SparkSession, location: str, schema: T.StructType = USER_STATS_SCHEMA
) -> DataFrame:
    """Read an export back with its column names and types, binding by header name."""
    return read_csv_dataset(spark, location, schema=schema)

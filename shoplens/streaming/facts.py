"""Streaming versions of the event and order facts.

Raw calls arrive as files in landing folders (one folder per raw table). The
same typing and shaping functions as the batch facts are applied to the
streaming DataFrames, and the result is appended to a Parquet table through
Spark's file sink. The sink's commit log and the query's checkpoint make each
input row land exactly once across stops and restarts: a restarted query
resumes from the last committed offsets and the sink ignores files of
uncommitted batches. Rows are never dropped for arriving late, because
nothing here is windowed or watermarked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import facts, prepare
from shoplens.sources.raw import conform_raw
from shoplens.sources.schemas import FACT_EVENTS_SCHEMA, FACT_ORDERS_SCHEMA, RAW_SCHEMAS


def raw_stream(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files arriving in one raw table's landing folder.

    A stream needs its schema up front. Parquet and JSON files bind columns by
    name. CSV files bind by position, so their header is checked against the
    table's column order and a file with other headers fails the stream
    instead of silently swapping columns.
    """
    schema = RAW_SCHEMAS[table]
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("enforceSchema", False)
    return conform_raw(reader.load(path), table)


def streaming_fact_events(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """The events fact over streaming page views and tracks (no state is kept)."""
    return facts.fact_events(prepare.typed_page_views(pages), prepare.typed_tracks(tracks))


def streaming_fact_orders(orders: DataFrame) -> DataFrame:
    """The orders fact over streaming completed orders (no state is kept)."""
    return facts.fact_orders(prepare.typed_orders(orders))


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def start_fact_events_stream(
    spark: SparkSession,
    pages_path: str,
    tracks_path: str,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the events fact to ``sink``; ``available_now`` processes what has landed, then stops."""
    pages = raw_stream(spark, pages_path, "page_views", max_files_per_trigger=max_files_per_trigger)
    tracks = raw_stream(spark, tracks_path, "tracks", max_files_per_trigger=max_files_per_trigger)
    return _append(streaming_fact_events(pages, tracks), sink, checkpoint, available_now, None)


def start_fact_orders_stream(
    spark: SparkSession,
    orders_path: str,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the orders fact to ``sink``."""
    orders = raw_stream(spark, orders_path, "order_completed", max_files_per_trigger=max_files_per_trigger)
    return _append(streaming_fact_orders(orders), sink, checkpoint, available_now, None)


def read_fact_events(spark: SparkSession, sink: str) -> DataFrame:
    """The events fact as committed so far by the streaming query."""
    return spark.read.schema(FACT_EVENTS_SCHEMA).parquet(sink)


def read_fact_orders(spark: SparkSession, sink: str) -> DataFrame:
    """The orders fact as committed so far by the streaming query."""
    return spark.read.schema(FACT_ORDERS_SCHEMA).parquet(sink)

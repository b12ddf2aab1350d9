"""Load raw calls day by day into tables that hold each message once.

Clients and collectors deliver some messages again, hours or weeks later. Of all deliveries of
a message, the one received first stands. Its row is loaded with its client time parsed, or goes
to quarantine, as it was received, if that time can't be used.

One run loads the calls received on one UTC date into a folder of its own, which a repeated run
replaces by the same rows. Dates may come in any order:

* A message that stands from an earlier date leaves only a note of its further deliveries.
* A message that stood from a later date so far is noted as displacing that row, and readers
  leave displaced rows out. No run ever changes another date's folder.

Layout: ``<store>/<table>/month=<month>/received_date=<date>``; the column ``state`` is ``loaded``,
``quarantined`` or ``repeated``. Months keep the listing of folders short.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.parsing import utc_date
from shoplens.operators.prepare import with_parsed_timestamp
from shoplens.sinks.locations import fresh_location
from shoplens.sources.raw import read_raw_table

# Hashes of at most so many message ids are broadcast at once.
FILTER_IDS = 1 << 22
TABLES = ("identifies", "order_completed", "page_views", "tracks")
_NOTES = [T.StructField("deliveries", T.LongType()), T.StructField("displaces", T.BooleanType()), T.StructField("usable", T.BooleanType()), T.StructField("state", T.StringType())]


def _stored(spark: SparkSession, store: str, table: str, columns: T.StructType) -> DataFrame:
    """All rows of a table's folders, with the notes on each message; ``columns`` are those of the raw table."""
    schema = T.StructType([*columns.fields, T.StructField("parsed_timestamp", T.TimestampType()), *_NOTES, T.StructField("received_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{store}/{table}")


def _has_days(spark: SparkSession, store: str, table: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{table}")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def received_on(calls: DataFrame, day: dt.date | str) -> DataFrame:
    """The rows received on the UTC date ``day``; the filter reaches the scan."""
    midnight = F.timestamp_seconds(F.unix_date(F.lit(str(day)).cast("date")).cast("bigint") * 86_400)
    return calls.where((F.col("received_at") >= midnight) & (F.col("received_at") < midnight + F.expr("INTERVAL 24 HOURS")))


def _with_ids_of(stored: DataFrame, received: DataFrame) -> DataFrame:
    """The rows of ``stored`` that may have a message id of ``received``, and few others; nothing of ``stored`` is shuffled.

    Ids are compared by hash. Beyond ``FILTER_IDS`` ids the hashes are cut to as many values, which bounds the
    broadcast and lets more rows pass.
    """
    ids = received.select(F.xxhash64("message_id").alias("id_hash"))
    many = ids.agg(F.approx_count_distinct("id_hash")).first()[0] > FILTER_IDS
    wanted = ids.select(F.pmod("id_hash", F.lit(FILTER_IDS)).alias("id_hash")) if many else ids
    own = F.xxhash64(stored["message_id"])
    return stored.join(F.broadcast(wanted.distinct()), (F.pmod(own, F.lit(FILTER_IDS)) if many else own) == F.col("id_hash"), "left_semi")


def load_day(calls: DataFrame, store: str, table: str, day: dt.date | str) -> None:
    """Load the rows of ``calls`` that were received on the UTC date ``day``; other rows are ignored.

    Loading a date again changes nothing, and the stored messages don't depend on the order of the dates.
    """
    spark, columns = calls.sparkSession, calls.columns
    received = received_on(calls, day)
    # Copies of a delivery are equal, so different times tell the deliveries apart.
    messages = received.groupBy("message_id").agg(F.min_by(F.struct(*columns), "received_at").alias("row"), F.size(F.collect_set("received_at")).cast("bigint").alias("deliveries"))
    if _has_days(spark, store, table):
        others = _stored(spark, store, table, calls.schema).where(F.col("received_date") != F.lit(str(day)).cast("date"))
        known = _with_ids_of(others.select("message_id", "received_at"), received)
        known = known.groupBy(F.col("message_id").alias("known_id")).agg(F.min("received_at").alias("earliest"))
        messages = messages.join(known, F.col("message_id").eqNullSafe(F.col("known_id")), "left")
    else:
        messages = messages.withColumn("earliest", F.lit(None).cast("timestamp"))
    first = with_parsed_timestamp(messages.select("row.*", "deliveries", "earliest"), dst="parsed_timestamp")
    usable, repeated = F.col("parsed_timestamp").isNotNull(), F.col("earliest") < F.col("received_at")
    kept = [name if name in ("message_id", "received_at") else F.when(F.col("state") != "repeated", F.col(name)).alias(name) for name in [*columns, "parsed_timestamp"]]
    placed = first.withColumn("state", F.when(repeated, "repeated").when(usable, "loaded").otherwise("quarantined"))
    displaces = F.coalesce(F.col("earliest") > F.col("received_at"), F.lit(False)).alias("displaces")
    placed = placed.select(*kept, "deliveries", displaces, usable.alias("usable"), "state")
    placed.write.mode("overwrite").parquet(f"{store}/{table}/month={str(day)[:7]}/received_date={day}")


def _standing(spark: SparkSession, store: str, table: str, columns: T.StructType, state: str) -> DataFrame:
    stored = _stored(spark, store, table, columns)
    displacing = stored.where("displaces").groupBy(F.col("message_id").alias("known_id")).agg(F.min("received_at").alias("earliest"))
    rows = stored.where(F.col("state") == state)
    return rows.join(displacing, (F.col("message_id") == F.col("known_id")) & (F.col("earliest") < F.col("received_at")), "left_anti")


def loaded_messages(spark: SparkSession, store: str, table: str, columns: T.StructType) -> DataFrame:
    """The standing rows with a usable client time: the raw ``columns``, with ``timestamp`` parsed."""
    rows = _standing(spark, store, table, columns, "loaded")
    return rows.select(*(F.col("parsed_timestamp" if name == "timestamp" else name).alias(name) for name in columns.names))


def quarantined_messages(spark: SparkSession, store: str, table: str, columns: T.StructType) -> DataFrame:
    """The standing rows without a usable client time, with all ``columns`` as received."""
    return _standing(spark, store, table, columns, "quarantined").select(*columns.names)


def load_log(spark: SparkSession, store: str, table: str, columns: T.StructType) -> DataFrame:
    """For each message when it was received first, how often at different times, and whether it is in quarantine."""
    notes = _stored(spark, store, table, columns).groupBy("message_id")
    first_usable = F.min_by("usable", "received_at")
    counted = notes.agg(F.min("received_at").alias("received_at"), F.sum("deliveries").alias("deliveries"), (~first_usable).alias("quarantined"))
    return counted.select(F.lit(table).alias("table_name"), "message_id", "received_at", "deliveries", "quarantined")


def message_load_job(spark: SparkSession, source: str, store: str | None = None, days: Iterable[dt.date | str] | None = None) -> DataFrame:
    """Load all four raw tables, one receipt date after the other, and return the load log.

    ``days`` are the dates to load, in this order; by default all dates on which anything was received. A
    daily schedule passes the date before. Tables are independent of each other and load side by side.
    """
    store = store or fresh_location(spark, "messages")
    raw = {table: read_raw_table(spark, source, table) for table in TABLES}

    def load(table: str) -> DataFrame:
        received = days if days is not None else [row.day for row in raw[table].select(utc_date("received_at").alias("day")).distinct().orderBy("day").collect()]
        for day in received:
            load_day(raw[table], store, table, day)
        return load_log(spark, store, table, raw[table].schema)

    with ThreadPoolExecutor(len(TABLES)) as threads:
        logs = list(threads.map(load, TABLES))
    log = logs[0]
    for further in logs[1:]:
        log = log.unionByName(further)
    return log

"""Erase what is stored about accounts that asked for it, and log what was erased.

A request covers every row with its account id, and the rows without any account id that carry a device id or an
email seen on the account's rows in any raw table: visits before logging in, and guest orders. Rows of another
account stay, even from a shared device.

The raw tables are stored anew without the covered rows, and stored snapshots lose the accounts' user keys. Nobody
can tell the devices and emails of an account once its rows are gone, so they are stored before anything is erased.
A run that stopped midway is repeated with the same arguments: it goes on with the steps that are missing, even if
some raw tables have been replaced by their new versions meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.keys import KEY_SEPARATOR, user_key
from shoplens.sinks.locations import fresh_location, hadoop_files
from shoplens.sinks.parquet import SNAPSHOT_PARTITION, replace_snapshot_date, write_snapshot, write_table
from shoplens.sources.raw import raw_table_path

TABLES = ("identifies", "page_views", "tracks", "order_completed")


def _text(column: str) -> Column:
    return F.nullif(F.col(column).cast("string"), F.lit(""))


# What a row can be known by is a mark: its kind keeps equal texts apart.
def _account() -> Column:
    return F.concat(F.lit("account "), _text("user_id"))


def _device() -> Column:
    return F.concat(F.lit("device "), _text("anonymous_id"))


def _email() -> Column:
    return F.concat(F.lit("email "), F.nullif(F.trim(F.lower(_text("email"))), F.lit("")))


def _known_by(rows: DataFrame) -> DataFrame:
    """``rows`` with the one or two marks by which requests cover them: the account, or else device and email."""
    guest = _text("user_id").isNull()
    return rows.select("*", F.coalesce(_account(), _device()).alias("_mark"), F.when(guest, _email()).alias("_second_mark"))


def account_links(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The marks that each requested account covers: its own id, and the devices and emails on its rows."""
    own = requests.select("user_id", _account().alias("mark"))
    used = rows.select("user_id", F.explode(F.array(_device(), _email())).alias("mark")).where("mark IS NOT NULL").distinct()
    return own.union(used.join(requests, "user_id"))


def covered_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Per request, table and user key the number of rows covered; ``rows`` need a ``table_name``.

    Rows are counted by their marks before they meet the links, so a mark that very many rows have is one row then.
    """
    key = user_key().alias("user_key")
    groups = _known_by(rows).groupBy("table_name", "_mark", "_second_mark", key).agg(F.count("*").alias("rows"))
    found = [groups.join(links, F.col(mark) == F.col("mark")).drop("mark") for mark in ("_mark", "_second_mark")]
    # A request can cover a group by device and by email; it counts once.
    once = found[0].union(found[1]).distinct()
    return once.groupBy("user_id", "table_name", "user_key").agg(F.sum("rows").alias("rows"))


def without_covered(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows that no request covers, unchanged.

    Rows without a mark get one that no link has and that differs from row to row. Otherwise they would all meet in
    one task if the links are too many to broadcast.
    """
    marks = links.select("mark").distinct()
    kept = _known_by(rows)
    for mark in ("_mark", "_second_mark"):
        spread = F.coalesce(F.col(mark), F.concat(F.lit("none "), F.col("message_id").cast("string")), F.lit("none"))
        kept = kept.withColumn(mark, spread).join(marks.withColumnRenamed("mark", "_linked"), F.col(mark) == F.col("_linked"), "left_anti")
    return kept.select(*rows.columns)


class _Steps:
    """Tables that a run stores one after the other; those complete from an earlier try are kept."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location, self._made = spark, location, []

    def done(self, name: str) -> bool:
        files, path = hadoop_files(self._spark, self._location)
        return files.exists(path(f"{self._location}/{name}/_SUCCESS"))

    def store(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if not self.done(name):
            write_table(make(), f"{self._location}/{name}")
            self._made.append(name)
        return self._spark.read.parquet(f"{self._location}/{name}")

    def remove(self, *names: str) -> None:
        """Remove these tables if this run made them."""
        files, path = hadoop_files(self._spark, self._location)
        for name in set(names).intersection(self._made):
            files.delete(path(f"{self._location}/{name}"), True)


def covered_keys(keys: DataFrame, links: DataFrame, covered: DataFrame) -> DataFrame:
    """The user keys to erase: those of covered rows, and those of ``keys`` that name a requested account or its email.

    Snapshots can be older than the raw rows still stored, so the rows alone don't tell all keys of an account.
    """
    parts = F.regexp_extract("user_key", r"(?s)^(.*)\|\|(.*)$", 1), F.regexp_extract("user_key", r"(?s)^(.*)\|\|(.*)$", 2)
    named = keys.distinct().select("user_key", parts[0].alias("user_id"), F.lit(None).alias("anonymous_id"), parts[1].alias("email"))
    marked = _known_by(named).select("user_key", F.coalesce("_mark", "_second_mark").alias("mark"))
    found = marked.join(links, "mark", "left_semi").select("user_key").union(covered.select("user_key"))
    return found.where(F.col("user_key") != KEY_SEPARATOR).distinct()


def _erase_keys(spark: SparkSession, steps: _Steps, snapshots: str, links: DataFrame, covered: DataFrame) -> None:
    """Take the accounts' user keys out of the snapshots of every date; dates without any of them aren't written."""
    stored = spark.read.parquet(snapshots)
    keys = steps.store("snapshot_keys", lambda: covered_keys(stored.select("user_key"), links, covered))
    dates = steps.store("snapshot_dates", lambda: stored.join(keys, "user_key", "left_semi").select(SNAPSHOT_PARTITION).distinct())
    affected = [row[0] for row in dates.collect()]
    of_dates = stored.where(F.col(SNAPSHOT_PARTITION).isin(affected)) if affected else stored.where("false")
    kept = steps.store("snapshot_rows", lambda: of_dates.join(keys, "user_key", "left_anti").select(*stored.columns))
    write_snapshot(kept, snapshots)
    left = {row[0] for row in kept.select(SNAPSHOT_PARTITION).distinct().collect()}
    for date in set(affected) - left:
        replace_snapshot_date(kept.where("false"), snapshots, date)


def erasure_job(spark: SparkSession, source: str, requests: DataFrame, destination: str | None = None, snapshots: str | None = None) -> DataFrame:
    """Store the raw tables of ``source`` below ``destination`` without the accounts in ``requests``; return the log.

    ``requests`` has a column ``user_id``; NULL and empty ids are ignored. ``snapshots`` is a location of stored
    per-user snapshots, which lose the accounts' user keys in place; no other job may write there meanwhile. The key
    of visitors without account and email stays, as it is nobody's own. The log has a row per account and table,
    also where nothing was erased, and is kept as ``erasure_log`` below ``destination``.

    The old tables in ``source`` are the caller's to delete. So is ``destination``'s folder ``erasing`` if an earlier
    try stopped midway: it holds the accounts' emails, and a run removes only what it wrote itself.
    """
    destination = (destination or fresh_location(spark, "erasure")).rstrip("/")
    results, steps = _Steps(spark, destination), _Steps(spark, f"{destination}/erasing")
    asked = requests.select(_text("user_id").alias("user_id")).where("user_id IS NOT NULL").distinct()
    if results.done("erasure_log"):
        if not asked.join(spark.read.parquet(f"{destination}/erasure_log"), "user_id", "left_anti").isEmpty():
            raise ValueError(f"{destination} holds the result for other accounts; give each set of requests a new destination")
        return spark.read.parquet(f"{destination}/erasure_log")

    raw = {table: spark.read.parquet(raw_table_path(source, table)) for table in TABLES}
    narrow = [df.select(F.lit(table).alias("table_name"), *(F.col(c).cast("string") for c in ("user_id", "anonymous_id", "email"))) for table, df in raw.items()]
    rows = reduce(DataFrame.union, narrow)
    accounts = steps.store("accounts", lambda: asked)
    if not asked.exceptAll(accounts).isEmpty() or not accounts.exceptAll(asked).isEmpty():
        raise ValueError(f"{destination} holds an unfinished run for other accounts; finish it first or give a new destination")
    links = steps.store("links", lambda: account_links(rows, accounts))
    covered = steps.store("covered", lambda: covered_rows(rows, links))
    for table, df in raw.items():
        results.store(f"{table}.parquet", lambda df=df: without_covered(df, links))
    if snapshots is not None:
        _erase_keys(spark, steps, snapshots.rstrip("/"), links, covered)

    every = accounts.select("user_id", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    counts = covered.groupBy("user_id", "table_name").agg(F.sum("rows").alias("rows"))
    erased = F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows_erased")
    log = results.store("erasure_log", lambda: every.join(counts, ["user_id", "table_name"], "left").select("user_id", "table_name", erased))
    steps.remove("accounts", "links", "covered", "snapshot_keys", "snapshot_dates", "snapshot_rows")
    return log

"""Place records in weighted shards by rendezvous hashing.

Every record draws a pseudo-random score for each shard from its key and the shard's number,
and goes to the shard with the best one. A further shard takes over just those records for
which it draws the best score; no record moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sinks.locations import shared_work_dir


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each key; a shard's share of the keys is in proportion to its weight.

    Only the key and the weights decide. A NULL key is a key like any other. The shard with the
    lower number wins a tie.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    key = F.col(key) if isinstance(key, str) else key
    scores = []
    for shard, weight in enumerate(weights):
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.log(drawn) / weight).alias("cost"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(placed: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``placed`` with the place of each row in its shard: whole numbers from 0 without gaps.

    Rows are numbered within pieces of a shard, and each piece starts after those before it, so no
    task needs a whole shard, and equal rows get different slots. The rows are written with
    ``checkpoint()`` first, because all steps must see the same pieces; give only the columns needed.
    """
    shared_work_dir(placed.sparkSession)
    stored = placed.checkpoint()
    pieces = stored.withColumn("__piece", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id())
    counts = pieces.groupBy(shard_col, "__piece").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(shard_col).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard_col).alias("__shard"), F.col("__piece").alias("__start_piece"), F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(shard_col, "__piece").orderBy("__row"))
    numbered = pieces.withColumn("__number", within)
    joined = numbered.join(starts, (F.col(shard_col) == F.col("__shard")) & (F.col("__piece") == F.col("__start_piece")))
    return joined.withColumn(slot_col, F.col("__start") + F.col("__number") - 1).select(*placed.columns, slot_col)


def document_shards(spark, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in equally weighted shards, with their slots and where they would be with one shard more."""
    text = F.encode("text", "UTF-8")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * shards).alias("shard"),
        rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(docs)

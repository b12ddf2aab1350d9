"""Clean a document corpus for training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that its predecessor
kept and the folder of the corpus tables, and returns the documents that it keeps. ``run`` writes
each result as Parquet below ``spark.checkpoint.dir`` and reads it back for the next stage, so a
lost executor repeats a part of one stage at most.

Each stage limits the session's Arrow batches to ``BATCH_BYTES``. The limit must hold while a stage's result is
written, so it stays set afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import bpe, decontaminate, ngram_join, quality, secrets
from shoplens.sinks.locations import fresh_location

# Texts go to Python workers in batches of about this size. By rows alone a batch of long texts takes tens of
# megabytes, in the executor and again in each of its workers.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with the session's Arrow batches limited to ``BATCH_BYTES``."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, tables_dir)

    return limited


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't look like language."""
    return quality.judge_quality(docs, out_col="__quality").where("__quality.kept").select(*docs.columns)


@in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies: five-word shingles, similarity 0.8 or more."""
    return ngram_join.drop_similar(docs, ngram=5, percent=80)


@in_small_batches
def cut_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontaminate.remove_test_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


@in_small_batches
def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    return secrets.mask_secrets(docs)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    return bpe.encode_texts(docs, out_col="__tokens").select(*docs.columns, "__tokens.n_tokens", "__tokens.ids")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_distinct),
    ("test_passages", cut_test_passages),
    ("credentials", mask_credentials),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``tables_dir``; the result is read from storage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        location = fresh_location(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs

"""Session settings sized from the input, for scheduled runs on a cluster.

The jobs shuffle far less than they read: the snapshot's first shuffle
carries four or five narrow columns after map-side partial aggregation. The
shuffle partition count is therefore sized from an estimate of the shuffled
bytes (a fraction of the raw input), and adaptive execution coalesces small
partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplens.sources.manifest import file_manifest

MIB = 1 << 20


def input_bytes(spark: SparkSession, location: str) -> int:
    """Total size of the data files below a location, from the file listing only."""
    total = file_manifest(spark, location).agg(F.sum("length")).collect()[0][0]
    return int(total or 0)


def scale_settings(
    raw_bytes: int,
    cores: int,
    shuffle_fraction: float = 0.1,
    target_partition_bytes: int = 128 * MIB,
) -> dict[str, str]:
    """Settings for a run over ``raw_bytes`` of raw input on ``cores`` executor cores."""
    by_size = math.ceil(raw_bytes * shuffle_fraction / target_partition_bytes)
    partitions = max(2 * cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    }


def apply_scale_settings(spark: SparkSession, location: str) -> dict[str, str]:
    """Size the session for the raw input below ``location`` and return what was set."""
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        # A remote (Spark Connect) session has no SparkContext to ask.
        cores = int(spark.conf.get("spark.default.parallelism", "200"))
    settings = scale_settings(input_bytes(spark, location), cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings

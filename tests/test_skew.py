"""Joins on a key that holds most rows are split at run time."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators.identity import identity_stitching


def test_a_huge_component_is_split(spark, session_conf):
    """One account on 60,000 devices, beside 600 devices of their own."""
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    session_conf("spark.sql.files.maxPartitionBytes", "256k")  # a split reads the output of several tasks
    rows = spark.range(60_600).select(
        F.sha2(F.col("id").cast("string"), 256).alias("anonymous_id"),
        F.when(F.col("id") < 60_000, F.lit("kiosk")).alias("user_id"),
        F.lit(None).cast("string").alias("email"),
    )
    persons = identity_stitching(rows)
    sizes = [r.component_size for r in persons.collect()]
    assert len(sizes) == 60_601 and sizes.count(60_001) == 60_001
    assert "skew=true" in persons._jdf.queryExecution().executedPlan().toString()

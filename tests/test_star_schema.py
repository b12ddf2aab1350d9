"""The warehouse run: stored tables, reruns, and keys that don't fit."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.plans.star_schema import STAR_SCHEMA_SQL, check_keys, star_schema_job


def test_run_stores_tables_and_reruns_change_no_count(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    with duckdb.connect() as db:
        for table in ("identifies", "order_completed", "page_views", "tracks"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        expected = dict(db.execute(STAR_SCHEMA_SQL).fetchall())
    for as_of in ("2024-04-01", "2024-04-02", "2024-04-01"):
        assert dict(map(tuple, star_schema_job(spark, folder, scratch, as_of).collect())) == expected
    assert spark.read.parquet(f"{scratch}/user_stats").groupBy("snapshot_date").count().count() == 2
    users = spark.read.parquet(f"{scratch}/dim_user")
    latest = spark.read.parquet(f"{folder}/identifies.parquet").where("user_id IS NOT NULL AND email IS NOT NULL").orderBy(F.desc("received_at"), F.desc("message_id")).first()
    row = users.where(F.col("user_key") == f"{latest.user_id}||{latest.email.lower()}").first()
    assert (row.plan, row.country, row.marketing_opt_in) == tuple(latest.context_traits or (None, None, None))


def test_keys_that_do_not_fit_fail(spark):
    fact = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    check_keys(fact, F.col("k"), spark.createDataFrame([("a",), ("b",), ("c",)], "k string"), "k", "key")
    for known, times in ((["a"], 0), (["a", "b", "b"], 2)):
        with pytest.raises(ValueError, match=f"key: 'b' occurs {times} times"):
            check_keys(fact, F.col("k"), spark.createDataFrame([(x,) for x in known], "k string"), "k", "key")


def test_a_missing_column_fails_before_writing(spark, tables_root, scratch):
    for table in ("identifies", "order_completed", "page_views", "tracks"):
        df = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{table}.parquet"))
        (df.drop("page_url") if table == "page_views" else df).write.parquet(f"{scratch}/raw/{table}.parquet")
    with pytest.raises(ValueError, match="page_url"):
        star_schema_job(spark, f"{scratch}/raw", f"{scratch}/out", "2024-04-01")
    assert not os.path.exists(f"{scratch}/out")

"""Readers and writers: round trips in fresh folders, errors for missing inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.prepare import typed_tracks
from shoplens.plans import jobs
from shoplens.sinks.csv import export_csv, land_csv_dataset, read_csv_export
from shoplens.sinks.parquet import read_snapshot, write_snapshot
from shoplens.sources.csv import read_csv_dataset, read_object_csv
from shoplens.sources.manifest import file_manifest
from shoplens.sources.raw import conform_raw, read_raw_table
from shoplens.sources.schemas import MissingColumnsError, USER_STATS_SCHEMA


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scan_binds_by_header_and_keeps_text(spark, scratch):
    # Made-up rows; columns deliberately out of order.
    _write(
        f"{scratch}/in/part-0.csv",
        'event_name,user_id,message_id,received_at,properties\n'
        'product_viewed,0010004711,m1,2024-01-05T10:00:00.123456Z,"{""id"": 1, ""q"": ""a,b""}"\n'
        'Product Viewed ,,m2,2024-01-06T00:00:00.000001Z,{}\n',
    )
    rows = read_csv_dataset(spark, f"{scratch}/in", schema="tracks").collect()
    assert rows[0].message_id == "m1" and rows[0].user_id == "0010004711"
    assert rows[0].properties == '{"id": 1, "q": "a,b"}'
    assert rows[1].event_name == "Product Viewed " and rows[1].user_id is None
    assert rows[0].received_at == dt.datetime(2024, 1, 5, 10, 0, 0, 123456)


def test_object_csv_tokens_and_numbers(spark, scratch):
    _write(
        f"{scratch}/o/a.csv",
        "order_id,order_value,items_purchased,email\n"
        'o1,91.36,2,"x ""y"" z"\n'
        "NA,n/a,many,null\n"
        "o3,NaN,N/A,Null\n"
        "o4,\"1,249.00\",,None\n",
    )
    rows = read_object_csv(spark, f"{scratch}/o").orderBy("order_value").collect()
    got = {r.order_id: r for r in rows}
    assert got["o1"].order_value == 91.36 and got["o1"].email == 'x "y" z'
    assert got[None].order_value is None and got[None].items_purchased == "many" and got[None].email is None
    assert got["o3"].order_value is None and got["o3"].items_purchased is None and got["o3"].email == "Null"
    assert got["o4"].order_value is None and got["o4"].email is None


def test_object_csv_missing_location_raises(spark, scratch):
    with pytest.raises(Exception, match="(?i)path does not exist|PATH_NOT_FOUND"):
        read_object_csv(spark, f"{scratch}/nothing-here").collect()


def test_missing_required_column_is_reported(spark, scratch):
    spark.createDataFrame([("m1", "x")], "message_id string, user_id string").write.parquet(
        f"{scratch}/tracks.parquet"
    )
    with pytest.raises(MissingColumnsError, match="tracks.*event_name"):
        read_raw_table(spark, scratch, "tracks")


def test_land_dataset_replaces_and_keeps_values(spark, scratch):
    # Made-up identify rows with spaces, quotes, commas and non-ASCII text.
    _write(
        f"{scratch}/src/x.csv",
        'message_id,email,timestamp\nm1," Åsa@X.se ","2024-01-01 00:00:00"\nm1," Åsa@X.se ","2024-01-01 00:00:00"\n'
        'm2,"a ""b"", c",\n',
    )
    _write(f"{scratch}/dst/old.csv", "stale\nrow\n")
    land_csv_dataset(spark, f"{scratch}/src", f"{scratch}/dst")
    back = read_csv_dataset(spark, f"{scratch}/dst", schema=None)
    assert back.columns == ["message_id", "email", "timestamp"]
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [("m1", " Åsa@X.se ", "2024-01-01 00:00:00")] * 2 + [("m2", 'a "b", c', None)]
    assert not os.path.exists(f"{scratch}/dst/old.csv")


def _snapshot_rows(spark, date: str, keys):
    cols = USER_STATS_SCHEMA.fieldNames()
    base = spark.createDataFrame([(k,) for k in keys], "user_key string")
    exprs = [F.col("user_key")] + [
        F.lit(None).cast(f.dataType).alias(f.name) for f in USER_STATS_SCHEMA.fields[1:-1]
    ] + [F.lit(date).cast("date").alias("snapshot_date")]
    return base.select(*exprs).select(*cols)


def test_snapshot_sink_replaces_only_written_dates(spark, scratch):
    loc = f"{scratch}/snap"
    write_snapshot(_snapshot_rows(spark, "2024-04-01", ["a", "b"]), loc)
    write_snapshot(_snapshot_rows(spark, "2024-04-02", ["c"]), loc)
    write_snapshot(_snapshot_rows(spark, "2024-04-01", ["a", "b", "d"]), loc)
    folders = sorted(n for n in os.listdir(loc) if not n.startswith(("_", ".")))
    assert folders == ["snapshot_date=2024-04-01", "snapshot_date=2024-04-02"]
    got = sorted((r.user_key, str(r.snapshot_date)) for r in read_snapshot(spark, loc).collect())
    assert got == [("a", "2024-04-01"), ("b", "2024-04-01"), ("c", "2024-04-02"), ("d", "2024-04-01")]
    assert read_snapshot(spark, loc, as_of="2024-04-02").count() == 1


def test_csv_export_round_trip(spark, scratch):
    rows = [
        ("u1||ann@x.com ", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), 1, 3.141592653589793, float("nan")),
        ("||", None, None, None, 0.1),
        ("0010||åsa@x.se", dt.datetime(2030, 1, 1), 2, -5.0, 1e-7),
    ]
    df = spark.createDataFrame(rows, "user_key string, ts timestamp, n bigint, x double, y double")
    export_csv(df, f"{scratch}/exp")
    back = read_csv_export(spark, f"{scratch}/exp", schema=df.schema)
    got = sorted(back.collect(), key=lambda r: r.user_key)
    want = sorted(df.collect(), key=lambda r: r.user_key)
    for g, w in zip(got, want):
        assert g.user_key == w.user_key and g.ts == w.ts and g.n == w.n and g.x == w.x
        assert (g.y != g.y and w.y != w.y) or g.y == w.y


def test_file_manifest_lists_data_files_under_prefix(spark, scratch):
    df = spark.createDataFrame([("product_viewed", 1), ("products_searched", 2), ("cart_viewed", 3)], "e string, v int")
    df.write.partitionBy("e").parquet(f"{scratch}/t")
    _write(f"{scratch}/t/e=product_viewed/_ignored", "x")
    _write(f"{scratch}/t/e=product_viewed/.hidden", "x")
    listed = file_manifest(spark, f"{scratch}/t", prefix="e=product").collect()
    folders = {os.path.basename(os.path.dirname(r.path)) for r in listed}
    assert folders == {"e=product_viewed", "e=products_searched"}
    assert all(r.length > 0 for r in listed)
    assert file_manifest(spark, f"{scratch}/t", prefix="E=").count() == 0
    assert file_manifest(spark, f"{scratch}/t").count() == len(listed) + 1


def test_snapshot_job_rerun_keeps_one_copy(spark, scratch, tables_root):
    source = os.path.join(tables_root, "sf0.001")
    out = f"{scratch}/user_stats"
    first = jobs.user_stats_snapshot_job(spark, source, out, as_of="2024-04-01", show_preview=False).count()
    jobs.user_stats_snapshot_job(spark, source, out, as_of="2024-04-02", show_preview=False)
    again = jobs.user_stats_snapshot_job(spark, source, out, as_of="2024-04-01", show_preview=False).count()
    assert first == again
    assert read_snapshot(spark, out).count() == 2 * first


def test_fact_jobs_replace_on_rerun(spark, scratch, tables_root):
    source = os.path.join(tables_root, "sf0.001")
    n1 = jobs.fact_orders_job(spark, source, f"{scratch}/fo").count()
    n2 = jobs.fact_orders_job(spark, source, f"{scratch}/fo").count()
    raw = spark.read.parquet(f"{source}/order_completed.parquet").count()
    assert n1 == n2 == raw


def test_snapshot_job_rerun_after_interrupted_run(spark, scratch, tables_root):
    source = os.path.join(tables_root, "sf0.001")
    out = f"{scratch}/user_stats"
    first = jobs.user_stats_snapshot_job(spark, source, out, as_of="2024-04-01", show_preview=False)
    expected = sorted(tuple(r) for r in first.collect())
    # Leftovers of a run stopped midway: a stray data file in the date's folder and a staging folder.
    stray = spark.read.parquet(f"{out}/snapshot_date=2024-04-01").limit(3)
    stray.write.mode("overwrite").parquet(f"{scratch}/stray")
    stray_file = next(f for f in os.listdir(f"{scratch}/stray") if f.endswith(".parquet"))
    os.rename(f"{scratch}/stray/{stray_file}", f"{out}/snapshot_date=2024-04-01/part-99999-interrupted.parquet")
    os.makedirs(f"{out}/.spark-staging-interrupted/snapshot_date=2024-04-01")
    assert read_snapshot(spark, out, as_of="2024-04-01").count() == len(expected) + 3
    again = jobs.user_stats_snapshot_job(spark, source, out, as_of="2024-04-01", show_preview=False)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_csv_scan_can_infer_types(spark, scratch):
    _write(f"{scratch}/inf/a.csv", "user_id,n,x\n0010,1,2.5\n0020,2,3.5\n")
    inferred = read_csv_dataset(spark, f"{scratch}/inf", infer_schema=True)
    assert dict(inferred.dtypes) == {"user_id": "int", "n": "int", "x": "double"}
    as_text = read_csv_dataset(spark, f"{scratch}/inf")
    assert [r.user_id for r in as_text.orderBy("n").collect()] == ["0010", "0020"]


def test_jobs_name_the_missing_column(spark, scratch, tables_root):
    source = os.path.join(tables_root, "sf0.001")
    broken = f"{scratch}/raw"
    for table in ("tracks", "order_completed", "identifies"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{broken}/{table}.parquet")
    spark.read.parquet(f"{source}/page_views.parquet").drop("page_url").write.parquet(f"{broken}/page_views.parquet")
    with pytest.raises(MissingColumnsError, match="page_views.*page_url"):
        jobs.fact_events_job(spark, broken, f"{scratch}/fe")
    with pytest.raises(MissingColumnsError, match="page_views.*page_url"):
        jobs.user_stats_snapshot_job(spark, broken, f"{scratch}/us", as_of="2024-04-01", show_preview=False)
    assert jobs.fact_orders_job(spark, broken, f"{scratch}/fo").count() > 0


def test_rerun_without_rows_empties_only_its_date(spark, scratch):
    from shoplens.sinks.parquet import read_snapshot, replace_snapshot_date
    from shoplens.sources.schemas import USER_STATS_SCHEMA

    one = spark.createDataFrame([{"user_key": "u||"}], USER_STATS_SCHEMA)
    for date in ("2024-01-01", "2024-01-02"):
        replace_snapshot_date(one, f"{scratch}/stats", date)
    replace_snapshot_date(one.limit(0), f"{scratch}/stats", "2024-01-02")
    stored = read_snapshot(spark, f"{scratch}/stats")
    assert [str(r.snapshot_date) for r in stored.collect()] == ["2024-01-01"]


def test_manifest_skips_names_with_an_underscore(spark, scratch):
    from pathlib import Path

    from shoplens.sources.manifest import file_manifest

    for name in ("a.parquet", "_x=1.parquet", ".b.parquet"):
        Path(scratch, name).write_text("x")
    assert [r.path.rpartition("/")[2] for r in file_manifest(spark, scratch).collect()] == ["a.parquet"]


def test_csv_keeps_line_breaks_and_refuses_other_headers(spark, scratch):
    from pathlib import Path

    from shoplens.sinks.csv import export_csv, land_csv_dataset
    from shoplens.sources.csv import read_csv_dataset

    rows = [("1", 'two\nlines, "quoted"'), ("2", "plain")]
    export_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/out")
    land_csv_dataset(spark, f"{scratch}/out", f"{scratch}/landed")
    assert sorted(map(tuple, read_csv_dataset(spark, f"{scratch}/landed").collect())) == rows
    mixed = Path(scratch, "mixed")
    mixed.mkdir()
    (mixed / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (mixed / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_dataset(spark, str(mixed)).collect()


def test_typed_timestamps_pass_through(spark):
    """A feed whose client times are typed already keeps them, fractions included."""
    raw = spark.createDataFrame(
        [(None, None, None, None, dt.datetime(2024, 1, 5, 10, 0, 0, 123000), "view")],
        "anonymous_id string, user_id string, email string, context_session_id string, timestamp timestamp, event_name string",
    )
    typed = typed_tracks(conform_raw(raw, "tracks"))
    assert typed.first().timestamp == dt.datetime(2024, 1, 5, 10, 0, 0, 123000)


def test_large_csv_files_are_split_unless_values_hold_line_breaks(spark, scratch, session_conf):
    from pathlib import Path

    from shoplens.sources.csv import read_csv_dataset, read_object_csv

    session_conf("spark.sql.files.maxPartitionBytes", "20000")
    session_conf("spark.sql.files.openCostInBytes", "1000")
    lines = "".join(f'{i},"say ""{i}"" twice"\n' for i in range(5000))
    Path(scratch, "plain.csv").write_text(f"a,b\n{lines}")
    Path(scratch, "broken.csv").write_text(f'a,b\n{lines}x,"two\nlines"\n')
    for read in (read_csv_dataset, read_object_csv):
        plain, broken = read(spark, f"{scratch}/plain.csv"), read(spark, f"{scratch}/broken.csv")
        assert plain.rdd.getNumPartitions() > 3 and plain.count() == 5000
        assert broken.rdd.getNumPartitions() == 1 and broken.where("a = 'x'").first().b == "two\nlines"
        assert plain.where("a = '17'").first().b == 'say "17" twice'


def test_reports_keep_typed_timestamps(spark, session_conf):
    from shoplens.operators.behaviour import late_arrivals
    from shoplens.operators.reports import identifies_scan, quality_counts

    session_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    columns = "message_id string, anonymous_id string, user_id string, email string, context_session_id string, context_traits struct<plan: string, country: string, marketing_opt_in: boolean>"
    df = spark.createDataFrame([("m", None, None, None, None, None)], columns)
    df = df.withColumns({"timestamp": F.lit("2024-01-05T10:00:00.123Z").cast("timestamp"), "received_at": F.lit("2024-01-05T10:30:00Z").cast("timestamp")})
    assert quality_counts(df, "x").first().bad_timestamps == 0
    assert identifies_scan(df).select(F.unix_millis("timestamp")).first()[0] == 1704448800123
    assert late_arrivals(df, "x").first().lateness == "under_1h"

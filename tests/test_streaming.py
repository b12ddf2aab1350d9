"""Streaming results equal the batch results after stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.operators import facts, metrics, prepare, reports
from shoplens.streaming import facts as sfacts
from shoplens.streaming import user_stats as sstats

ID = "message_id string, anonymous_id string, user_id string, email string, context_session_id string, timestamp string"


def _pages(spark, rows):
    return spark.createDataFrame(
        [(*r, None, None, None) for r in rows],
        f"{ID}, page_url string, context_page_referrer string, context_user_agent string, received_at timestamp",
    )


def _tracks(spark, rows):
    return spark.createDataFrame(
        [(*r, None, None, None, None) for r in rows],
        f"{ID}, event_name string, properties string, context_user_agent string, context_library_name string, "
        "received_at timestamp",
    )


def _orders(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], *r[2:], None) for r in rows],
        "message_id string, order_id string, anonymous_id string, user_id string, email string, "
        "context_session_id string, timestamp string, order_value string, items_purchased string, "
        "received_at timestamp",
    )


# Made-up arrivals in two waves; the second wave holds a month-late row, repeats and a key's first event.
PAGES = [
    [("p1", "a1", "u1", "A@x", "s1", "2024-01-01 10:00:00", "/"), ("p2", "a2", None, None, None, "bad", "/")],
    [("p3", "a1", "u1", "a@x", "s2", "2024-01-02 10:00:00", "/"), ("p1", "a1", "u1", "A@x", "s1", "2024-01-01 10:00:00", "/"),
     ("p4", "a5", "u5", None, "s5", "2023-12-01 00:00:00", "/")],
]
TRACKS = [
    [("t1", "a1", "u1", "a@x", "s1", "2024-01-01 10:01:00", "Product Viewed")],
    [("t2", "a3", "u3", "c@x", "s3", "2024-01-03 10:00:00", "product_viewed "), ("t3", "a1", "u1", "a@x", "s1", "2024-01-01 10:02:00", None)],
]
ORDERS = [
    [("o1m", "o1", "a1", "u1", "a@x", "s1", "2024-01-01 10:05:00", "10.5", "2.7"),
     ("o5m", "o5", "a5", "u5", None, "s5", "2023-12-01 00:05:00", "n/a", "1")],
    [("o1m2", "o1", "a1", "u1", "a@x", "s1", "2024-01-01 10:05:00", "10.5", "2.7"),
     ("o9m", None, "a9", "u9", "z@x", None, "2024-01-05 00:00:00", "3", "1")],
]


def _rows(df: DataFrame):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def _land(spark, scratch, wave):
    _pages(spark, PAGES[wave]).write.mode("append").parquet(f"{scratch}/land/page_views")
    _tracks(spark, TRACKS[wave]).write.mode("append").parquet(f"{scratch}/land/tracks")
    _orders(spark, ORDERS[wave]).write.mode("append").parquet(f"{scratch}/land/order_completed")


def _batch(spark):
    pages = _pages(spark, PAGES[0] + PAGES[1])
    tracks = _tracks(spark, TRACKS[0] + TRACKS[1])
    orders = _orders(spark, ORDERS[0] + ORDERS[1])
    p, t, o = prepare.prepare_inputs(pages, tracks, orders)
    return facts.fact_events(p, t), facts.fact_orders(o)


def test_streams_equal_batch_after_restart(spark, scratch):
    land = f"{scratch}/land"
    starts = {
        "events": lambda: sfacts.start_fact_events_stream(
            spark, f"{land}/page_views", f"{land}/tracks", f"{scratch}/fe", f"{scratch}/ck-fe", True, 1),
        "orders": lambda: sfacts.start_fact_orders_stream(
            spark, f"{land}/order_completed", f"{scratch}/fo", f"{scratch}/ck-fo", True, 1),
        "stats": lambda: sstats.start_user_stats_stream(
            spark, f"{land}/page_views", f"{land}/tracks", f"{land}/order_completed", f"{scratch}/us", f"{scratch}/ck-us", True, 1),
        "daily": lambda: sstats.start_daily_event_counts_stream(
            spark, f"{land}/page_views", f"{land}/tracks", f"{scratch}/dc", f"{scratch}/ck-dc", True, 1),
    }
    for wave in (0, 1):
        _land(spark, scratch, wave)
        for start in starts.values():
            q = start()
            q.awaitTermination()
            q.stop()
    # A restart with nothing new must not repeat any row.
    for start in starts.values():
        q = start()
        q.awaitTermination()
        q.stop()

    events, orders = _batch(spark)
    assert _rows(sfacts.read_fact_events(spark, f"{scratch}/fe")) == _rows(events)
    assert _rows(sfacts.read_fact_orders(spark, f"{scratch}/fo")) == _rows(orders)
    want_stats = metrics.user_stats(events, orders, as_of="2024-04-01")
    assert _rows(sstats.read_streamed_user_stats(spark, f"{scratch}/us", as_of="2024-04-01")) == _rows(want_stats)
    assert _rows(sstats.read_streamed_daily_event_counts(spark, f"{scratch}/dc")) == _rows(
        reports.daily_event_counts(events)
    )


def test_csv_stream_validates_headers(spark, scratch):
    import os

    import pytest

    header = "message_id,order_id,anonymous_id,user_id,email,context_session_id,timestamp,order_value,items_purchased,received_at"
    row = "m1,o1,a,0010,e@x,s,2024-01-01 00:00:00,9.5,1,2024-01-01T00:00:01Z"
    swapped = header.replace("order_id,anonymous_id", "anonymous_id,order_id")
    for name, head in (("good", header), ("bad", swapped)):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/a.csv", "w") as fh:
            fh.write(f"{head}\n{row}\n")

    def run(name):
        q = (
            sfacts.raw_stream(spark, f"{scratch}/{name}", "order_completed", "csv")
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{scratch}/ck-{name}")
            .trigger(availableNow=True)
            .start(f"{scratch}/out-{name}")
        )
        q.awaitTermination()

    run("good")
    got = spark.read.parquet(f"{scratch}/out-good").collect()
    assert [(r.order_id, r.user_id) for r in got] == [("o1", "0010")]
    with pytest.raises(Exception):
        run("bad")


def test_reading_before_the_first_batch_gives_empty_tables(spark, scratch):
    assert sstats.read_streamed_user_stats(spark, f"{scratch}/nothing-yet", as_of="2024-04-01").count() == 0
    assert sstats.read_streamed_daily_event_counts(spark, f"{scratch}/nothing-yet").count() == 0


def test_streaming_job_entry_point_runs_incrementally(spark, scratch):
    from shoplens.streaming.jobs import start_job

    land = f"{scratch}/land"
    _land(spark, scratch, 0)
    for job, out in (("fact-orders", "fo"), ("daily-counts", "dc")):
        q = start_job(spark, job, land, f"{scratch}/{out}", f"{scratch}/ck-{out}", available_now=True, state_partitions=4)
        q.awaitTermination()
    first = sfacts.read_fact_orders(spark, f"{scratch}/fo").count()
    _land(spark, scratch, 1)
    for job, out in (("fact-orders", "fo"), ("daily-counts", "dc")):
        q = start_job(spark, job, land, f"{scratch}/{out}", f"{scratch}/ck-{out}", available_now=True)
        q.awaitTermination()
    assert first == len(ORDERS[0])
    assert sfacts.read_fact_orders(spark, f"{scratch}/fo").count() == len(ORDERS[0]) + len(ORDERS[1])
    events, _ = _batch(spark)
    assert _rows(sstats.read_streamed_daily_event_counts(spark, f"{scratch}/dc")) == _rows(
        reports.daily_event_counts(events)
    )

"""Click paths: how often one event follows another within a session.

Consecutive events are found by one global sort instead of a window per
session, so a session holding a large share of all events is still spread
over many tasks:

1. events are range-partitioned and sorted by (session, time, event name), so
   every partition holds one contiguous slice of the global order;
2. inside each partition, pandas pairs each event with the one before it in
   the same session and counts the pairs per (date, previous name, name); it
   also emits the partition's first and last event;
3. a pair that crosses a partition boundary joins the last event of one
   partition to the first of the next; those boundary rows number at most two
   per partition, so ordering them needs no shuffle of real size.

Ties in time are ordered by event name, which fixes the multiset of pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.behaviour import canonical_event_name
from shoplens.sinks.locations import shared_work_dir

# The per-partition step runs in Python workers; shipping this module's code by
# value lets it run even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUT_SCHEMA = (
    "kind string, part int, event_date date, from_event string, to_event string, transitions bigint, "
    "session_id string"
)
_SORT = ["session_id", "timestamp", "name"]


def _none_if_missing(value):
    return None if pd.isna(value) else value


def _pairs_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    counts: dict[tuple, int] = {}
    first = None
    prev_session = prev_name = None
    have_prev = False
    last = None
    for pdf in batches:
        if pdf.empty:
            continue
        if first is None:
            first = pdf.iloc[0]
        sessions = pdf["session_id"]
        names = pdf["name"]
        before_session = sessions.shift(1)
        before_name = names.shift(1)
        if have_prev:
            before_session.iloc[0] = prev_session
            before_name.iloc[0] = prev_name
        same = (sessions == before_session).fillna(False).to_numpy(dtype=bool)
        if have_prev is False:
            same[0] = False
        grouped = pd.DataFrame(
            {"event_date": pdf["event_date"][same], "from_event": before_name[same], "to_event": names[same]}
        ).groupby(["event_date", "from_event", "to_event"], dropna=False).size()
        for key, n in grouped.items():
            counts[key] = counts.get(key, 0) + int(n)
        last = pdf.iloc[-1]
        prev_session, prev_name, have_prev = last["session_id"], last["name"], True
    rows = [
        ("pair", part, d, _none_if_missing(a), _none_if_missing(b), n, None) for (d, a, b), n in counts.items()
    ]
    for kind, row in (("first", first), ("last", last)):
        if row is not None:
            rows.append((kind, part, row["event_date"], None, _none_if_missing(row["name"]), None, row["session_id"]))
    cols = ["kind", "part", "event_date", "from_event", "to_event", "transitions", "session_id"]
    out = pd.DataFrame(rows, columns=cols)
    out["transitions"] = out["transitions"].astype("Int64")
    yield out


def event_transitions(fact_events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per event date: how often each (canonical) event name directly follows another in a session.

    Only events with a session id and a parsed time take part; a pair is
    dated by its second event. Event names are folded as in the checkout
    funnel ('Product Viewed' and 'product_viewed' are one name); a NULL name
    stays NULL.
    """
    spark = fact_events.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = fact_events.where(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "session_id", "timestamp", canonical_event_name("event_name").alias("name"), "event_date"
    )
    ordered = events.repartitionByRange(n_parts, *_SORT).sortWithinPartitions(*_SORT)
    # Both branches below must see the same partitions. The time isn't needed after the sort, and pandas can't hold all years.
    shared_work_dir(spark)
    pieces = ordered.drop("timestamp").mapInPandas(_pairs_in_partition, _OUT_SCHEMA).checkpoint()
    inside = pieces.where(F.col("kind") == "pair").select("event_date", "from_event", "to_event", "transitions")
    # At most one first and one last row per partition: order them and pair each
    # partition's last event with the next partition's first event.
    ends = pieces.where(F.col("kind") != "pair").select(
        "part", "kind", "session_id", "to_event", "event_date"
    )
    by_position = Window.orderBy("part", F.when(F.col("kind") == "first", 0).otherwise(1))
    across = (
        ends.select(
            "kind",
            F.lag("session_id").over(by_position).alias("prev_session"),
            F.lag("to_event").over(by_position).alias("prev_name"),
            F.lag("kind").over(by_position).alias("prev_kind"),
            "session_id",
            "to_event",
            "event_date",
        )
        .where((F.col("kind") == "first") & (F.col("prev_kind") == "last") & (F.col("prev_session") == F.col("session_id")))
        .select("event_date", F.col("prev_name").alias("from_event"), "to_event", F.lit(1).cast("long").alias("transitions"))
    )
    return (
        inside.unionByName(across)
        .groupBy("event_date", "from_event", "to_event")
        .agg(F.sum("transitions").cast("long").alias("transitions"))
    )

"""Order prediction: held-out quality, level, and independence of what came later."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.operators.prepare import prepare_inputs
from shoplens.operators.propensity import purchase_propensity, ranking_quality
from shoplens.plans import tables
from shoplens.sources.raw import read_raw_table

CUTOFF = "2024-03-01"


def _inputs(spark, folder):
    return prepare_inputs(*(read_raw_table(spark, folder, table) for table in ("page_views", "tracks", "order_completed")))


def test_prediction_beats_chance_and_keeps_the_level(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    scored = tables.purchase_propensity(spark, folder, CUTOFF).cache()
    share, mean, lowest, highest, keys, distinct = scored.agg(F.avg(F.col("ordered").cast("int")), F.avg("probability"), F.min("probability"), F.max("probability"), F.count("probability"), F.count_distinct("user_key")).first()
    assert share / 2 <= mean <= 2 * share and lowest >= 0 and highest <= 1 and keys == distinct == scored.count()
    pages, tracks, _ = _inputs(spark, folder)
    rows = pages.select("user_id", "email", "received_at").union(tracks.select("user_id", "email", "received_at")).where(F.col("received_at") < CUTOFF)
    counts = rows.groupBy(user_key("user_id", "email").alias("user_key")).agg(F.count("*").cast("double").alias("n"))
    assert counts.count() == keys
    by_count = ranking_quality(scored.join(counts, "user_key").select(F.col("n").alias("probability"), "ordered"))
    assert ranking_quality(scored) >= by_count - 0.02 > 0.7


def test_later_rows_change_no_probability(spark, tables_root):
    pages, tracks, orders = _inputs(spark, os.path.join(tables_root, "sf0.01"))
    full = {r.user_key: r.probability for r in purchase_propensity(pages, tracks, orders, CUTOFF).collect()}
    cut = [df.where(F.col("received_at") < CUTOFF) for df in (pages, tracks, orders)]
    early = {r.user_key: r.probability for r in purchase_propensity(*cut, CUTOFF).collect()}
    assert full.keys() == early.keys() and all(abs(full[k] - early[k]) < 1e-9 for k in full)


def test_without_a_past_all_keys_are_alike(spark, tables_root):
    pages, tracks, orders = _inputs(spark, os.path.join(tables_root, "sf0.001"))
    assert {r.probability for r in purchase_propensity(pages, tracks, orders, "2024-01-09").collect()} == {0.5}
    assert purchase_propensity(pages.limit(0), tracks.limit(0), orders, CUTOFF).count() == 0

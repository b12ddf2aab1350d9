"""How likely each user key is to order in the coming days.

A logistic regression learns from the past: it sees what was known of each key one horizon before
the cutoff and whether an order followed until the cutoff. Then it judges what is known at the
cutoff. Counts grow with the history, so the features are standardised at each of the two dates on their
own, which keeps the probabilities at the level at which keys ordered lately.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import user_key
from shoplens.sinks.locations import shared_work_dir

FEATURES = ("log_events", "log_orders", "idle_days")

_log = logging.getLogger(__name__)


def _midnight(day: dt.date) -> Column:
    return F.timestamp_seconds(F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())))


def known_keys(page_views: DataFrame, tracks: DataFrame, orders: DataFrame, at: dt.date, horizon_days: int, orders_until: dt.date | None = None) -> DataFrame:
    """User keys with an event received before ``at``: features of what was received until then, and ``ordered``.

    ``ordered`` tells whether the key has an order with a client time in the ``horizon_days`` from ``at`` on; with
    ``orders_until``, only orders received before that date count. Takes typed inputs.
    """
    start, end = _midnight(at), _midnight(at + dt.timedelta(days=horizon_days))
    key, received = user_key("user_id", "email").alias("user_key"), F.col("received_at")
    event = [key, received, F.lit(None).cast("timestamp").alias("ordered_at"), F.lit(False).alias("is_order")]
    order = [key, received, F.col("timestamp").alias("ordered_at"), F.lit(True).alias("is_order")]
    placed = orders.where(received < _midnight(orders_until)) if orders_until else orders
    rows = page_views.select(*event).union(tracks.select(*event)).where(received < start).union(placed.select(*order))
    is_order, before = F.col("is_order"), received < start
    keys = rows.groupBy("user_key").agg(
        F.count_if(~is_order).alias("events"),
        F.count_if(is_order & before).alias("orders"),
        F.max(F.when(~is_order, received)).alias("last_event"),
        F.coalesce(F.bool_or(is_order & (F.col("ordered_at") >= start) & (F.col("ordered_at") < end)), F.lit(False)).alias("ordered"),
    )
    idle = (F.unix_seconds(start) - F.unix_seconds("last_event")) / 86_400
    return keys.where("events > 0").select("user_key", F.log1p("events").alias("log_events"), F.log1p("orders").alias("log_orders"), idle.alias("idle_days"), "ordered")


def _scaled(keys: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(keys)
    return StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(vectors).transform(vectors).select("user_key", "features", "ordered")


def ranking_quality(scored: DataFrame) -> float:
    """AUC: the share of pairs of a key that ordered and one that didn't in which the first has the higher ``probability``."""
    labelled = scored.select("probability", F.col("ordered").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(labelled)


def purchase_propensity(page_views: DataFrame, tracks: DataFrame, orders: DataFrame, cutoff: dt.date | str, horizon_days: int = 30) -> DataFrame:
    """The ``probability`` that each known user key orders in the ``horizon_days`` from ``cutoff`` on, and whether it did.

    Takes typed inputs. Nothing received on the cutoff or later changes a probability. If the horizon before
    the cutoff has no keys to learn from, or all or none of them ordered, every key gets their share of
    buyers, counting one buyer and one other more. The AUC goes to the log.
    """
    cutoff = dt.date.fromisoformat(str(cutoff))
    shared_work_dir(page_views.sparkSession)
    keys = known_keys(page_views, tracks, orders, cutoff, horizon_days).checkpoint()
    past = known_keys(page_views, tracks, orders, cutoff - dt.timedelta(days=horizon_days), horizon_days, orders_until=cutoff).checkpoint()
    learned, bought = past.agg(F.count("*"), F.count_if("ordered")).first()
    if not 0 < bought < learned or keys.isEmpty():
        return keys.select("user_key", F.lit((bought + 1) / (learned + 2)).alias("probability"), "ordered")
    model = LogisticRegression(regParam=1e-3).fit(_scaled(past).withColumn("label", F.col("ordered").cast("double")))
    judged = model.transform(_scaled(keys))
    scored = judged.select("user_key", vector_to_array("probability")[1].alias("probability"), "ordered")
    _log.info("purchase propensity at %s: AUC %.3f", cutoff, ranking_quality(scored))
    return scored

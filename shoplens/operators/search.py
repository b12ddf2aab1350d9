"""What visitors search for in the shop, and whether they then look at a product or take one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parsing import json_text
from shoplens.operators.timeline import carry_forward


def search_term(properties: str) -> Column:
    """The text searched for, from an action's JSON properties: lower-case, with single spaces; NULL without any."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(json_text(properties, "query"))), " +", " "), F.lit(""))


def site_search_report(tracks: DataFrame) -> DataFrame:
    """Per search term: searches, sessions, and searches that led to a product view or a cart add.

    Takes typed tracks. Each message counts once, by its row received first. A search leads to what follows it in
    its session before the next search, so messages without a session or a parsed time lead nowhere.
    """
    name = F.translate(F.lower(F.trim("event_name")), " ", "_")
    wanted = tracks.select("message_id", "received_at", "timestamp", F.col("context_session_id").alias("session_id"), name.alias("name"), "properties")
    once = wanted.groupBy("message_id").agg(F.min_by(F.struct("received_at", "timestamp", "session_id", "name", "properties"), "received_at").alias("m")).select("message_id", "m.*")
    once = once.where(F.col("name").isin("products_searched", "product_viewed", "product_added"))
    actions = once.withColumn("term", F.when(F.col("name") == "products_searched", search_term("properties"))).drop("properties")
    actions = actions.where("name != 'products_searched' OR term IS NOT NULL")

    placed = actions.where("session_id IS NOT NULL AND timestamp IS NOT NULL").withColumn("own_search", F.when(F.col("term").isNotNull(), F.col("message_id")))
    followed = carry_forward(placed.drop("term"), "session_id", ["timestamp", "received_at", "message_id"], {"search": "own_search"})
    led = followed.where("search IS NOT NULL").groupBy("search").agg(F.bool_or(F.col("name") == "product_viewed").alias("viewed"), F.bool_or(F.col("name") == "product_added").alias("added"))
    searches = actions.where("term IS NOT NULL").join(led, F.col("message_id") == F.col("search"), "left")
    return searches.groupBy("term").agg(
        F.count("*").alias("searches"), F.count_distinct("session_id").alias("sessions"), F.count_if("viewed").alias("viewed"), F.count_if("added").alias("added")
    )

"""User dimension built from identify calls, and hashed user keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import hashed_user_key, user_key


def _latest_non_null(value: Column, recency: Column) -> Column:
    """The value of the most recent row where it is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), recency))


def user_dimension(identifies: DataFrame) -> DataFrame:
    """One row per account id seen in identify calls, with its latest traits.

    Each trait and the email take their most recent non-NULL value, ordered
    by receipt time and then delivery id, so a call that omits a trait does
    not erase what an earlier call sent. ``user_key`` is the text key of the
    latest email. Calls without an account id describe anonymous devices and
    are left out. One aggregation by account id; partial aggregation keeps
    a very active account to one row per map task.
    """
    traits = F.col("context_traits")
    recency = F.struct(F.col("received_at"), F.col("message_id"))
    email = F.col("email")
    known = identifies.where(F.col("user_id").isNotNull())
    dim = known.groupBy("user_id").agg(
        _latest_non_null(email, recency).alias("email"),
        _latest_non_null(traits.getField("plan"), recency).alias("plan"),
        _latest_non_null(traits.getField("country"), recency).alias("country"),
        _latest_non_null(traits.getField("marketing_opt_in"), recency).alias("marketing_opt_in"),
        F.min("received_at").alias("first_identified_at"),
        F.max("received_at").alias("last_identified_at"),
        F.count(F.lit(1)).alias("identify_calls"),
        F.count_distinct("anonymous_id").alias("devices"),
    )
    return dim.select(
        "user_id",
        user_key("user_id", "email").alias("user_key"),
        "email",
        "plan",
        "country",
        "marketing_opt_in",
        "first_identified_at",
        "last_identified_at",
        "identify_calls",
        "devices",
    )


def with_hashed_user_key(df: DataFrame, name: str = "hashed_user_key") -> DataFrame:
    """Attach a SHA-256 key over account id, lower-cased email and device id."""
    return df.withColumn(name, hashed_user_key("user_id", "email", "anonymous_id"))

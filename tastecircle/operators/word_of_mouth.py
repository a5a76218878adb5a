"""Which businesses spread from friend to friend: visitors who came after somebody they list as a friend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators.comoments import co_rated
from tastecircle.operators.social import plain_edges
from tastecircle.session import keep


def first_visits(joined: DataFrame) -> DataFrame:
    """(user_id, business_id, time): when each user first reviewed each business; reviews without a date are no visits."""
    return (joined.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("user_id", "business_id").agg(F.min("date").alias("time")))


def word_of_mouth(joined: DataFrame, records: DataFrame) -> DataFrame:
    """Per business: its visitors, and how many of them have a friend who came strictly earlier, or strictly later.

    By chance alone both counts would be alike, so the later friends show how much the earlier ones mean. Visits are
    compared along friendships, never among all visitors of a business.
    """
    visits = keep(first_visits(joined))
    pairs = plain_edges(records).withColumnRenamed("friend_id", "neighbor_id")
    shared = co_rated(pairs, visits.withColumnRenamed("time", "stars"))
    met = shared.groupBy("user_id", "business_id").agg(F.bool_or(F.col("v") < F.col("u")).alias("after"), F.bool_or(F.col("v") > F.col("u")).alias("before"))
    return (visits.join(met, ["user_id", "business_id"], "left").groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_visitors"), F.count_if("after").alias("n_after_friend"), F.count_if("before").alias("n_before_friend"))
            .withColumn("share_after", F.col("n_after_friend") / F.col("n_visitors")))

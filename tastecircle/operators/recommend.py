"""Top businesses each user has not rated, as predicted from friends' ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators.packed_ratings import Packed, pack, unpacked_at
from tastecircle.operators.predict import NORMALISER_FLOOR
from tastecircle.operators.skew import spread_join
from tastecircle.session import keep

TOP_K = 10


def friend_recommendations(pearson: DataFrame, ratings: DataFrame, stats: DataFrame, k: int = TOP_K,
                           packed: Packed | None = None) -> DataFrame:
    """Per user: the k highest-scoring unrated businesses among those friends rated.

    score = user mean + sum w * (v_b - mean_v) / sum |w| over friends who
    rated b, with w the full-profile Pearson similarity. Friends' ratings
    travel packed and are added up where the user's own ones are. The filter on
    row_number lets Spark apply a per-task group limit before the shuffle,
    so a user with very many candidates never sends them all to one task.
    Scores that agree to nine places are ties, which the smaller business id wins.
    """
    numbers, packed = packed or pack(ratings)
    theirs = stats.select(F.col("user_id").alias("friend_id"), F.col("mean").alias("mean_v"), F.col("n").alias("_nr"))
    links = keep(pearson.select("user_id", "friend_id", F.col("similarity").alias("w")).join(theirs, "friend_id", "inner")
                 .join(stats.select("user_id", F.col("mean").alias("mean_u")), "user_id", "inner").withColumn("friend", F.lit(True)))
    # A friend listed by many users who also rated many businesses is split across tasks.
    sent = spread_join(links.drop("_nr"), packed.withColumnRenamed("user_id", "friend_id"), "friend_id", ["user_id"],
                       theirs.select("friend_id", "_nr")).drop("friend_id")
    cand = (unpacked_at(sent, links.groupBy("user_id").agg(F.sum("_nr")), packed, "user_id")
            .groupBy("user_id", "part", "item")
            .agg(F.count("friend").alias("n_raters"), F.count_if(F.col("friend").isNull()).alias("own"), F.first("mean_u", ignorenulls=True).alias("mean_u"),
                 F.sum(F.col("w") * (F.col("stars") - F.col("mean_v"))).alias("ws"),
                 F.sum(F.abs("w")).alias("wn"))
            .where((F.col("own") == 0) & (F.col("wn") > NORMALISER_FLOOR))
            .withColumn("score", F.col("mean_u") + F.col("ws") / F.col("wn")))
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), F.col("item"))
    return (cand.select("user_id", "item", "score", "n_raters").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(numbers, "item").select("user_id", "rank", "business_id", "score", "n_raters"))

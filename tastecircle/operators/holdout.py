"""Choosing the hidden rating of each evaluated user, and the training side without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.hashing import DEFAULT_SEED, holdout_key


def holdout_picks(ratings: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """For every user with two or more ratings, the rating with the smallest seeded hash.

    Ties on the hash go to the smaller business_id. One grouped min over a
    struct: partial aggregation keeps one candidate per user and task before
    the shuffle, so prolific raters cost no more than others downstream.
    """
    key = holdout_key(seed, F.col("user_id"), F.col("business_id"))
    best = F.min(F.struct(key.alias("k"), F.col("business_id"), F.col("stars")))
    return (ratings.groupBy("user_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_ratings"))
            .where(F.col("n_ratings") >= 2)
            .select("user_id", F.col("b.business_id").alias("business_id"),
                    F.col("b.stars").alias("actual"), "n_ratings"))


def user_profiles(ratings: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Per rater in one grouped pass: total, n, mean and the seeded holdout candidate.

    Columns: user_id, total, n, mean, hidden_business_id, hidden_stars. The
    stats and the holdout picks both group ratings by user; computing them
    together costs one shuffle instead of two.
    """
    key = holdout_key(seed, F.col("user_id"), F.col("business_id"))
    best = F.min(F.struct(key.alias("k"), F.col("business_id"), F.col("stars")))
    return (ratings.groupBy("user_id")
            .agg(F.sum("stars").cast("long").alias("total"), F.count(F.lit(1)).alias("n"), best.alias("b"))
            .select("user_id", "total", "n", (F.col("total") / F.col("n")).alias("mean"),
                    F.col("b.business_id").alias("hidden_business_id"), F.col("b.stars").alias("hidden_stars")))


def training_stats(stats: DataFrame, holdout: DataFrame) -> DataFrame:
    """Each evaluated user's sum, count and mean without the hidden rating.

    Derived from the full per-user stats by removing one term, so no second
    pass over the ratings is needed; nobody else's profile changes.
    """
    return (holdout.select("user_id", "actual").join(stats, "user_id", "inner")
            .select("user_id", (F.col("total") - F.col("actual")).alias("total"),
                    (F.col("n") - 1).alias("n"))
            .withColumn("mean", F.col("total") / F.col("n")))

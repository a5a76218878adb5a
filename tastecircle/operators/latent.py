"""A learned latent-factor model predicting the same held-out ratings, for comparison."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.session import ensure_checkpoint_dir

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42


def dense_ids(ratings: DataFrame, column: str, index: str) -> DataFrame:
    """(column, index): consecutive integer ids numbered on the cluster (no driver-side label list)."""
    return sorted_index(ratings.select(column).distinct(), column, index).withColumn(index, F.col(index).cast("int"))


def with_offsets(train: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Global mean, per-user offsets (u, bu) and per-business offsets (i, bi) of training ratings.

    The user offset is the mean of (stars - global mean) over the user's
    ratings; the business offset is the mean of what remains after it. All
    three are grouped averages combined map-side.
    """
    mu = train.agg(F.avg("r")).first()[0]
    bu = train.groupBy("u").agg(F.avg(F.col("r") - F.lit(mu)).alias("bu"))
    bi = (train.join(bu, "u").groupBy("i")
          .agg(F.avg(F.col("r") - F.lit(mu) - F.col("bu")).alias("bi")))
    return mu, bu, bi


def latent_factor_predictions(ratings: DataFrame, holdout: DataFrame, friend_predictions: DataFrame,
                              rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> DataFrame:
    """A biased latent-factor model trained on all ratings except the hidden ones, scored on the hidden ones.

    predicted = global mean + user offset + business offset + factor term,
    where the factor term is alternating least squares on the residuals.
    Columns: user_id, business_id, actual, predicted, abs_error (the model),
    friend_predicted, friend_abs_error (the standard friend method on the
    same holdout). A user or business the model never saw gets no prediction.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    users = dense_ids(ratings, "user_id", "u")
    items = dense_ids(ratings, "business_id", "i")
    hidden = holdout.select("user_id", "business_id")
    train = (ratings.join(hidden, ["user_id", "business_id"], "left_anti")
             .join(users, "user_id").join(items, "business_id")
             .select("u", "i", F.col("stars").cast("double").alias("r")))
    mu, bu, bi = with_offsets(train)
    residuals = (train.join(bu, "u").join(bi, "i")
                 .select("u", "i", (F.col("r") - F.lit(mu) - F.col("bu") - F.col("bi")).cast("float").alias("res")))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol="u", itemCol="i", ratingCol="res",
                coldStartStrategy="nan", seed=SEED, checkpointInterval=5).fit(residuals)
    test = (holdout.select("user_id", "business_id")
            .join(users, "user_id").join(items, "business_id")
            .join(bu, "u").join(bi, "i"))
    scored = model.transform(test)
    factor = F.when(~F.isnan("prediction"), F.col("prediction").cast("double"))
    scored = scored.select("user_id", (F.lit(mu) + F.col("bu") + F.col("bi") + factor).alias("predicted"))
    friend = friend_predictions.select("user_id", F.col("predicted").alias("friend_predicted"))
    return (holdout.select("user_id", "business_id", "actual")
            .join(scored, "user_id", "left").join(friend, "user_id", "left")
            .select("user_id", "business_id", "actual", "predicted",
                    F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"),
                    "friend_predicted",
                    F.abs(F.col("friend_predicted") - F.col("actual")).alias("friend_abs_error")))

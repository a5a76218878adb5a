"""Answering prediction requests: hide the requested (or chosen) rating and predict it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators import predict as P
from tastecircle.operators import social as S
from tastecircle.session import keep

OK = "ok"
NO_USER = "no_user"
TOO_FEW = "too_few_ratings"
NOT_RATED = "holdout_not_rated"

ANSWER_COLUMNS = ["request_id", "user_id", "business_id", "status", "actual", "n_neighbors", "n_raters",
                  "baseline", "predicted", "abs_error"]


def request_status(requests: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
                   holdout: DataFrame) -> DataFrame:
    """(request_id, user_id, business_id, status, actual) for every request.

    business_id is the supplied holdout, else the user's seeded pick; actual
    is the user's stars for it when the request can be answered.
    """
    known = records.select("user_id", F.lit(True).alias("_known"))
    counts = stats.select("user_id", F.col("n").alias("_n"))
    picks = holdout.select("user_id", F.col("business_id").alias("_pick"))
    r = (requests.select("request_id", "user_id", "holdout_business_id")
         .join(known, "user_id", "left").join(counts, "user_id", "left").join(picks, "user_id", "left")
         .withColumn("business_id", F.coalesce("holdout_business_id", "_pick")))
    own = ratings.select("user_id", "business_id", F.col("stars").alias("_stars"))
    r = r.join(own, ["user_id", "business_id"], "left")
    status = (F.when(F.col("_known").isNull(), F.lit(NO_USER))
              .when(F.coalesce(F.col("_n"), F.lit(0)) < 2, F.lit(TOO_FEW))
              .when(F.col("_stars").isNull(), F.lit(NOT_RATED))
              .otherwise(F.lit(OK)))
    return r.select("request_id", "user_id", "business_id", status.alias("status"),
                    F.when(status == OK, F.col("_stars")).alias("actual"))


def answer_requests(requests: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
                    holdout: DataFrame, mode: str) -> DataFrame:
    """One answer per request; repeated users are answered independently.

    An answer depends only on the user and its friends, so all tables are cut down to them first.
    """
    members = keep(S.ego_members(requests, records))
    records, ratings, stats, holdout = (keep(S.of_members(t, members)) for t in (records, ratings, stats, holdout))
    st = keep(request_status(requests, records, ratings, stats, holdout))
    targets = (st.where(F.col("status") == OK)
               .select(F.col("request_id").alias("tkey"), "user_id", "business_id", "actual"))
    pred = P.predict(targets, records, ratings, stats, mode).select(
        F.col("tkey").alias("request_id"), "n_neighbors", "n_raters", "baseline", "predicted", "abs_error")
    return st.join(pred, "request_id", "left").select(*ANSWER_COLUMNS)

"""What becomes of each review row on the way to ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_USER = "null_user"
UNKNOWN_USER = "unknown_user"
NULL_BUSINESS = "null_business"
NULL_STARS = "null_stars"
KEPT = "kept"
SUPERSEDED = "superseded"


def review_quality_report(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """(reason, n_rows): each review row counted under the first reason that applies.

    Rows that reach deduplication fall in (user_id, business_id) groups:
    exactly one row per group is kept and the rest are superseded, so the
    counts come from group sizes without marking individual rows.
    """
    known = records.select("user_id", F.lit(True).alias("_known"))
    r = reviews.select("user_id", "business_id", "stars").join(known, "user_id", "left")
    reason = (F.when(F.col("user_id").isNull(), NULL_USER)
              .when(F.col("_known").isNull(), UNKNOWN_USER)
              .when(F.col("business_id").isNull(), NULL_BUSINESS)
              .when(F.col("stars").isNull(), NULL_STARS))
    valid = reason.isNull()
    # One pass: dropped rows group by their reason alone, usable rows by their (user, business) pair.
    groups = (r.select(reason.alias("reason"),
                       F.when(valid, F.col("user_id")).alias("g_user"),
                       F.when(valid, F.col("business_id")).alias("g_business"))
              .groupBy("reason", "g_user", "g_business").agg(F.count(F.lit(1)).alias("n")))
    per_reason = groups.groupBy("reason").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"))
    dropped = per_reason.where(F.col("reason").isNotNull()).select(
        "reason", F.col("rows").cast("long").alias("n_rows"))
    usable = per_reason.where(F.col("reason").isNull())
    stacked = usable.select(F.explode(F.array(
        F.struct(F.lit(KEPT).alias("reason"), F.col("groups").cast("long").alias("n_rows")),
        F.struct(F.lit(SUPERSEDED).alias("reason"), (F.col("rows") - F.col("groups")).cast("long")
                 .alias("n_rows")))).alias("s")).select("s.reason", "s.n_rows")
    return dropped.unionByName(stacked).where(F.col("n_rows") > 0)

"""Evaluation in order of time: predict what came next from what was known before.

The hash-chosen holdouts of the other evaluations may be older than the ratings that predict them. Here each user's
newest rating is hidden and predicted from reviews written before it, the user's own and everybody else's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators import comoments, similarity
from tastecircle.operators import predict as P
from tastecircle.operators import timeline as T
from tastecircle.operators.skew import spread_join
from tastecircle.operators.social import plain_edges
from tastecircle.session import keep


def newest_ratings(dated: DataFrame) -> DataFrame:
    """(user_id, business_id, actual, cutoff): each user's latest review.

    Of several at the same moment the smaller business_id is taken, and of several for it the highest stars.
    """
    newest = F.min(F.struct((-F.unix_micros("date")).alias("t"), F.col("business_id"), (-F.col("stars")).alias("s")))
    return dated.groupBy("user_id").agg(newest.alias("b")).select(
        "user_id", F.col("b.business_id").alias("business_id"), (-F.col("b.s")).alias("actual"),
        F.timestamp_micros(-F.col("b.t")).alias("cutoff"))


def time_ordered_backtest(joined: DataFrame, records: DataFrame) -> DataFrame:
    """Each user's newest rating predicted by the standard method from ratings before it.

    Users with no other rating before their newest one have no row. Friends take part with the profile they had at the
    user's cutoff, which is read from running sums and validity intervals, so a friend of many users is not recomputed
    for each of them.
    """
    dated = keep(T.dated_reviews(joined))
    versions = keep(T.rating_versions(dated))
    newest = newest_ratings(dated)
    own = keep(versions.select("user_id", F.col("business_id").alias("rated"), "stars", "since", "until")
               .join(newest, "user_id", "inner").where(T.held_at("cutoff") & (F.col("rated") != F.col("business_id")))
               .select("user_id", F.col("rated").alias("business_id"), F.col("stars").alias("u")))
    profile = own.groupBy("user_id").agg(F.sum("u").alias("tot_u"), F.count(F.lit(1)).alias("cnt_u"))
    targets = keep(newest.join(profile, "user_id", "inner").withColumn("tkey", F.col("user_id")))

    edges = plain_edges(records).join(targets.select("user_id", "business_id", "cutoff"), "user_id", "inner")
    moments = edges.select(F.col("friend_id").alias("user_id"), F.col("cutoff").alias("moment")).distinct()
    friends = T.totals_before(versions, moments).where(F.col("n") > 0).select(
        F.col("user_id").alias("friend_id"), F.col("moment").alias("cutoff"), F.col("total").alias("tot_v"), F.col("n").alias("cnt_v"))
    of_friends = versions.select(F.col("user_id").alias("neighbor_id"), "business_id", F.col("stars").alias("v"), "since", "until")
    neighbors = edges.join(friends, ["friend_id", "cutoff"], "inner").withColumnRenamed("friend_id", "neighbor_id")
    raters = keep(neighbors.join(of_friends, ["neighbor_id", "business_id"], "inner").where(T.held_at("cutoff"))
                  .select("user_id", "neighbor_id", "cutoff", "tot_v", "cnt_v", F.col("v").alias("v_h")))

    counts = targets.select("user_id", F.col("cnt_u").alias("_nr"))
    shared = (spread_join(raters.select("user_id", "neighbor_id", "cutoff"), own, "user_id", ["neighbor_id"], counts)
              .join(of_friends, ["neighbor_id", "business_id"], "inner").where(T.held_at("cutoff")))
    sums = comoments.pair_sums(raters, own, shared=shared)
    rows = comoments.exact_moments(
        sums.join(raters, ["user_id", "neighbor_id"], "inner").join(targets.select("user_id", "tkey", "tot_u", "cnt_u"), "user_id", "inner"))
    scored = P.with_contribution(rows.withColumn("mean_v", F.col("tot_v") / F.col("cnt_v")), similarity.pearson())
    # Friends that had not rated the business only count; they are told from the raters by their missing stars.
    others = (neighbors.join(raters, ["user_id", "neighbor_id"], "left_anti")
              .select(F.col("user_id").alias("tkey"), F.lit(None).cast("int").alias("v_h")))
    all_rows = scored.select("tkey", "v_h", "weight", "contribution").unionByName(others, allowMissingColumns=True)
    base = targets.select("tkey", F.lit(None).cast("string").alias("anchor_id"), (F.col("tot_u") / F.col("cnt_u")).alias("baseline"))
    done = P.finish(targets.select("tkey", "user_id", "business_id", "actual"), P.prediction_sums(all_rows, False), base, False)
    return done.join(targets.select("user_id", "cutoff"), "user_id", "inner").select(
        "user_id", "business_id", "cutoff", *P.PREDICTION_COLUMNS[2:])

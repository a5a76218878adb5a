"""Predicting hidden ratings from neighbours' mean-centred ratings.

An evaluation target is (tkey, user_id, business_id, actual): hide the user's
rating of business_id and predict it. tkey identifies the target (the user
for all-user runs, the request id for requests), so one user may have
several targets with different hidden businesses.

    predicted = baseline + sum_R w * (v_h - mean_v) / normaliser

R is the neighbours who rated the hidden business. standard mode uses the
user's training mean as baseline and sum |w| as normaliser; compat uses the
anchor's full mean and the signed sum of w. A normaliser within 1e-9 of zero
gives no prediction; predictions are never clamped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastecircle.operators import comoments, similarity
from tastecircle.operators.neighbors import (COMPAT, STANDARD, anchors, compat_neighbors,
                                             rated_ego_members, standard_neighbors)
from tastecircle.operators.packed_ratings import Packed
from tastecircle.session import keep

NORMALISER_FLOOR = 1e-9


def pair_profiles(pairs: DataFrame, ratings: DataFrame, stats: DataFrame, packed: Packed | None = None) -> DataFrame:
    """Full-profile co-rating sums of the given (user_id, neighbor_id) pairs with both sides' totals."""
    return comoments.pair_sums(pairs, ratings, None, stats, packed)


def with_hidden_stars(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add v_h, the neighbour's stars for the row's hidden business, or NULL if it did not rate it."""
    vh = ratings.select(F.col("user_id").alias("neighbor_id"), "business_id", F.col("stars").alias("v_h"))
    return rows.join(vh, ["neighbor_id", "business_id"], "left")


def hidden_pair_moments(rows: DataFrame, ratings: DataFrame, stats: DataFrame,
                        profiles: DataFrame | None = None) -> DataFrame:
    """Exact pair moments with the target's hidden rating removed from the user's side.

    rows carries (user_id, neighbor_id, business_id, actual, v_h) plus any
    other columns; mean_v (the neighbour's full mean) is added. profiles, when
    given, are precomputed pair_profiles covering every pair of rows.
    """
    sums = profiles if profiles is not None else pair_profiles(
        rows.select("user_id", "neighbor_id"), ratings, stats)
    hidden = comoments.hide_rating(rows.join(sums, ["user_id", "neighbor_id"], "inner"))
    return comoments.exact_moments(hidden).withColumn("mean_v", F.col("tot_v") / F.col("cnt_v"))


def target_neighbors(targets: DataFrame, records: DataFrame, ratings: DataFrame, mode: str) -> DataFrame:
    """One row per (target, neighbour of the mode) with the neighbour's stars for the hidden business."""
    columns = ["tkey", "user_id", "business_id", "actual"]
    if mode == STANDARD:
        rows = (standard_neighbors(targets, records, ratings, "tkey", "business_id", "actual")
                .select(*columns, "neighbor_id", F.lit(None).cast("string").alias("anchor_id")))
    else:
        rows = targets.select(*columns).join(compat_neighbors(targets, records, ratings), "user_id", "inner")
    return with_hidden_stars(rows, ratings)


def neighbor_rows(targets: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
                  mode: str) -> DataFrame:
    """One row per (target, neighbour of the mode) with hidden-aware moments."""
    return hidden_pair_moments(target_neighbors(targets, records, ratings, mode), ratings, stats)


def rater_rows(neighbors: DataFrame, ratings: DataFrame, stats: DataFrame,
               profiles: DataFrame | None = None) -> DataFrame:
    """Moments of those target_neighbors that rated the hidden business; no others affect a prediction."""
    return hidden_pair_moments(neighbors.where(F.col("v_h").isNotNull()), ratings, stats, profiles)


def mode_weight(mode: str) -> Column:
    return similarity.pearson() if mode == STANDARD else similarity.cross_mean()


def with_contribution(rows: DataFrame, weight: Column) -> DataFrame:
    """Add weight, deviation (v_h - mean_v, raters only) and contribution."""
    deviation = F.when(F.col("v_h").isNotNull(), F.col("v_h") - F.col("mean_v"))
    return (rows.withColumn("weight", weight)
            .withColumn("deviation", deviation)
            .withColumn("contribution", F.col("weight") * F.col("deviation")))


def prediction_sums(rows: DataFrame, signed_normaliser: bool) -> DataFrame:
    """Per tkey: n_neighbors, n_raters, weighted_sum and weight_sum over raters.

    Added up as decimals, so that the order in which rows arrive makes no difference.
    """
    rater = F.col("v_h").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(rater, c).cast("decimal(38,18)")).cast("double"), F.lit(0.0))
    w = F.col("weight") if signed_normaliser else F.abs("weight")
    return rows.groupBy("tkey").agg(
        F.count(F.lit(1)).alias("n_neighbors"),
        F.count(F.when(rater, 1)).alias("n_raters"),
        total(F.col("contribution")).alias("weighted_sum"), total(w).alias("weight_sum"))


def baselines(targets: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
              mode: str) -> DataFrame:
    """Per tkey: anchor_id (compat only) and the baseline the prediction starts from."""
    t = targets.select("tkey", "user_id", "actual")
    if mode == STANDARD:
        s = stats.select("user_id", "total", "n")
        return (t.join(s, "user_id", "inner")
                .select("tkey", F.lit(None).cast("string").alias("anchor_id"),
                        ((F.col("total") - F.col("actual")) / (F.col("n") - 1)).alias("baseline")))
    a = anchors(rated_ego_members(t.select("user_id"), records, ratings))
    means = stats.select(F.col("user_id").alias("anchor_id"), F.col("mean").alias("baseline"))
    return t.join(a, "user_id", "inner").join(means, "anchor_id", "inner").select("tkey", "anchor_id", "baseline")


def finish(targets: DataFrame, sums: DataFrame, base: DataFrame, signed_normaliser: bool) -> DataFrame:
    """Combine sums and baselines into predictions, one row per target."""
    ws = F.col("weight_sum")
    ok = (F.abs(ws) if signed_normaliser else ws) > NORMALISER_FLOOR
    predicted = F.when(ok, F.col("baseline") + F.col("weighted_sum") / ws)
    out = (targets.join(sums, "tkey", "left").join(base, "tkey", "left")
           .select("*", predicted.alias("predicted")))
    return out.select(
        "tkey", "user_id", "business_id", "actual",
        F.coalesce("n_neighbors", F.lit(0)).cast("long").alias("n_neighbors"),
        F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters"),
        F.coalesce("weighted_sum", F.lit(0.0)).alias("weighted_sum"),
        F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
        "anchor_id", "baseline", "predicted",
        F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"))


def predict(targets: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
            mode: str, weight: Column | None = None, profiles: DataFrame | None = None, packed: Packed | None = None) -> DataFrame:
    """Predict every target's hidden rating in the given mode.

    weight replaces the mode's similarity (the neighbour set, baseline and
    normaliser stay those of the mode). profiles may carry precomputed pair
    sums shared with another mode's run over the same targets, packed the same
    ratings as packed for another comparison.
    """
    signed = mode == COMPAT
    neighbors = keep(target_neighbors(targets, records, ratings, mode))
    if profiles is None:
        profiles = pair_profiles(neighbors.where(F.col("v_h").isNotNull()).select("user_id", "neighbor_id"), ratings, stats, packed)
    scored = with_contribution(rater_rows(neighbors, ratings, stats, profiles),
                               mode_weight(mode) if weight is None else weight)
    # The other neighbours only count; they need no weight, and so no co-rating sums.
    others = neighbors.where(F.col("v_h").isNull()).select("tkey", "v_h")
    rows = scored.select("tkey", "v_h", "weight", "contribution").unionByName(others, allowMissingColumns=True)
    return finish(targets, prediction_sums(rows, signed), baselines(targets, records, ratings, stats, mode),
                  signed)


def holdout_targets(holdout: DataFrame) -> DataFrame:
    """Targets of the all-user run: each user's seeded holdout, keyed by user_id."""
    return holdout.select(F.col("user_id").alias("tkey"), "user_id", "business_id", "actual")


PREDICTION_COLUMNS = ["user_id", "business_id", "actual", "n_neighbors", "n_raters", "baseline",
                      "predicted", "abs_error"]


def all_user_predictions(holdout: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame,
                         mode: str, packed: Packed | None = None) -> DataFrame:
    return predict(holdout_targets(holdout), records, ratings, stats, mode, packed=packed).select(*PREDICTION_COLUMNS)

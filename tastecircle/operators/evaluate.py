"""Error, coverage and comparisons of the friend-based predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators import comoments, similarity
from tastecircle.operators import predict as P
from tastecircle.operators.neighbors import STANDARD, standard_neighbors
from tastecircle.session import keep


def error_summary(predictions: DataFrame, *group: str) -> DataFrame:
    """n_users, n_predicted, rmse and mae (over predicted rows; NULL when none) per group."""
    e = F.col("abs_error")
    has = F.col("predicted").isNotNull()
    return predictions.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(has, 1)).alias("n_predicted"),
        F.sqrt(F.avg(F.when(has, e * e))).alias("rmse"),
        F.avg(F.when(has, e)).alias("mae"))


def accuracy(predictions: DataFrame, mode: str) -> DataFrame:
    """One row for a mode: n_users, n_predicted, coverage, rmse, mae."""
    s = error_summary(predictions).withColumn("mode", F.lit(mode))
    cov = F.when(F.col("n_users") > 0, F.col("n_predicted") / F.col("n_users"))
    return s.select("mode", "n_users", "n_predicted", cov.alias("coverage"),
                    F.when(F.col("n_predicted") > 0, F.col("rmse")).alias("rmse"),
                    F.when(F.col("n_predicted") > 0, F.col("mae")).alias("mae"))


def degree_bucket(n: Column) -> Column:
    """Buckets of usable-friend counts: 0, 1, 2-4, 5-9, 10-49, 50+."""
    return (F.when(n == 0, "0").when(n == 1, "1").when(n <= 4, "2-4").when(n <= 9, "5-9")
            .when(n <= 49, "10-49").otherwise("50+"))


def coverage_by_degree(predictions: DataFrame) -> DataFrame:
    s = error_summary(predictions.withColumn("bucket", degree_bucket(F.col("n_neighbors"))), "bucket")
    return s.select("bucket", "n_users", "n_predicted", "rmse", "mae")


def _standard_raters(targets: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    return P.rater_rows(keep(P.target_neighbors(targets, records, ratings, STANDARD)), ratings, stats)


def _summary_per_label(predictions: DataFrame, label: str, values: list) -> DataFrame:
    """error_summary with one row for each given label value, also for those without predictions."""
    labels = predictions.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, values))).alias(label))
    predicted = F.col("n_predicted") > 0
    return (labels.join(error_summary(predictions, label), label, "left")
            .select(label, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_users", "n_predicted")],
                    *[F.when(predicted, F.col(c)).alias(c) for c in ("rmse", "mae")]))


def _predictions_per_weight(rows: DataFrame, targets: DataFrame, stats: DataFrame, label: str,
                            weights: list[tuple[object, Column]]) -> DataFrame:
    """Standard predictions under several weights at once, one set per label value.

    The neighbour rows are built once; each weight becomes an entry of an
    array that is exploded, so the heavy join is not repeated per weight.
    """
    entries = F.array(*[F.struct(F.lit(k).alias("label"), w.alias("weight")) for k, w in weights])
    stacked = (rows.select("tkey", "v_h", "mean_v", F.explode(entries).alias("e"))
               .select("tkey", "v_h", "mean_v", F.col("e.label").alias(label), F.col("e.weight").alias("weight")))
    rater = F.col("v_h").isNotNull()
    sums = stacked.groupBy(label, "tkey").agg(
        F.sum(F.when(rater, F.col("weight") * (F.col("v_h") - F.col("mean_v")))).alias("ws"),
        F.sum(F.when(rater, F.abs("weight"))).alias("wn"))
    base = P.baselines(targets, None, None, stats, STANDARD)
    grid = targets.select("tkey", "actual").withColumn(
        label, F.explode(F.array(*[F.lit(k) for k, _ in weights])))
    out = (grid.join(sums, [label, "tkey"], "left").join(base, "tkey", "inner")
           .withColumn("predicted", F.when(F.coalesce("wn", F.lit(0.0)) > P.NORMALISER_FLOOR,
                                           F.col("baseline") + F.col("ws") / F.col("wn")))
           .withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual"))))
    return out


def metric_comparison(holdout: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Standard predictor error under each of the five similarity measures."""
    targets = P.holdout_targets(holdout)
    rows = _standard_raters(targets, records, ratings, stats)
    preds = _predictions_per_weight(rows, targets, stats, "metric",
                                    [(m, similarity.measure(m)) for m in similarity.METRICS])
    return _summary_per_label(preds, "metric", list(similarity.METRICS))


ALPHAS = [round(0.1 * k, 1) for k in range(11)]


def blend_alpha_search(holdout: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Holdout RMSE of alpha * jaccard + (1 - alpha) * pearson for alpha 0.0 .. 1.0; the best is chosen."""
    targets = P.holdout_targets(holdout)
    rows = _standard_raters(targets, records, ratings, stats)
    weights = [(a, similarity.blend(a, similarity.pearson())) for a in ALPHAS]
    preds = _predictions_per_weight(rows, targets, stats, "alpha", weights)
    s = _summary_per_label(preds, "alpha", ALPHAS).select("alpha", "n_predicted", "rmse")
    # Eleven rows: a global window over them is bounded by the parameter grid.
    best = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("alpha"))
    return (s.withColumn("_r", F.row_number().over(best))
            .select("alpha", "n_predicted", "rmse",
                    ((F.col("_r") == 1) & F.col("rmse").isNotNull()).alias("chosen")))


def leave_one_out(records: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Hide each rating of each user with two or more ratings in turn and predict it (standard).

    Only neighbours who rated the hidden business contribute, and those are
    exactly the co-rated rows of the user-neighbour join; so the rows of that
    join, joined to their pair's full sums with the one business removed,
    give every leave-one-out prediction without enumerating
    (rating x neighbour) combinations that cannot contribute.
    """
    users = stats.where(F.col("n") >= 2).select("user_id")
    pairs = standard_neighbors(users, records, ratings)
    cr = keep(comoments.co_rated(pairs, ratings, stats))
    sums = comoments.with_profiles(comoments.pair_sums(pairs, ratings, cr), stats)
    rows = (cr.select("user_id", "neighbor_id", "business_id", F.col("u").alias("actual"), F.col("v").alias("v_h"))
            .join(sums, ["user_id", "neighbor_id"], "inner"))
    m = comoments.exact_moments(comoments.hide_rating(rows)).withColumn("mean_v", F.col("tot_v") / F.col("cnt_v"))
    w = similarity.pearson()
    agg = (m.select("user_id", "business_id", w.alias("w"), (F.col("v_h") - F.col("mean_v")).alias("dev"))
           .groupBy("user_id", "business_id")
           .agg(F.count(F.lit(1)).alias("n_raters"), F.sum(F.col("w") * F.col("dev")).alias("ws"),
                F.sum(F.abs("w")).alias("wn")))
    targets = (ratings.join(users, "user_id", "left_semi")
               .select("user_id", "business_id", F.col("stars").alias("actual"))
               .join(stats.select("user_id", "total", "n"), "user_id", "inner"))
    mu = (F.col("total") - F.col("actual")) / (F.col("n") - 1)
    out = targets.join(agg, ["user_id", "business_id"], "left")
    predicted = F.when(F.coalesce("wn", F.lit(0.0)) > P.NORMALISER_FLOOR, mu + F.col("ws") / F.col("wn"))
    return out.select("user_id", "business_id", "actual",
                      F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters"),
                      predicted.alias("predicted"),
                      F.abs(predicted - F.col("actual")).alias("abs_error"))


NO_RATINGS = "no_ratings"
ONE_RATING = "one_rating"
NO_RATED_FRIENDS = "no_rated_friends"
NO_SHARED = "no_shared_business"
NO_RATER = "no_rater"
ZERO_WEIGHTS = "zero_weights"


def cold_start(holdout: DataFrame, records: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Known users without a standard prediction, each with the first reason that applies."""
    targets = P.holdout_targets(holdout)
    rows = P.neighbor_rows(targets, records, ratings, stats, STANDARD)
    rater = F.col("v_h").isNotNull()
    per = rows.groupBy("tkey").agg(
        F.count(F.lit(1)).alias("n_nb"),
        F.count(F.when(F.col("n_common") > 0, 1)).alias("n_shared"),
        F.count(F.when(rater, 1)).alias("n_r"),
        F.sum(F.when(rater, F.abs(similarity.pearson()))).alias("wn"))
    n_friends = records.select(
        "user_id", F.coalesce(F.size(F.array_distinct(F.array_remove(F.col("friends"), F.col("user_id")))),
                              F.lit(0)).cast("long").alias("n_friends"))
    base = (records.select("user_id").join(stats.select("user_id", "n"), "user_id", "left")
            .join(per.withColumnRenamed("tkey", "user_id"), "user_id", "left")
            .join(n_friends, "user_id", "inner"))
    n = F.coalesce("n", F.lit(0))
    reason = (F.when(n == 0, NO_RATINGS).when(n == 1, ONE_RATING)
              .when(F.coalesce("n_nb", F.lit(0)) == 0, NO_RATED_FRIENDS)
              .when(F.coalesce("n_shared", F.lit(0)) == 0, NO_SHARED)
              .when(F.coalesce("n_r", F.lit(0)) == 0, NO_RATER)
              .when(F.coalesce("wn", F.lit(0.0)) <= P.NORMALISER_FLOOR, ZERO_WEIGHTS))
    return (base.select("user_id", reason.alias("reason"), n.cast("long").alias("n_ratings"), "n_friends")
            .where(F.col("reason").isNotNull()))


def mode_disagreement(standard: DataFrame, compat: DataFrame) -> DataFrame:
    """Users predicted in both modes, with the difference and whether compat saw the hidden rating."""
    s = standard.where(F.col("predicted").isNotNull()).select("tkey", F.col("predicted").alias("standard"))
    c = compat.where(F.col("predicted").isNotNull()).select(
        "tkey", F.col("predicted").alias("compat"), (F.col("anchor_id") != F.col("tkey")).alias("self_neighbor"))
    return (s.join(c, "tkey", "inner")
            .select(F.col("tkey").alias("user_id"), "standard", "compat",
                    (F.col("compat") - F.col("standard")).alias("difference"), "self_neighbor"))


def baseline_comparison(holdout: DataFrame, ratings: DataFrame, stats: DataFrame,
                        standard: DataFrame, compat: DataFrame) -> DataFrame:
    """Holdout error of two non-social baselines beside both friend methods, on the same holdouts.

    user_mean predicts the user's mean without the hidden rating;
    business_mean predicts the mean of the business's other ratings (none
    when the user is its only rater). Shows whether friends add anything.
    """
    h = holdout.select("user_id", "business_id", "actual")
    biz = ratings.groupBy("business_id").agg(F.sum("stars").alias("bt"), F.count(F.lit(1)).alias("bn"))
    user_mean = (h.join(stats.select("user_id", "total", "n"), "user_id", "inner")
                 .select("actual", ((F.col("total") - F.col("actual")) / (F.col("n") - 1)).alias("predicted")))
    biz_mean = (h.join(biz, "business_id", "inner")
                .select("actual", F.when(F.col("bn") > 1, (F.col("bt") - F.col("actual")) / (F.col("bn") - 1))
                        .alias("predicted")))
    methods = [("user_mean", user_mean), ("business_mean", biz_mean),
               ("standard", standard.select("actual", "predicted")), ("compat", compat.select("actual", "predicted"))]
    rows = None
    for name, df in methods:
        d = df.select(F.lit(name).alias("method"), "predicted",
                      F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"))
        rows = d if rows is None else rows.unionByName(d)
    s = error_summary(rows, "method")
    return s.select("method", "n_users", "n_predicted",
                    F.when(F.col("n_predicted") > 0, F.col("rmse")).alias("rmse"),
                    F.when(F.col("n_predicted") > 0, F.col("mae")).alias("mae"))

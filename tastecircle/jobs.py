"""Named jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

data_dir holds the landed tables user_lines, reviews and target_requests as
parquet. Every job reads the whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.inputs import Inputs
from tastecircle.operators import (backtest, components, evaluate, friend_graph, intervals, item_based, latent, list_backtest,
                                   quality, recommend, similarity, sketches, suggest, triangles, trust, twins)
from tastecircle.operators import word_of_mouth as spreading
from tastecircle.operators import holdout as H
from tastecircle.operators import neighbors as N
from tastecircle.operators import predict as P
from tastecircle.operators import ratings as R
from tastecircle.operators import social as S
from tastecircle.plans import graph_export, incremental, publish, requests, results, stages
from tastecircle.session import fresh_run_dir, keep
from tastecircle.sources import tables, text_files, user_dump


_SHARED: dict | None = None


@contextmanager
def sharing_inputs():
    """Within this block, jobs over the same data folder share one set of materialised inputs.

    For running many jobs in one session over data that does not change
    meanwhile (as the command line does); outside it every job builds its own.
    """
    global _SHARED
    outer = _SHARED
    _SHARED = {} if outer is None else outer
    try:
        yield
    finally:
        _SHARED = outer


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    if _SHARED is None:
        return Inputs(spark, data_dir)
    key = (id(spark), data_dir)
    if key not in _SHARED:
        _SHARED[key] = Inputs(spark, data_dir)
    return _SHARED[key]


# ---------------------------------------------------------------- user records

def current_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per user: the latest readable line with a string user_id."""
    return _inputs(spark, data_dir).records


def rejected_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines that give no friend list, each with the first failing reason."""
    return user_dump.rejected_lines(_inputs(spark, data_dir).parsed)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed friend edges of the current records, with self and known-friend flags."""
    return S.friend_edges(_inputs(spark, data_dir).records)


# ---------------------------------------------------------------- ratings

def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with integer stars and a usable flag."""
    return R.typed_reviews(_inputs(spark, data_dir).reviews)


def joined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by authors with a current record, with the author's name."""
    i = _inputs(spark, data_dir)
    return R.joined_reviews(i.reviews, i.records)


def deduped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per known user and business; the latest review wins."""
    return _inputs(spark, data_dir).ratings


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's star total, count and mean."""
    return _inputs(spark, data_dir).stats


def rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's sparse rating vector and its text line."""
    return R.rating_vectors(_inputs(spark, data_dir).ratings)


def business_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: raters, star total and mean."""
    return R.business_rating_totals(_inputs(spark, data_dir).ratings)


# ---------------------------------------------------------------- holdout and neighbours

def holdout_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded hidden rating of every user with two or more ratings."""
    return _inputs(spark, data_dir).holdout


def training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated users' total, count and mean without the hidden rating."""
    i = _inputs(spark, data_dir)
    return H.training_stats(i.stats, i.holdout)


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known user's ego set with a has-ratings flag per member."""
    i = _inputs(spark, data_dir)
    return S.ego_networks(i.records, i.ratings)


def ego_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings of every ego member of each requested user."""
    i = _inputs(spark, data_dir)
    return S.ego_ratings(i.requests, i.records, i.ratings)


def candidate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both modes' neighbours of every evaluated user."""
    i = _inputs(spark, data_dir)
    return N.candidate_neighbors(i.holdout, i.records, i.ratings)


def _evaluated_pairs(i: Inputs) -> DataFrame:
    """Hidden-aware moments of every distinct (evaluated user, neighbour) pair of either mode."""
    pairs = N.candidate_neighbors(i.holdout, i.records, i.ratings).select("user_id", "neighbor_id").distinct()
    rows = pairs.join(i.holdout.select("user_id", "business_id", "actual"), "user_id", "inner")
    return P.hidden_pair_moments(P.with_hidden_stars(rows, i.ratings), i.ratings, i.stats)


def item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and combined business-set sizes of evaluated users and their neighbours."""
    m = _evaluated_pairs(_inputs(spark, data_dir))
    union = F.col("cnt_u") + F.col("cnt_v") - F.col("n_common")
    return m.select("user_id", "neighbor_id", F.col("cnt_u").alias("n_u"), F.col("cnt_v").alias("n_v"),
                    "n_common", union.alias("n_union"),
                    F.when(union > 0, F.col("n_common") / union).otherwise(F.lit(0.0)).alias("jaccard"))


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact integer sums behind both weights, per evaluated user and neighbour."""
    m = _evaluated_pairs(_inputs(spark, data_dir))
    return m.select("user_id", "neighbor_id", "n_common",
                    *[F.col(c).cast("long").alias(c) for c in ["num", "d1", "d2", "pu", "pv"]])


def _neighbor_weights(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rows = P.neighbor_rows(P.holdout_targets(i.holdout), i.records, i.ratings, i.stats, mode)
    return rows.select("user_id", "neighbor_id", "n_common", P.mode_weight(mode).alias("weight"))


def neighbor_weights_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of each standard neighbour, hidden rating excluded."""
    return _neighbor_weights(spark, data_dir, N.STANDARD)


def neighbor_weights_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal weight of each compat neighbour, fallback included."""
    return _neighbor_weights(spark, data_dir, N.COMPAT)


def _rater_rows(i: Inputs, mode: str, profiles: DataFrame | None = None) -> DataFrame:
    neighbors = P.target_neighbors(P.holdout_targets(i.holdout), i.records, i.ratings, mode)
    return P.with_contribution(P.rater_rows(neighbors, i.ratings, i.stats, profiles), P.mode_weight(mode))


def _shared_profiles(i: Inputs) -> DataFrame:
    """Pair sums of users and those neighbours of either mode that rated the hidden business, written once."""
    pairs = N.candidate_neighbors(i.holdout, i.records, i.ratings).select("user_id", "neighbor_id").distinct()
    rated = P.with_hidden_stars(pairs.join(i.holdout.select("user_id", "business_id"), "user_id"), i.ratings)
    return keep(P.pair_profiles(keep(rated.where(F.col("v_h").isNotNull()).select("user_id", "neighbor_id")), i.ratings, i.stats))


def holdout_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours who rated the hidden business, with deviation, weight and contribution."""
    i = _inputs(spark, data_dir)
    profiles = _shared_profiles(i)
    out = []
    for mode in (N.STANDARD, N.COMPAT):
        r = _rater_rows(i, mode, profiles)
        out.append(r.select("user_id", F.lit(mode).alias("mode"), "neighbor_id",
                            F.col("v_h").alias("stars"), F.col("mean_v").alias("neighbor_mean"),
                            "deviation", "weight", "contribution"))
    return out[0].unionByName(out[1])


def baseline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting mean of each mode's prediction, per evaluated user."""
    i = _inputs(spark, data_dir)
    t = P.holdout_targets(i.holdout)
    out = [P.baselines(t, i.records, i.ratings, i.stats, m).select(
        F.col("tkey").alias("user_id"), F.lit(m).alias("mode"), "anchor_id", "baseline")
        for m in (N.STANDARD, N.COMPAT)]
    return out[0].unionByName(out[1])


def prediction_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerator and normaliser of each mode's prediction, per evaluated user."""
    i = _inputs(spark, data_dir)
    t = P.holdout_targets(i.holdout)
    profiles = _shared_profiles(i)
    out = []
    for mode in (N.STANDARD, N.COMPAT):
        sums = P.prediction_sums(_rater_rows(i, mode, profiles), mode == N.COMPAT)
        out.append(t.join(sums, "tkey", "left").select(
            "user_id", F.lit(mode).alias("mode"),
            F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters"),
            F.coalesce("weighted_sum", F.lit(0.0)).alias("weighted_sum"),
            F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum")))
    return out[0].unionByName(out[1])


def all_user_predictions_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluated user's hidden rating predicted from friends by Pearson weights."""
    i = _inputs(spark, data_dir)
    return P.all_user_predictions(i.holdout, i.records, i.ratings, i.stats, N.STANDARD)


def all_user_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same prediction with the literal neighbour set, weight, baseline and normaliser."""
    i = _inputs(spark, data_dir)
    return P.all_user_predictions(i.holdout, i.records, i.ratings, i.stats, N.COMPAT)


# ---------------------------------------------------------------- friend graph

def _friend_similarity(i: Inputs, metric: str = similarity.PEARSON) -> DataFrame:
    return friend_graph.friend_similarity(i.records, i.ratings, i.stats, metric)


def friend_similarity_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson similarity of every rated directed friend pair on full profiles."""
    return _friend_similarity(_inputs(spark, data_dir), similarity.PEARSON)


def friend_similarity_cross_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal (mixed-mean) weight of every rated directed friend pair."""
    return _friend_similarity(_inputs(spark, data_dir), similarity.CROSS_MEAN)


def friend_similarity_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the rated-business sets of every rated directed friend pair."""
    return _friend_similarity(_inputs(spark, data_dir), similarity.JACCARD)


def friend_similarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-distance similarity over shared businesses of every rated directed friend pair."""
    return _friend_similarity(_inputs(spark, data_dir), similarity.EUCLIDEAN)


def friend_similarity_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tenth overlap plus nine tenths literal weight, per rated directed friend pair."""
    return _friend_similarity(_inputs(spark, data_dir), similarity.BLEND)


def similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend edges sharing a business, with similarity and both users' names."""
    i = _inputs(spark, data_dir)
    return friend_graph.similarity_graph(_friend_similarity(i), i.records)


def most_similar_friend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's friend with the most similar taste."""
    return friend_graph.most_similar_friend(friend_similarity_pearson(spark, data_dir))


def similar_friends_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most similar friends by full-profile Pearson similarity."""
    return friend_graph.top_similar_friends(friend_similarity_pearson(spark, data_dir), 5)


def friend_graph_cypher(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """CREATE statements for the weighted friend graph, written as text with all nodes before any edge.

    path is the text's folder, which must not exist yet; without it a new one under the shared folder is used.
    """
    i = _inputs(spark, data_dir)
    statements = keep(graph_export.cypher_statements(_friend_similarity(i), i.records))
    graph_export.write_cypher(statements, path or os.path.join(_run_dir(spark, "graph"), "cypher"))
    return statements.select("kind", "src_id", "dst_id", "statement")


def friend_recommendations_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unrated businesses friends' ratings predict highest, per user."""
    i = _inputs(spark, data_dir)
    return recommend.friend_recommendations(_friend_similarity(i), i.ratings, i.stats)


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of known users, ignoring edge direction."""
    return components.friend_components(_inputs(spark, data_dir).records)


def reciprocal_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of known users who list each other."""
    return S.reciprocal_pairs(_inputs(spark, data_dir).records)


def friend_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: repeats, self listing, unknown ids and one-way friendships."""
    return S.friend_list_quality(_inputs(spark, data_dir).records)


def friend_changes_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends added and removed between consecutive dumps of a user."""
    return S.friend_changes(_inputs(spark, data_dir).parsed)


# ---------------------------------------------------------------- requests and evaluation

def _requests(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return requests.answer_requests(i.requests, i.records, i.ratings, i.stats, i.holdout, mode)


def request_predictions_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction request answered with the standard method."""
    return _requests(spark, data_dir, N.STANDARD)


def request_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction request answered with the literal method."""
    return _requests(spark, data_dir, N.COMPAT)


def _all_predictions(i: Inputs, mode: str, profiles: DataFrame | None = None) -> DataFrame:
    return P.predict(P.holdout_targets(i.holdout), i.records, i.ratings, i.stats, mode, profiles=profiles)


def _both_modes(i: Inputs) -> tuple[DataFrame, DataFrame]:
    """Standard and compat all-user predictions sharing one written set of pair sums.

    The two modes' neighbour sets overlap almost entirely, so the co-rating
    join runs once over their union instead of once per mode.
    """
    profiles = _shared_profiles(i)
    return _all_predictions(i, N.STANDARD, profiles), _all_predictions(i, N.COMPAT, profiles)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and coverage of the all-user predictions, per mode."""
    std, cmp_ = _both_modes(_inputs(spark, data_dir))
    return evaluate.accuracy(std, N.STANDARD).unionByName(evaluate.accuracy(cmp_, N.COMPAT))


def prediction_coverage_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard coverage and error by number of usable friends."""
    return evaluate.coverage_by_degree(_all_predictions(_inputs(spark, data_dir), N.STANDARD))


def leave_one_out_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of every evaluable user hidden in turn and predicted (standard)."""
    i = _inputs(spark, data_dir)
    return evaluate.leave_one_out(i.records, i.ratings, i.stats)


def metric_accuracy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard predictor error under each similarity measure."""
    i = _inputs(spark, data_dir)
    return evaluate.metric_comparison(i.holdout, i.records, i.ratings, i.stats)


def blend_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap share of a blended similarity that minimises holdout RMSE."""
    i = _inputs(spark, data_dir)
    return evaluate.blend_alpha_search(i.holdout, i.records, i.ratings, i.stats)


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users the friend method cannot predict for, with the first reason."""
    i = _inputs(spark, data_dir)
    return evaluate.cold_start(i.holdout, i.records, i.ratings, i.stats)


def mode_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose literal and standard predictions differ."""
    return evaluate.mode_disagreement(*_both_modes(_inputs(spark, data_dir)))


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows counted by what becomes of them on the way to ratings."""
    i = _inputs(spark, data_dir)
    return quality.review_quality_report(i.reviews, i.records)


# ---------------------------------------------------------------- sketches

def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per business."""
    return sketches.approx_distinct_raters(_inputs(spark, data_dir).reviews)


def approx_stars_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile stars per business."""
    return sketches.approx_stars_quantiles(_inputs(spark, data_dir).ratings)


def approx_friend_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-k sketch estimate of each rated friend pair's Jaccard index."""
    i = _inputs(spark, data_dir)
    return sketches.approx_friend_jaccard(friend_graph.rated_friend_pairs(i.records, i.ratings), i.ratings)


# ---------------------------------------------------------------- file stages and round trips

def _run_dir(spark: SparkSession, label: str) -> str:
    return fresh_run_dir(spark, label)


def stage_join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: joined reviews written as tab-separated text."""
    run = _run_dir(spark, "stages")
    stages.start_run(spark, run)
    return stages.stage_join_reviews(_inputs(spark, data_dir), run)


def stage_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: friend lists as id, tab, JSON array; rejected lines written beside."""
    run = _run_dir(spark, "stages")
    stages.start_run(spark, run)
    return stages.stage_friend_lists(_inputs(spark, data_dir), run)


def stage_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three for every requested user, after stages one and two."""
    run = _run_dir(spark, "stages")
    stages.start_run(spark, run)
    i = _inputs(spark, data_dir)
    stages.stage_join_reviews(i, run)
    stages.stage_friend_lists(i, run)
    return stages.stage_rating_vectors(i, run)


def stage_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four stages for every requested user; the literal report rows."""
    return stages.run_all_stages(spark, data_dir, _run_dir(spark, "stages"), N.COMPAT)


def parse_friend_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend-list text written by stage two, read back into edges."""
    run = _run_dir(spark, "friend-lists")
    stages.start_run(spark, run)
    stages.stage_friend_lists(_inputs(spark, data_dir), run)
    return text_files.parse_friend_lists(text_files.read_lines(spark, os.path.join(run, stages.FRIENDS)))


def parse_rating_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-vector text, written ordered by user, read back into ratings."""
    path = _run_dir(spark, "rating-vectors")
    text_files.write_lines(rating_vectors(spark, data_dir), "line", path, order_by=["user_id"])
    return text_files.parse_rating_vectors(text_files.read_lines(spark, path))


def parse_joined_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one's tab-separated text read back into (user_id, stars, business_id) rows."""
    run = _run_dir(spark, "joined")
    stages.start_run(spark, run)
    stages.stage_join_reviews(_inputs(spark, data_dir), run)
    return text_files.parse_joined_reviews(text_files.read_lines(spark, os.path.join(run, stages.JOINED)))


def latent_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same holdouts predicted by alternating least squares, beside the friend method's predictions."""
    i = _inputs(spark, data_dir)
    friend = P.all_user_predictions(i.holdout, i.records, i.ratings, i.stats, N.STANDARD)
    return latent.latent_factor_predictions(i.ratings, i.holdout, friend)


def baseline_vs_friend_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of user-mean and business-mean baselines next to both friend methods."""
    i = _inputs(spark, data_dir)
    std, cmp_ = _both_modes(i)
    return evaluate.baseline_comparison(i.holdout, i.ratings, i.stats, std, cmp_)


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same holdouts predicted from the user's own ratings of similar businesses, without friends."""
    i = _inputs(spark, data_dir)
    return item_based.item_based_predictions(i.holdout, i.ratings, i.stats)


def time_ordered_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest rating predicted from friends using only reviews written before it."""
    i = _inputs(spark, data_dir)
    return backtest.time_ordered_backtest(R.joined_reviews(i.reviews, i.records), i.records)


def friend_suggestions_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten friends of friends for every user, by number of common friends, with how alike their tastes are."""
    i = _inputs(spark, data_dir)
    return suggest.friend_suggestions(i.records, i.ratings, i.stats)


def taste_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raters most like each user among those the user hasn't befriended."""
    i = _inputs(spark, data_dir)
    return twins.taste_twins(i.records, i.ratings)


def word_of_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: how many visitors came after, and how many before, someone they list as a friend."""
    i = _inputs(spark, data_dir)
    return spreading.word_of_mouth(R.joined_reviews(i.reviews, i.records), i.records)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: links, triangles and the share of the user's friends that are friends with each other."""
    return triangles.friend_triangles(_inputs(spark, data_dir).records)


def trusted_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose ratings each user can trust, friends or not, by walks over the weighted friend graph."""
    i = _inputs(spark, data_dir)
    return trust.trusted_raters(_friend_similarity(i), S.plain_edges(i.records))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation lists from past ratings against what users reviewed next, beside the most rated businesses."""
    i = _inputs(spark, data_dir)
    return list_backtest.recommendation_backtest(R.joined_reviews(i.reviews, i.records), i.records)


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much the standard prediction beats its rivals, with 95% intervals from resampled users."""
    i, numbers = _inputs(spark, data_dir).by_number()
    # Users are drawn by a hash of their ids.
    standard, literal = (numbers.with_ids(p.select("user_id", "actual", "predicted", "baseline"), "user_id") for p in _both_modes(i))
    standard = keep(standard)
    item_based_rows = item_based.item_based_predictions(i.holdout, i.ratings, i.stats).select("user_id", "predicted")
    rivals = {
        "compat": literal.select("user_id", "predicted"),
        "item_based": numbers.with_ids(item_based_rows, "user_id"),
        "user_mean": standard.select("user_id", F.col("baseline").alias("predicted")),
    }
    return intervals.error_gaps(standard.select("user_id", "actual", "predicted"), rivals)


# ---------------------------------------------------------------- everything at once

def refreshed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six tables that make up a full set of results, built from one set of inputs."""
    i = Inputs(spark, data_dir)
    return {
        "current_user_records": i.records,
        "rejected_user_lines": user_dump.rejected_lines(i.parsed),
        "deduped_ratings": i.ratings,
        **results.friend_results(i.records, i.records, i.ratings, i.stats, i.holdout),
    }


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all results from the raw tables and publish them together; returns the size of each.

    root is the folder where results are published (see plans.publish); readers keep the previous set until the whole new
    one is there. Without it a new folder under the shared one is used.
    """
    root = root or _run_dir(spark, "refresh")
    refreshed = refreshed_tables(spark, data_dir)
    folder = publish.publish(spark, root, refreshed)
    user_column = {"rejected_user_lines": F.lit(None), "similarity_graph": F.col("src_id")}
    users = lambda name: F.countDistinct(user_column.get(name, F.col("user_id")))
    sizes = [spark.read.parquet(os.path.join(folder, name)).agg(F.count(F.lit(1)).alias("n_rows"), users(name).alias("n_users"))
             .select(F.lit(name).alias("output"), "n_rows",
                     F.when(F.lit(name != "rejected_user_lines"), F.col("n_users")).alias("n_users")) for name in refreshed]
    return reduce(DataFrame.unionByName, sizes)


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply later dump files to the published results; returns the links, predictions and recommendations that changed.

    Files applied before are skipped. Where nothing is published under root yet, the full set is built first.
    """
    root = root or _run_dir(spark, "refresh")
    if publish.current_run(spark, root) is None:
        publish.publish(spark, root, refreshed_tables(spark, data_dir))
    return incremental.apply_dump_files(spark, root, tables.user_dump_updates(spark, data_dir), tables.reviews(spark, data_dir))

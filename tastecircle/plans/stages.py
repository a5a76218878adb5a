"""The four-stage file job: join reviews, friend lists, rating vectors, similarity report.

Each stage writes text to its own folder under one run location and the next
stage reads that text back. The run location must not exist yet; a rerun
after a stop uses a fresh one. All requested users run together in one plan
per stage; a single user is the one-target case and gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.functions.formatting import fixed_or_null
from tastecircle.inputs import Inputs, keep
from tastecircle.operators import holdout as H
from tastecircle.operators import neighbors as N
from tastecircle.operators import predict as P
from tastecircle.operators import ratings as R
from tastecircle.operators import social as S
from tastecircle.operators.numbered_ids import numbered
from tastecircle.sources import text_files, user_dump

JOINED = "1-joined-reviews"
FRIENDS = "2-friend-lists"
REJECTED = "2-rejected-lines"
VECTORS = "3-rating-vectors"
REPORT = "4-report"

SIMILARITY = "similarity"
PREDICTION = "prediction"
ERROR = "error"
REPORT_PLACES = 6


def start_run(spark: SparkSession, run_dir: str) -> None:
    """Refuse a run location that already exists."""
    if text_files.path_exists(spark, run_dir):
        raise FileExistsError(f"output location already exists: {run_dir}")


# ------------------------------------------------------------------ stage 1

def join_reviews(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Reviews by known users with the author's name and the tab-separated line."""
    j = R.joined_reviews(reviews, records)
    return j.select("user_id", "stars", "business_id", "name",
                    text_files.joined_review_line(j).alias("line"))


def stage_join_reviews(inputs: Inputs, run_dir: str) -> DataFrame:
    """Read users and reviews with declared schemas and write the joined lines as text."""
    out = keep(join_reviews(inputs.reviews, inputs.records))
    text_files.write_lines(out, "line", os.path.join(run_dir, JOINED))
    return out


# ------------------------------------------------------------------ stage 2

def friend_lists(records: DataFrame) -> DataFrame:
    """(user_id, n_friends, line) for records with a friend list, empty lists included."""
    r = records.where(F.col("friends").isNotNull())
    return r.select("user_id", F.size("friends").alias("n_friends"), text_files.friend_list_line().alias("line"))


def stage_friend_lists(inputs: Inputs, run_dir: str) -> DataFrame:
    """Parse the dump lines, write friend lists ordered by user_id and the rejected lines beside."""
    out = keep(friend_lists(inputs.records))
    text_files.write_lines(out, "line", os.path.join(run_dir, FRIENDS), order_by=["user_id"])
    (user_dump.rejected_lines(inputs.parsed).write.mode("errorifexists")
     .json(os.path.join(run_dir, REJECTED)))
    return out


# ------------------------------------------------------------------ stage 3

def read_friend_records(spark: SparkSession, run_dir: str) -> DataFrame:
    """The friend lists written by stage two, read back once and kept for the joins that follow."""
    return keep(text_files.parse_friend_list_records(text_files.read_lines(spark, os.path.join(run_dir, FRIENDS))))


def target_vectors(targets: DataFrame, records: DataFrame, ratings: DataFrame) -> DataFrame:
    """(target_id, user_id, line): vectors of each target's rated ego members."""
    members = keep(S.ego_members(targets, records))
    vectors = R.rating_vectors(S.of_members(ratings, members)).select("user_id", "line")
    return (members.join(vectors.withColumnRenamed("user_id", "member_id"), "member_id", "inner")
            .select("target_id", F.col("member_id").alias("user_id"), "line"))


def stage_rating_vectors(inputs: Inputs, run_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Rating vectors of every requested user and their friends, written per target.

    The friend lists and joined reviews are read back from the earlier
    stages' text. The joined text carries no review date, so the stars of each
    (user, business) pair it lists are taken from the deduplicated ratings,
    where the latest review wins.
    """
    spark = inputs.spark
    if targets is None:
        targets = inputs.requests.select("user_id")
    records = read_friend_records(spark, run_dir)
    joined = text_files.parse_joined_reviews(text_files.read_lines(spark, os.path.join(run_dir, JOINED)))
    ratings = inputs.ratings.join(joined.select("user_id", "business_id").distinct(),
                                  ["user_id", "business_id"], "left_semi")
    out = keep(target_vectors(targets, records, ratings))
    text_files.write_lines(out.withColumn("value", text_files.target_vector_line()), "value",
                           os.path.join(run_dir, VECTORS), order_by=["target_id", "user_id"])
    return out


# ------------------------------------------------------------------ stage 4

def report_rows(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Similarity, prediction and error rows with the printed lines (six decimals, NULL as null)."""
    sim = weights.select(
        F.col("user_id").alias("target_id"), F.lit(SIMILARITY).alias("kind"), "neighbor_id",
        F.col("weight").alias("value"),
        F.concat(F.lit("("), F.col("user_id"), F.lit(","), F.col("neighbor_id"), F.lit(","),
                 fixed_or_null(F.col("weight"), REPORT_PLACES), F.lit(")")).alias("line"))
    pred = predictions.select(
        F.col("user_id").alias("target_id"), F.lit(PREDICTION).alias("kind"),
        F.lit(None).cast("string").alias("neighbor_id"), F.col("predicted").alias("value"),
        F.concat(F.col("user_id"), F.lit(" -> "), F.col("business_id"), F.lit(":"),
                 F.col("actual").cast("string"), F.lit(":"),
                 fixed_or_null(F.col("predicted"), REPORT_PLACES)).alias("line"))
    err = predictions.select(
        F.col("user_id").alias("target_id"), F.lit(ERROR).alias("kind"),
        F.lit(None).cast("string").alias("neighbor_id"), F.col("abs_error").alias("value"),
        F.concat(F.lit("RMSE ------->"), fixed_or_null(F.col("abs_error"), REPORT_PLACES)).alias("line"))
    return sim.unionByName(pred).unionByName(err)


def similarity_report(targets: DataFrame, records: DataFrame, ratings: DataFrame, mode: str) -> DataFrame:
    """Report rows for the targets that have a holdout, computed in the given mode."""
    holdout = H.holdout_picks(ratings).join(targets.select("user_id").distinct(), "user_id", "left_semi")
    numbers = numbered(records, ratings)
    records, ratings = numbers.records, numbers.ratings
    stats = keep(R.user_rating_stats(ratings))
    t = P.holdout_targets(keep(numbers.with_numbers(holdout)))
    rows = keep(P.with_contribution(P.neighbor_rows(t, records, ratings, stats, mode), P.mode_weight(mode)))
    preds = P.finish(t, P.prediction_sums(rows, mode == N.COMPAT), P.baselines(t, records, ratings, stats, mode),
                     mode == N.COMPAT)
    return report_rows(numbers.with_ids(preds, "user_id", "business_id"),
                       numbers.with_ids(rows.select("user_id", "neighbor_id", "weight"), "user_id", "neighbor_id"))


def stage_similarity_report(inputs: Inputs, run_dir: str, mode: str = N.COMPAT,
                            targets: DataFrame | None = None) -> DataFrame:
    """Read the rating vectors and friend lists back and write the printed report lines."""
    spark = inputs.spark
    if targets is None:
        targets = inputs.requests.select("user_id")
    vec = text_files.parse_target_vectors(text_files.read_lines(spark, os.path.join(run_dir, VECTORS)))
    ratings = keep(vec.select("user_id", "business_id", "stars").distinct())
    records = read_friend_records(spark, run_dir)
    out = keep(similarity_report(targets, records, ratings, mode))
    text_files.write_lines(out, "line", os.path.join(run_dir, REPORT), order_by=["target_id", "kind", "neighbor_id"])
    return out


def run_all_stages(spark: SparkSession, data_dir: str, run_dir: str, mode: str = N.COMPAT,
                   targets: DataFrame | None = None) -> DataFrame:
    """Run the four stages in order into a fresh run location; returns the report rows."""
    start_run(spark, run_dir)
    inputs = Inputs(spark, data_dir)
    stage_join_reviews(inputs, run_dir)
    stage_friend_lists(inputs, run_dir)
    stage_rating_vectors(inputs, run_dir, targets)
    return stage_similarity_report(inputs, run_dir, mode, targets)


def user_run(spark: SparkSession, data_dir: str, run_dir: str, target: str, mode: str = N.COMPAT) -> DataFrame:
    """All four stages for one user id; the report rows for that user (none without a holdout)."""
    targets = spark.createDataFrame([(target,)], "user_id string")
    return run_all_stages(spark, data_dir, run_dir, mode, targets)


def run_from_raw_files(spark: SparkSession, users_path: str, reviews_path: str, run_dir: str,
                       targets: DataFrame, mode: str = N.COMPAT) -> DataFrame:
    """All four stages from raw user and review JSON-lines files, for the given target users."""
    from tastecircle.sources import raw_files
    start_run(spark, run_dir)
    inputs = Inputs.from_frames(spark, raw_files.read_user_dump_files(spark, users_path),
                                raw_files.read_review_files(spark, reviews_path))
    stage_join_reviews(inputs, run_dir)
    stage_friend_lists(inputs, run_dir)
    stage_rating_vectors(inputs, run_dir, targets)
    return stage_similarity_report(inputs, run_dir, mode, targets)

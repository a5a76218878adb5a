"""The similarity-weighted friend graph over full rating profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators import comoments, similarity
from tastecircle.operators.packed_ratings import Packed
from tastecircle.operators.social import plain_edges, raters


def rated_friend_pairs(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listed friend pairs (user_id, neighbor_id), not self, where both have ratings."""
    rated = raters(ratings)
    return (plain_edges(records.join(rated, "user_id", "left_semi"))
            .join(rated.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
            .select("user_id", F.col("friend_id").alias("neighbor_id")))


def pair_similarity(pairs: DataFrame, ratings: DataFrame, stats: DataFrame, weight: Column | str,
                    packed: Packed | None = None) -> DataFrame:
    """(user_id, friend_id, n_common, similarity) of distinct pairs of raters on full profiles, nothing hidden."""
    w = similarity.measure(weight) if isinstance(weight, str) else weight
    sums = comoments.pair_sums(pairs, ratings, None, stats, packed)
    return comoments.exact_moments(sums).select(
        "user_id", F.col("neighbor_id").alias("friend_id"), "n_common", w.alias("similarity"))


def friend_similarity(records: DataFrame, ratings: DataFrame, stats: DataFrame,
                      weight: Column | str, packed: Packed | None = None) -> DataFrame:
    """(user_id, friend_id, n_common, similarity) of every rated friend pair for one measure."""
    return pair_similarity(rated_friend_pairs(records, ratings), ratings, stats, weight, packed)


def similarity_graph(pearson: DataFrame, records: DataFrame) -> DataFrame:
    """Edges that share at least one business, labelled with both users' names."""
    names = records.select("user_id", "name")
    src = names.select(F.col("user_id").alias("src_id"), F.col("name").alias("src_name"))
    dst = names.select(F.col("user_id").alias("dst_id"), F.col("name").alias("dst_name"))
    edges = (pearson.where(F.col("n_common") >= 1)
             .select(F.col("user_id").alias("src_id"), F.col("friend_id").alias("dst_id"),
                     "n_common", "similarity"))
    return (edges.join(src, "src_id", "left").join(dst, "dst_id", "left")
            .select("src_id", "src_name", "dst_id", "dst_name", "n_common", "similarity"))


def most_similar_friend(pearson: DataFrame) -> DataFrame:
    """Per user the friend with the highest similarity; ties to more shared, then smaller id.

    A grouped min over (-similarity, -n_common, friend_id) instead of a
    window, so partial aggregation keeps one candidate per user and task even
    for users with very many friends.
    """
    best = F.min(F.struct((-F.col("similarity") + F.lit(0.0)).alias("neg_sim"),
                          (-F.col("n_common")).alias("neg_common"), F.col("friend_id")))
    return (pearson.where(F.col("n_common") >= 1).groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.friend_id").alias("friend_id"),
                    (-F.col("b.neg_sim") + F.lit(0.0)).alias("similarity"),
                    (-F.col("b.neg_common")).alias("n_common")))


def top_similar_friends(pearson: DataFrame, k: int) -> DataFrame:
    """Per user the k friends with the highest similarity (ties: more shared businesses, then smaller id).

    Only pairs sharing a business count. The filter on row_number is applied
    per task before the shuffle as well, so hubs send at most k rows per task.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("similarity").desc(), F.col("n_common").desc(),
                                                  F.col("friend_id"))
    return (pearson.where(F.col("n_common") >= 1)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "friend_id", "similarity", "n_common"))

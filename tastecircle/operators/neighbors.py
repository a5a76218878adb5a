"""Which users each evaluated user is compared against, in both modes.

standard: the user's listed friends, not itself, that have ratings.
compat: the literal neighbour set. The ego set is the user plus its friends,
keeping members with ratings; its smallest id (the anchor) is dropped, so a
user that is not the anchor becomes its own neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators.social import plain_edges, raters

STANDARD = "standard"
COMPAT = "compat"


def standard_neighbors(users: DataFrame, records: DataFrame, ratings: DataFrame, *also: str) -> DataFrame:
    """(user_id, also, neighbor_id) for the given users: friends other than self with ratings, and further columns of users."""
    edges = plain_edges(records.join(users.select("user_id", *also).distinct(), "user_id", "inner"), *also)
    rated = raters(ratings).select(F.col("user_id").alias("friend_id"))
    return (edges.join(rated, "friend_id", "left_semi")
            .select("user_id", *also, F.col("friend_id").alias("neighbor_id")))


def rated_ego_members(users: DataFrame, records: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user_id, member_id): the user and its friends, keeping members with ratings."""
    u = users.select("user_id").distinct()
    selves = u.select("user_id", F.col("user_id").alias("member_id"))
    friends = (plain_edges(records.join(u, "user_id", "left_semi"))
               .select("user_id", F.col("friend_id").alias("member_id")))
    rated = raters(ratings).select(F.col("user_id").alias("member_id"))
    return selves.unionByName(friends).join(rated, "member_id", "left_semi")


def anchors(members: DataFrame) -> DataFrame:
    """(user_id, anchor_id): the smallest member id in byte order."""
    return members.groupBy("user_id").agg(F.min("member_id").alias("anchor_id"))


def compat_neighbors(users: DataFrame, records: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user_id, neighbor_id, anchor_id): rated ego members except the anchor."""
    members = rated_ego_members(users, records, ratings)
    a = anchors(members)
    return (members.join(a, "user_id", "inner")
            .where(F.col("member_id") != F.col("anchor_id"))
            .select("user_id", F.col("member_id").alias("neighbor_id"), "anchor_id"))


def candidate_neighbors(users: DataFrame, records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Both modes' neighbours of the given users, with the anchor on compat rows."""
    std = standard_neighbors(users, records, ratings).select(
        "user_id", F.lit(STANDARD).alias("mode"), "neighbor_id",
        F.lit(None).cast("string").alias("anchor_id"))
    cmp_ = compat_neighbors(users, records, ratings).select(
        "user_id", F.lit(COMPAT).alias("mode"), "neighbor_id", "anchor_id")
    return std.unionByName(cmp_)

"""The friend graph: edges from current records, ego sets and graph summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators.skew import spread_join
from tastecircle.session import keep

# Ids of 22 characters each: about 50 MB at most.
MAX_BROADCAST_IDS = 1_000_000


def friend_edges(records: DataFrame) -> DataFrame:
    """Directed edges (user_id, friend_id) as listed, one per distinct pair, with flags.

    Each user has one current record, so de-duplicating inside the array
    (array_distinct before explode) makes the pairs distinct without a
    shuffle. friend_known comes from a left join to the record ids.
    """
    edges = (records.where(F.col("friends").isNotNull())
             .select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")))
    known = records.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("friend_known"))
    return (edges.join(known, "friend_id", "left")
            .select("user_id", "friend_id",
                    (F.col("user_id") == F.col("friend_id")).alias("is_self"),
                    F.coalesce("friend_known", F.lit(False)).alias("friend_known")))


def plain_edges(records: DataFrame, *also: str) -> DataFrame:
    """(user_id, also, friend_id) without self-edges; no flags, so no join is needed.

    Whatever concerns only the user is best joined or filtered on the records, which have one row per user.
    """
    return (records.where(F.col("friends").isNotNull())
            .select("user_id", *also, F.explode(F.array_distinct("friends")).alias("friend_id"))
            .where(F.col("user_id") != F.col("friend_id")))


def raters(ratings: DataFrame) -> DataFrame:
    """Distinct ids of users with at least one rating."""
    return ratings.select("user_id").distinct()


def ego_networks(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every known user's ego set: itself plus each distinct listed friend other than itself."""
    selves = records.select("user_id", F.col("user_id").alias("member_id"),
                            F.lit(True).alias("is_self"))
    friends = plain_edges(records).select("user_id", F.col("friend_id").alias("member_id"),
                                          F.lit(False).alias("is_self"))
    rated = raters(ratings).select(F.col("user_id").alias("member_id"),
                                   F.lit(True).alias("has_ratings"))
    return (selves.unionByName(friends).join(rated, "member_id", "left")
            .select("user_id", "member_id", "is_self",
                    F.coalesce("has_ratings", F.lit(False)).alias("has_ratings")))


def ego_members(targets: DataFrame, records: DataFrame) -> DataFrame:
    """(target_id, member_id) for distinct targets: the target plus its listed friends."""
    t = targets.select(F.col("user_id").alias("target_id")).distinct()
    selves = t.select("target_id", F.col("target_id").alias("member_id"))
    edges = plain_edges(records)
    friends = (t.join(edges, t["target_id"] == edges["user_id"], "inner")
               .select("target_id", F.col("friend_id").alias("member_id")))
    return selves.unionByName(friends)


def of_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose user_id is a member_id of members.

    For a few targets the ids are few and sent to every task, so that rows, usually the largest table, is cut
    down where it is read; longer lists of ids are joined by shuffle.
    """
    ids = keep(members.select(F.col("member_id").alias("user_id")).distinct())
    return rows.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "user_id", "left_semi")


def ego_ratings(targets: DataFrame, records: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ratings of every member of each requested user's ego set."""
    members = keep(ego_members(targets, records))
    r = of_members(ratings, members).select(F.col("user_id").alias("member_id"), "business_id", "stars")
    # A member in many ego sets with many ratings is split across tasks.
    return spread_join(members, r, "member_id", ["target_id"]).select(
        "target_id", "member_id", "business_id", "stars")


def reciprocal_pairs(records: DataFrame) -> DataFrame:
    """Unordered pairs of distinct known users who list each other.

    Edges are joined to their reverses on the pair itself, so no single key is
    hot; the smaller id comes first.
    """
    ids = records.select("user_id")
    edges = plain_edges(records)
    known_edges = (edges.join(ids.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi"))
    forward = known_edges.where(F.col("user_id") < F.col("friend_id"))
    backward = known_edges.where(F.col("user_id") > F.col("friend_id")).select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return (forward.join(backward, ["user_id", "friend_id"], "inner")
            .select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b")))


def friend_list_quality(records: DataFrame) -> DataFrame:
    """Per user with a friend list: length, distinct ids, self listing, unknown ids, one-way friends."""
    listed = records.where(F.col("friends").isNotNull()).select(
        "user_id",
        F.size("friends").alias("n_listed"),
        F.size(F.array_distinct("friends")).cast("long").alias("n_distinct"),
        F.array_contains("friends", F.col("user_id")).alias("has_self"))
    edges = plain_edges(records)
    known = records.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known"))
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"),
                        F.lit(True).alias("lists_back"))
    flagged = (edges.join(known, "friend_id", "left")
               .join(back, ["user_id", "friend_id"], "left"))
    counts = flagged.groupBy("user_id").agg(
        F.count(F.when(F.col("known").isNull(), 1)).alias("n_unknown"),
        F.count(F.when(F.col("known") & F.col("lists_back").isNull(), 1)).alias("n_one_way"))
    return (listed.join(counts, "user_id", "left")
            .select("user_id", "n_listed", "n_distinct", "has_self",
                    F.coalesce("n_unknown", F.lit(0)).cast("long").alias("n_unknown"),
                    F.coalesce("n_one_way", F.lit(0)).cast("long").alias("n_one_way")))


def friend_changes(parsed: DataFrame) -> DataFrame:
    """Friends added and removed between consecutive dumps of the same user.

    Per user and file the last accepted line stands for that dump. A user
    appears in a handful of dump files, so ordering files inside a user is a
    small per-key window.
    """
    accepted = parsed.where(F.col("reason").isNull())
    per_file = (accepted.groupBy("user_id", "source_file")
                .agg(F.max(F.struct("line_number", "friends")).alias("r"))
                .select("user_id", "source_file", F.array_distinct("r.friends").alias("friends")))
    w = Window.partitionBy("user_id").orderBy("source_file")
    steps = (per_file
             .withColumn("from_file", F.lag("source_file").over(w))
             .withColumn("before", F.lag("friends").over(w))
             .where(F.col("from_file").isNotNull()))
    added = steps.select("user_id", "from_file", F.col("source_file").alias("to_file"),
                         F.explode(F.array_except("friends", "before")).alias("friend_id"),
                         F.lit("added").alias("change"))
    removed = steps.select("user_id", "from_file", F.col("source_file").alias("to_file"),
                           F.explode(F.array_except("before", "friends")).alias("friend_id"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)

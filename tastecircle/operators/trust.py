"""Whose ratings a user can trust beyond direct friends: random walks with restart on the weighted friend graph.

A walk from u follows friendships in proportion to similarity and returns to u with a fixed probability at each step,
and always where no friendship leads on. The trust of v is the share of steps that the walk spends at v.

The shares are computed backwards, for all users at once. Each v starts with one unit at itself. A unit at x is worth a
visit to v for a walk that is at x, and passes on to those who may step to x. Amounts below a limit stay where they are.
What is left over then changes no share by more than that limit, whatever the size of the graph, and no user is sent more
than a bounded number of rows. Forward walks from hubs would have to follow thousands of friends for each user.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.session import keep, scratch_folder

RESTART = 0.15
MIN_TRUST = 0.01
# Largest amounts that are not passed on: for the visits to one user, and for the length of a walk.
VISIT_LIMIT, LENGTH_LIMIT = 6e-4, 0.01
# A user whom more than this many others may step to is dealt to several tasks.
LINKS_PER_TASK = 20_000
# Stands for the whole walk where a rater's number is expected.
WALK = -1


def walk_steps(pearson: DataFrame, restart: float = RESTART) -> DataFrame:
    """(user_id, friend_id, chance) of each step that follows a friendship; friends without positive similarity are left out."""
    alike = pearson.where(F.col("similarity") > 1e-9).select("user_id", "friend_id", "similarity")
    total = alike.groupBy("user_id").agg(F.sum("similarity").alias("total"))
    return alike.join(total, "user_id", "inner").select(
        "user_id", "friend_id", ((1 - restart) * F.col("similarity") / F.col("total")).alias("chance"))


def numbered_steps(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names, steps): a number for each user, as (user_id, k), and the steps between the numbers."""
    names = keep(sorted_index(steps.select("user_id").union(steps.select("friend_id")).distinct(), "user_id")
                 .select("user_id", F.col("k").cast("int").alias("k")))
    return names, (steps.join(names.toDF("user_id", "user"), "user_id").join(names.toDF("friend_id", "friend"), "friend_id")
                   .select("user", "friend", "chance"))


def expected_visits(users: DataFrame, steps: DataFrame, visit_limit: float = VISIT_LIMIT, length_limit: float = LENGTH_LIMIT) -> DataFrame:
    """(user, rater, visits) for numbered users: visits to the rater on a walk from the user until it returns.

    Rows of the rater WALK hold the length of the whole walk. Visits fall short of the true ones by at most visit_limit times
    that length, and lengths by at most the share length_limit.

    Most amounts end up small and are never passed on. Each is written once, where it arises. Only when nothing large is on
    its way are small ones added up, and only for users and raters that received something since the last time. What is
    passed on from such a sum is entered with a minus, so that the written amounts always add up to what waits.
    """
    spark = steps.sparkSession
    steps = steps.withColumn("salt", F.pmod(F.xxhash64("user"), F.lit(1 << 20)))
    groups = keep(steps.groupBy("friend").agg(F.ceil(F.count(F.lit(1)) / LINKS_PER_TASK).cast("int").alias("groups")).where("groups > 1"))
    dealt = keep(steps.join(groups, "friend", "left").select(
        "friend", "user", "chance", F.when(F.col("groups").isNull(), 0).otherwise(F.col("salt") % F.col("groups")).cast("int").alias("part")))

    crowded = not groups.isEmpty()

    limit = F.when(F.col("rater") == WALK, length_limit).otherwise(visit_limit)
    added = lambda df: df.groupBy("user", "rater").agg(F.sum("amount").alias("amount"))

    with scratch_folder(spark, "visits") as folder:
        def read(*names: str) -> DataFrame:
            return spark.read.schema("user int, rater int, amount double").parquet(*[os.path.join(folder, n) for n in names])

        def written(df: DataFrame, names: list[str]) -> DataFrame:
            """The large ones of the amounts, all of which are written to a new folder whose name is added to the list."""
            names.append(f"{len(arrivals) + len(sums)}")
            df.write.parquet(os.path.join(folder, names[-1]))
            return read(names[-1]).where(F.col("amount") >= limit)

        arrivals, sums, checked = [], [], 0
        large = written(users.select(F.col("k").alias("user"), F.explode(F.array("k", F.lit(WALK))).alias("rater"), F.lit(1.0).alias("amount")), arrivals)
        while True:
            if large.isEmpty():
                if checked == len(arrivals):
                    break
                small = read(*arrivals).where(F.col("amount") < limit)
                if checked:
                    touched = read(*arrivals[checked:]).where(F.col("amount") < limit).select("user", "rater").distinct()
                    small = small.union(read(*sums).withColumn("amount", -F.col("amount"))).join(touched, ["user", "rater"], "left_semi")
                checked = len(arrivals)
                large = written(added(small).where(F.col("amount") >= limit), sums)
                continue
            copies = large.withColumnRenamed("user", "friend")
            if crowded:
                copies = copies.join(groups, "friend", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("groups", F.lit(1)) - 1)))
            large = written(added(copies.join(dealt, ["friend", "part"] if crowded else "friend", "inner").select(
                "user", "rater", (F.col("amount") * F.col("chance")).alias("amount"))), arrivals)
        return keep(added(read(*arrivals, *sums).where(F.col("amount") >= limit)).withColumnRenamed("amount", "visits"))


def trusted_raters(pearson: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, rater_id, trust, is_friend) for everyone at whom a user's walk spends at least MIN_TRUST of its steps.

    Half of what visits and lengths may fall short by is added to them, which keeps trust within 5% of the exact share. Users without a friend of positive similarity have no rows.
    """
    names, steps = numbered_steps(walk_steps(pearson))
    visits = expected_visits(names, keep(steps))
    length = visits.where(F.col("rater") == WALK).select("user", (F.col("visits") * (1 + LENGTH_LIMIT / 2)).alias("length"))
    trust = (visits.where((F.col("rater") != WALK) & (F.col("rater") != F.col("user"))).join(length, "user", "inner")
             .withColumn("trust", F.col("visits") / F.col("length") + VISIT_LIMIT / 2).where(F.col("trust") >= MIN_TRUST)
             .join(names.toDF("user_id", "user"), "user").join(names.toDF("rater_id", "rater"), "rater"))
    friends = edges.select("user_id", F.col("friend_id").alias("rater_id"), F.lit(True).alias("listed"))
    return trust.join(friends, ["user_id", "rater_id"], "left").select(
        "user_id", "rater_id", "trust", F.col("listed").isNotNull().alias("is_friend"))

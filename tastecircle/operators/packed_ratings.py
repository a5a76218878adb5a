"""Ratings packed into one row per user, for joins that send a user's ratings to many others.

Sent one by one, every rating carries the ids of both users and of the business. Packed, a user's ratings are two arrays
of small numbers, and they come apart only in the task that adds them up.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.session import keep

# Ratings that one task takes apart, about; a receiver of more is dealt to several.
RATINGS_PER_TASK = 1 << 22


def business_numbers(ratings: DataFrame) -> DataFrame:
    """(business_id, item): every rated business with a number; numbers follow the order of the ids."""
    return keep(sorted_index(ratings.select("business_id").distinct(), "business_id").select("business_id", F.col("k").cast("int").alias("item")))


def packed_ratings(ratings: DataFrame, numbers: DataFrame) -> DataFrame:
    """(user_id, items, stars): each rater's ratings as two arrays in the same order."""
    rated = ratings.select("user_id", "business_id", "stars").join(numbers, "business_id")
    return keep(rated.groupBy("user_id").agg(F.collect_list(F.struct("item", "stars")).alias("r"))
                .select("user_id", F.col("r.item").alias("items"), F.col("r.stars").alias("stars")))


class Packed(NamedTuple):
    """Ratings packed once for several comparisons: the businesses' numbers and each rater's packed ratings."""

    numbers: DataFrame
    users: DataFrame


def pack(ratings: DataFrame) -> Packed:
    numbers = business_numbers(ratings)
    return Packed(numbers, packed_ratings(ratings, numbers))


def unpacked_at(sent: DataFrame, loads: DataFrame, packed: DataFrame, receiver: str, sender: str | None = None) -> DataFrame:
    """The ratings sent to each receiver beside the receiver's own, one per row, with columns part, item and stars.

    sent holds items and stars for a receiver, and any other columns, which are NULL on the receiver's own ratings; loads
    has how many ratings each receiver is sent. A receiver of very many is dealt to several parts: by item, or where a
    sender column is named by sender, each with all own ratings. All rows of one receiver and part are in one task, so that
    grouping by these and others needs no further shuffle.
    """
    loads = keep(loads.toDF(receiver, "load"))
    tasks = (loads.agg(F.sum("load")).first()[0] or 0) // RATINGS_PER_TASK + 1
    # Fewer receivers than tasks have several parts, so their list is short.
    parts = loads.select(receiver, F.ceil(F.col("load") / RATINGS_PER_TASK).cast("int").alias("parts")).where("parts > 1")
    own = packed.withColumnRenamed("user_id", receiver).join(loads.select(receiver), receiver, "left_semi")
    split, every = F.col("parts") > 1, F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    here = F.filter(F.arrays_zip("items", "stars"), lambda r: r["items"] % F.col("parts") == F.col("part"))
    if sender:
        part = F.when(split & F.col(sender).isNotNull(), F.array(F.pmod(F.xxhash64(sender), F.col("parts")).cast("int"))).otherwise(every)
        share = lambda name: F.col(name)
    else:
        part = every
        share = lambda name: F.when(split, here.getField(name)).otherwise(F.col(name)).alias(name)
    others = [c for c in sent.columns if c not in (receiver, "items", "stars")]
    return (sent.unionByName(own, allowMissingColumns=True).join(F.broadcast(parts), receiver, "left")
            .withColumn("part", F.explode(part)).select(receiver, "part", *others, share("items"), share("stars"))
            .repartition(max(tasks, int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))), receiver, "part")
            .select(receiver, "part", *others, F.explode(F.arrays_zip("items", "stars")).alias("r"))
            .select(receiver, "part", *others, F.col("r.items").alias("item"), F.col("r.stars").alias("stars")))

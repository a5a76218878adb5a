"""Users and businesses as numbers while they are compared.

The ids make up most of a row that pairs two users, and comparing friends sends such rows several times. The steps that
do it take ids of any type, so they are given numbers in the order of the ids; only the results get the ids back.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.operators.packed_ratings import Packed, pack
from tastecircle.operators.social import plain_edges
from tastecircle.session import keep


class Numbered(NamedTuple):
    """Raters and their rated friends by number; ids: (user_id, id) has every rater's number and id.

    records: (user_id, friends) of raters with a rated friend. ratings: (user_id, business_id, stars). packed: the same
    ratings packed, beside the numbers of the businesses' ids.
    """

    ids: DataFrame
    records: DataFrame
    ratings: DataFrame
    packed: Packed

    def with_numbers(self, rows: DataFrame) -> DataFrame:
        """Rows of raters with numbers for user_id and, where it is there, business_id."""
        out = rows.withColumnRenamed("user_id", "id").join(self.ids, "id")
        if "business_id" in rows.columns:
            out = out.join(self.packed.numbers, "business_id").drop("business_id").withColumnRenamed("item", "business_id")
        return out.select(*rows.columns)

    def with_ids(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows with ids again in the named columns: business_id, and any others that hold users."""
        out = rows
        for c in columns:
            ids = self.packed.numbers.select("item", "business_id") if c == "business_id" else self.ids
            out = out.withColumnRenamed(c, "_number").join(ids.toDF("_number", c), "_number").drop("_number")
        return out.select(*rows.columns)


def numbered(records: DataFrame, ratings: DataFrame) -> Numbered:
    """Numbers for everybody in ratings, and the friend lists of those who have a record."""
    businesses, users = pack(ratings)
    ids = keep(sorted_index(users.select("user_id"), "user_id").select(F.col("k").cast("int").alias("user_id"), F.col("user_id").alias("id")))
    users = keep(users.withColumnRenamed("user_id", "id").join(ids, "id").select("user_id", "items", "stars"))
    rated = users.select("user_id", F.explode(F.arrays_zip("items", "stars")).alias("r")).select(
        "user_id", F.col("r.items").alias("business_id"), F.col("r.stars").alias("stars"))
    links = (plain_edges(records.join(ids.toDF("number", "user_id"), "user_id"), "number").select("number", "friend_id")
             .join(ids.toDF("friend", "friend_id"), "friend_id"))
    lists = keep(links.groupBy("number").agg(F.collect_list("friend").alias("friends")).withColumnRenamed("number", "user_id"))
    return Numbered(ids, lists, rated, Packed(businesses, users))

"""From landed reviews to one rating per user and business, and per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stars_as_int(stars):
    """Integer part of the stars (3.5 gives 3); no range check, NULL stays NULL."""
    col = F.col(stars) if isinstance(stars, str) else stars
    return col.try_cast("int")


# The same result in SQL over a view named reviews: one row per review row,
# stars cut to their integer part, usable when user, business and stars are set.
TYPED_REVIEWS_SQL = """
SELECT review_id, user_id, business_id,
       CAST(trunc(stars) AS INTEGER) AS stars_int,
       date, ingested_at,
       (user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL) AS usable
FROM reviews
"""


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as the rating jobs read them: integer stars and a validity flag."""
    return reviews.select(
        "review_id", "user_id", "business_id",
        stars_as_int("stars").alias("stars_int"),
        "date", "ingested_at",
        (F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
         & F.col("stars").isNotNull()).alias("usable"),
    )


def known_users(records: DataFrame) -> DataFrame:
    return records.select("user_id")


def joined_reviews(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Reviews whose author has a current record, with the author's name.

    records holds one row per user_id, so no review is multiplied. The planner
    broadcasts the user side only when its measured size is under the
    broadcast threshold; otherwise both sides are shuffled by user_id, and
    adaptive skew handling splits authors with very many reviews.
    """
    names = records.select("user_id", "name")
    return (reviews.where(F.col("user_id").isNotNull())
            .join(names, "user_id", "inner")
            .select("review_id", "user_id", "business_id",
                    stars_as_int("stars").alias("stars"), "date", "name"))


def dedupe_ratings(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """One rating per (user_id, business_id) by known users: the latest review wins.

    Latest means the greatest date, a NULL date counting as earliest; ties on
    date go to the higher stars. The pair is reduced first (partial
    aggregation combines repeats and edits map-side), and only the reduced
    rows are semi-joined to the known users.
    """
    winner = F.max(F.struct(
        F.col("date").isNotNull().alias("has_date"),
        F.col("date"),
        F.col("stars"),
    ))
    pairs = (reviews
             .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                    & F.col("stars").isNotNull())
             .select("user_id", "business_id", "date", stars_as_int("stars").alias("stars"))
             .where(F.col("stars").isNotNull()))
    reduced = (pairs.groupBy("user_id", "business_id")
               .agg(winner.alias("w"), F.count(F.lit(1)).alias("n_reviews")))
    return (reduced.join(known_users(records), "user_id", "left_semi")
            .select("user_id", "business_id", F.col("w.stars").alias("stars"), "n_reviews"))


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total", count: str = "n") -> DataFrame:
    """(key, total, count): integer sum and row count per key.

    Partial sums are combined map-side, so a key holding a large share of the
    rows sends one partial row per task through the shuffle.
    """
    return df.groupBy(key).agg(F.sum(value).cast("long").alias(total), F.count(F.lit(1)).alias(count))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Sum, count and mean of each rater's stars."""
    return sum_by_key(ratings, "user_id", "stars").withColumn("mean", F.col("total") / F.col("n"))


def rating_vectors(ratings: DataFrame) -> DataFrame:
    """Each rater's sparse vector as text: business:stars by business_id, comma-joined.

    The line is the format the rating stage writes: user_id, a tab, the vector.
    One line per rater is the format itself, so a rater's entries meet in one
    row; they are sorted inside that row, never on the driver.
    """
    entry = F.struct(F.col("business_id"), F.col("stars"))
    grouped = ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    vector = F.array_join(
        F.transform("e", lambda x: F.concat(x["business_id"], F.lit(":"), x["stars"].cast("string"))),
        ",")
    return grouped.select(
        "user_id", F.size("e").cast("long").alias("n"), vector.alias("vector"),
        F.concat(F.col("user_id"), F.lit("\t"), vector).alias("line"))


def business_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per business: number of raters, star total and mean.

    A popular business holds a large share of all ratings; the sum and count
    are combined map-side, so only one partial row per business and task is
    shuffled.
    """
    return (sum_by_key(ratings, "business_id", "stars", total="total_stars", count="n_ratings")
            .select("business_id", "n_ratings", "total_stars",
                    (F.col("total_stars") / F.col("n_ratings")).alias("mean_stars")))

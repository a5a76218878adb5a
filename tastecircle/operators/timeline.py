"""Ratings as they stood at any moment: who had rated what, with which stars, before a given time.

A rating holds from its date until the same user reviews the same business again. Reading "as of" a moment is then a
join on the interval, and a user's total and count are running sums over the changes, so nobody's history is copied
for each moment at which it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Running sums restart in every span of this length, and the spans before are added: a user with very many ratings is
# spread over many small windows.
SPAN_DAYS = 30


def dated_reviews(joined: DataFrame) -> DataFrame:
    """Reviews that have a place in time: business, stars and date are set."""
    return (joined.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull() & F.col("date").isNotNull())
            .select("user_id", "business_id", "stars", "date"))


def rating_versions(dated: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, since, until, before): each rating with the moments between which it held.

    It counts at moments after since, up to and including until (NULL: still holds). before is the stars it replaced.
    Of several reviews at the same moment the highest stars win.
    """
    one = dated.groupBy("user_id", "business_id", "date").agg(F.max("stars").alias("stars"))
    w = Window.partitionBy("user_id", "business_id").orderBy("date")
    return one.select("user_id", "business_id", "stars", F.col("date").alias("since"),
                      F.lead("date").over(w).alias("until"), F.lag("stars").over(w).alias("before"))


def held_at(moment: str) -> Column:
    """Whether a rating version is the one in force just before the moment."""
    return (F.col("since") < F.col(moment)) & (F.col("until").isNull() | (F.col("until") >= F.col(moment)))


def totals_before(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """(user_id, moment, total, n): star total and number of ratings that each user had before each given moment.

    moments holds distinct (user_id, moment). Both are put in one time line per user and span; the running sum of
    changes at a moment's place is its answer, plus that of all earlier spans.
    """
    span = lambda time: F.floor(F.unix_micros(time) / (SPAN_DAYS * 86_400_000_000)).alias("span")
    changes = versions.groupBy("user_id", F.col("since").alias("time")).agg(
        F.sum(F.col("stars") - F.coalesce("before", F.lit(0))).alias("d_total"),
        F.count_if(F.col("before").isNull()).alias("d_n"))
    line = changes.select("user_id", span("time"), "time", F.lit(1).alias("kind"), "d_total", "d_n").unionByName(
        moments.select("user_id", span("moment"), F.col("moment").alias("time"), F.lit(0).alias("kind"),
                       F.lit(0).cast("long").alias("d_total"), F.lit(0).cast("long").alias("d_n")))
    inside = Window.partitionBy("user_id", "span").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (line.groupBy("user_id", "span").agg(F.sum("d_total").alias("t"), F.sum("d_n").alias("c"))
             .select("user_id", "span", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("t"),
                     F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("c")))
    return (line.withColumn("r_total", F.sum("d_total").over(inside)).withColumn("r_n", F.sum("d_n").over(inside))
            .where(F.col("kind") == 0).join(spans, ["user_id", "span"], "inner")
            .select("user_id", F.col("time").alias("moment"), (F.col("r_total") + F.col("t")).alias("total"),
                    (F.col("r_n") + F.col("c")).alias("n")))

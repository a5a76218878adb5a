"""Would the recommendation lists have named what users went on to review?

Lists are made from ratings before a cutoff and compared with the businesses that users reviewed for the first time after
it. A plain list of the most rated businesses shows what knowing a user's friends is worth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.operators import friend_graph, ratings, similarity
from tastecircle.operators.recommend import TOP_K, friend_recommendations
from tastecircle.operators.timeline import dated_reviews
from tastecircle.session import keep

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def popular_hits(past: DataFrame, targets: DataFrame, users: DataFrame, k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """What the k most rated businesses that a user hasn't rated would give: (user_id, n_listed) and (user_id, business_id) of hits.

    No list is written out. A business's place on a user's list is its place among all businesses, less those before it
    that the user has rated. So only a user's own businesses are ranked, and of these only places that can still matter.
    """
    counts = past.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    place = keep(sorted_index(counts.select("business_id", F.struct((-F.col("n")).alias("n"), "business_id").alias("key")), "key", "place")
                 .select("business_id", "place"))
    n_all = place.count()
    rated = users.select("user_id", "n_rated")
    listed = rated.select("user_id", F.least(F.lit(k), n_all - F.col("n_rated")).alias("n_listed"))
    own = (past.select("user_id", "business_id", F.lit(1).alias("seen"))
           .unionByName(targets.select("user_id", "business_id", F.lit(0).alias("seen")))
           .join(place, "business_id", "inner").join(rated, "user_id", "inner").where(F.col("place") < k + F.col("n_rated")))
    before = F.sum("seen").over(Window.partitionBy("user_id").orderBy("place"))
    hits = own.withColumn("before", before).where((F.col("seen") == 0) & (F.col("place") - F.col("before") < k))
    return listed, hits.select("user_id", "business_id")


def _scores(method: str, users: DataFrame, listed: DataFrame, hits: DataFrame) -> DataFrame:
    per_user = (users.select("user_id", "n_targets").join(listed, "user_id", "left")
                .join(hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_hits")), "user_id", "left")
                .fillna(0, ["n_listed", "n_hits"]))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return (per_user.agg(F.count(F.lit(1)).alias("n_users"), total("n_listed"), total("n_hits"),
                         F.avg(F.col("n_hits") / F.col("n_targets")).alias("recall"))
            .select(F.lit(method).alias("method"), "n_users", "n_listed", "n_hits",
                    F.try_divide("n_hits", "n_listed").alias("precision"), "recall"))


def recommendation_backtest(joined: DataFrame, records: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Hits, precision and recall of the lists from friends' ratings and of the most rated businesses, one row each.

    Only users with a rating before the cutoff and a new business after it are evaluated. Reviews without a date take no part.
    """
    dated = keep(dated_reviews(joined))
    past = keep(ratings.dedupe_ratings(dated.where(F.col("date") < F.lit(cutoff)), records).select("user_id", "business_id", "stars"))
    stats = keep(ratings.user_rating_stats(past))
    targets = keep(dated.where(F.col("date") >= F.lit(cutoff)).select("user_id", "business_id").distinct()
                   .join(past, ["user_id", "business_id"], "left_anti").join(stats, "user_id", "left_semi"))
    users = keep(targets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_targets"))
                 .join(stats.select("user_id", F.col("n").alias("n_rated")), "user_id", "inner"))

    # Only evaluated users need a list; their friends take part with all that they had rated.
    pairs = friend_graph.rated_friend_pairs(records, past).join(users, "user_id", "left_semi")
    alike = keep(friend_graph.pair_similarity(pairs, past, stats, similarity.PEARSON))
    lists = keep(friend_recommendations(alike, past, stats).select("user_id", "business_id"))
    from_friends = (lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_listed")), lists.join(targets, ["user_id", "business_id"], "left_semi"))
    return _scores("friends", users, *from_friends).unionByName(_scores("popular", users, *popular_hits(past, targets, users)))

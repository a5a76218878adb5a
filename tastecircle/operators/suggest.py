"""New friends among friends' friends, ranked by how many friends the two would share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.functions.indexing import sorted_index
from tastecircle.operators import friend_graph, similarity
from tastecircle.operators.skew import spread_join
from tastecircle.operators.social import plain_edges
from tastecircle.session import keep

TOP_K = 10
# Paths that one task counts, about; a user with more is dealt to several.
PATHS_PER_TASK = 1 << 22


def best_friends_of_friends(records: DataFrame, k: int) -> DataFrame:
    """(user_id, suggested_id, n_mutual, rank): the k known users whom most friends list but the user does not; ties: smaller id.

    A path u -> f -> w exists for each pair of an edge into f and an edge out of f, far more than there are edges. So f's
    whole list travels to u as one array of user numbers, and paths only come apart in the task that counts them. Numbers
    follow the order of the ids. The user's own list comes along to tell whom they know already.
    """
    numbers = keep(sorted_index(records.select("user_id"), "user_id").select("user_id", F.col("k").cast("int").alias("k")))
    edges = keep(plain_edges(records).join(numbers.toDF("user_id", "u"), "user_id").join(numbers.toDF("friend_id", "via"), "friend_id").select("u", "via"))
    lists = keep(edges.groupBy("u").agg(F.sort_array(F.collect_list("via")).alias("listed")))
    sizes = lists.select(F.col("u").alias("via"), F.size("listed").cast("long").alias("_nr"))
    paths = keep(edges.join(sizes, "via").groupBy("u").agg(F.sum("_nr").alias("paths")))
    tasks = (paths.agg(F.sum("paths")).first()[0] or 0) // PATHS_PER_TASK + 1
    parts = paths.select("u", F.ceil(F.col("paths") / PATHS_PER_TASK).cast("int").alias("parts")).where("parts > 1")

    onward = spread_join(edges, lists.toDF("via", "listed"), "via", ["u"], sizes).select("u", "listed", F.lit(False).alias("own"))
    part_of = F.when(F.col("parts") > 1, F.filter("listed", lambda w: w % F.col("parts") == F.col("part"))).otherwise(F.col("listed"))
    # Fewer users than tasks have several parts, so their list is short.
    dealt = (onward.unionByName(lists.withColumn("own", F.lit(True))).join(F.broadcast(parts), "u", "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .select("u", "part", "own", part_of.alias("listed"))
             .repartition(max(tasks, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "u", "part"))
    counted = (dealt.select("u", "part", "own", F.explode("listed").alias("w")).where("u != w")
               .groupBy("u", "part", "w").agg(F.count(F.lit(1)).alias("n_mutual"), F.max("own").alias("own")).where("NOT own"))
    order = Window.partitionBy("u").orderBy(F.desc("n_mutual"), "w")
    best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (best.join(numbers.toDF("user_id", "u"), "u").join(numbers.toDF("suggested_id", "w"), "w")
            .select("user_id", "suggested_id", "n_mutual", "rank"))


def friend_suggestions(records: DataFrame, ratings: DataFrame, stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per user the k candidates with most common friends (ties: smaller id), with how alike their tastes are.

    Tastes are compared for the chosen pairs only; they are NULL where either has no ratings.
    """
    best = keep(best_friends_of_friends(records, k))
    rated = stats.select("user_id")
    pairs = (best.select("user_id", F.col("suggested_id").alias("neighbor_id")).join(rated, "user_id", "left_semi")
             .join(rated.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_semi"))
    alike = friend_graph.pair_similarity(pairs, ratings, stats, similarity.PEARSON).withColumnRenamed("friend_id", "suggested_id")
    return best.join(alike, ["user_id", "suggested_id"], "left").select(
        "user_id", "rank", "suggested_id", "n_mutual", "n_common", "similarity")

"""How closely knit each user's circle is: triangles in the friend graph and the clustering coefficient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators.components import undirected_known_edges
from tastecircle.session import keep


def friend_triangles(records: DataFrame) -> DataFrame:
    """(user_id, degree, n_triangles, clustering) for every known user, ignoring the direction of friendships.

    Each link is pointed from the user with fewer links to the one with more. A triangle then has exactly one user from
    whom two links leave, and no user has more than about the square root of twice the number of links leaving,
    so a hub's friends are never paired with each other in one task.
    """
    links = keep(undirected_known_edges(records))
    degrees = keep(links.groupBy("a").agg(F.count(F.lit(1)).alias("degree")))
    rank = lambda end: F.struct(F.col(f"degree_{end}"), F.col(end))
    pointed = keep(links.join(degrees.toDF("a", "degree_a"), "a").join(degrees.toDF("b", "degree_b"), "b")
                   .where(rank("a") < rank("b")).select("a", "b", "degree_b"))
    ahead = pointed.select("a", F.col("b").alias("c"), F.col("degree_b").alias("degree_c"))
    corners = pointed.join(ahead, "a").where(rank("b") < rank("c")).select("a", "b", "c")
    found = corners.join(pointed.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    counts = (found.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_triangles")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    out = (records.select("user_id").join(degrees.withColumnRenamed("a", "user_id"), "user_id", "left").join(counts, "user_id", "left")
           .select("user_id", zero("degree"), zero("n_triangles")))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return out.withColumn("clustering", F.when(F.col("degree") >= 2, F.col("n_triangles") / pairs))

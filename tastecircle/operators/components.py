"""Connected components of the friend graph, ignoring direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.operators.social import plain_edges
from tastecircle.session import ensure_checkpoint_dir, keep


def undirected_known_edges(records: DataFrame) -> DataFrame:
    """(a, b) in both directions for listed edges between two distinct known users."""
    ids = records.select("user_id")
    e = (plain_edges(records)
         .join(ids.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi"))
    both = e.select(F.col("user_id").alias("a"), F.col("friend_id").alias("b")).unionByName(
        e.select(F.col("friend_id").alias("a"), F.col("user_id").alias("b")))
    return both.distinct()


def min_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest vertex id of each vertex's component.

    Each round every vertex takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which
    shortens long chains geometrically. Rounds end when no label changes.
    Every round's labels are checkpointed to the shared folder, so the plan
    does not grow with the number of rounds and a lost executor recomputes
    one round only. Hot labels (a giant component) meet in joins that
    adaptive skew handling splits.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    labels = vertices.select(F.col("user_id").alias("id"), F.col("user_id").alias("label")).checkpoint()
    while True:
        nbr = (edges.join(labels.withColumnRenamed("id", "b"), "b", "inner")
               .groupBy("a").agg(F.min("label").alias("nbr_label")))
        step = (labels.join(nbr.withColumnRenamed("a", "id"), "id", "left")
                .select("id", F.least("label", F.coalesce("nbr_label", "label")).alias("label")))
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("id", F.least("label", F.coalesce("grand", "label")).alias("new_label")))
        compared = labels.join(jumped, "id", "inner")
        nxt = compared.select("id", F.col("new_label").alias("label"),
                              (F.col("new_label") != F.col("label")).alias("changed")).checkpoint()
        labels = nxt.select("id", "label")
        if nxt.where("changed").isEmpty():
            return labels


def friend_components(records: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size) for every known user."""
    labels = min_labels(records.select("user_id"), keep(undirected_known_edges(records)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label", "inner")
            .select(F.col("id").alias("user_id"), F.col("label").alias("component_id"), "component_size"))

"""Export of the similarity-weighted friend graph as graph-database CREATE statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions.formatting import cypher_quoted, fixed
from tastecircle.functions.indexing import sorted_index
from tastecircle.session import keep

NODE = "node"
EDGE = "edge"


def cypher_statements(pearson: DataFrame, records: DataFrame) -> DataFrame:
    """Node then edge statements for friend pairs that share at least one business.

    Nodes are the users at either end of such an edge, numbered in byte order
    of user_id; the node alias Uk exists only within one Cypher script, so all
    node statements must precede the edges that use them. Columns: kind,
    src_id, dst_id, statement, plus ord_1 and ord_2 to order the output.
    """
    edges = pearson.where(F.col("n_common") >= 1).select("user_id", "friend_id", "similarity")
    ends = (edges.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id")))
            .distinct())
    # Written once: the numbered nodes feed the node statements and both ends of every edge.
    nodes = keep(sorted_index(ends, "user_id", "k").join(records.select("user_id", "name"), "user_id", "left"))
    node_rows = nodes.select(
        F.lit(NODE).alias("kind"), F.col("user_id").alias("src_id"),
        F.lit(None).cast("string").alias("dst_id"),
        F.concat(F.lit("CREATE (U"), F.col("k").cast("string"), F.lit(":USER {name:'"),
                 cypher_quoted(F.col("name")), F.lit("'})")).alias("statement"),
        F.lit(0).alias("ord_0"), F.col("k").alias("ord_1"), F.lit(0).cast("long").alias("ord_2"))
    ids = nodes.select("user_id", "k")
    src = ids.select(F.col("user_id"), F.col("k").alias("i"))
    dst = ids.select(F.col("user_id").alias("friend_id"), F.col("k").alias("j"))
    edge_rows = (edges.join(src, "user_id", "inner").join(dst, "friend_id", "inner").select(
        F.lit(EDGE).alias("kind"), F.col("user_id").alias("src_id"), F.col("friend_id").alias("dst_id"),
        F.concat(F.lit("CREATE (U"), F.col("i").cast("string"), F.lit(")-[:FRIEND {similarity:'"),
                 fixed(F.col("similarity"), 4), F.lit("'}]->(U"), F.col("j").cast("string"),
                 F.lit(")")).alias("statement"),
        F.lit(1).alias("ord_0"), F.col("i").alias("ord_1"), F.col("j").alias("ord_2")))
    return node_rows.unionByName(edge_rows)


def write_cypher(statements: DataFrame, path: str) -> None:
    """One text output, node statements first, in numbering order; refuses an existing path."""
    (statements.orderBy("ord_0", "ord_1", "ord_2").select("statement")
     .write.mode("errorifexists").text(path))

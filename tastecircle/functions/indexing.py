"""Consecutive 0-based numbering of rows in sort order, without a one-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.session import ensure_checkpoint_dir

_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def sorted_index(df: DataFrame, key: str, index: str = "k") -> DataFrame:
    """Number df's rows 0, 1, ... in ascending order of a unique key.

    The rows are range-partitioned and sorted by key, each row gets its
    position inside its partition, and each partition's offset is the running
    total of the partition sizes before it. Only one row per partition goes
    through the offset window and the broadcast, so their size is bounded by
    the partition count, not the data. The numbered frame is checkpointed so
    the positions cannot change between the two passes over it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n_parts, key).sortWithinPartitions(key)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftrightunsigned("_mid", _SHIFT))
              .withColumn("_pos", F.col("_mid") - F.shiftleft("_pid", _SHIFT)))
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(index, F.col("_off") + F.col("_pos"))
            .drop("_mid", "_pid", "_pos", "_off"))

"""Equi-joins whose hot keys are split across tasks instead of landing in one.

A join of two many-to-many sides emits, per key, (left rows) x (right rows).
For a user with very many friends and very many ratings that product can be
huge while both inputs are small, so splitting by input size (as adaptive
skew handling does) never triggers. Here the product is computed per key
first; keys above a per-task target get a salt count s: their left rows are
spread over s groups by a hash and their right rows are copied into each
group, so each task emits about the target and no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.session import keep

# Joined rows one task should emit for one key at most, before splitting it.
ROWS_PER_TASK = 1 << 22
# At most this many keys are split; the per-task target grows with the total
# work so that the list of split keys (which is broadcast) stays this small.
MAX_SPLIT_KEYS = 100_000

_SALT = "_spread_salt"
_S = "_spread_count"


def split_keys(left_counts: DataFrame, right_counts: DataFrame, key: str) -> DataFrame:
    """(key, salt count) for keys whose joined output exceeds the per-task target.

    Each returned key has work above total / MAX_SPLIT_KEYS, so there are at
    most MAX_SPLIT_KEYS of them whatever the data size.
    """
    work = keep(left_counts.join(right_counts, key, "inner")
                .select(key, "_nl", (F.col("_nl") * F.col("_nr")).alias("_w")))
    total = work.agg(F.sum("_w")).first()[0] or 0
    target = max(ROWS_PER_TASK, -(-total // MAX_SPLIT_KEYS))
    return work.where(F.col("_w") > target).select(
        key, F.least(F.col("_nl"), F.ceil(F.col("_w") / F.lit(target))).cast("int").alias(_S))


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: list[str],
                right_counts: DataFrame | None = None) -> DataFrame:
    """Inner join of left and right on key, splitting keys with a large joined output.

    spread_by names left columns that tell a key's left rows apart (their hash
    picks the group). right_counts may supply (key, _nr) when the right side's
    per-key counts are already known.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right_counts if right_counts is not None else right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    hot = F.broadcast(split_keys(lc, rc, key))
    salted_left = (left.join(hot, key, "left")
                   .withColumn(_SALT, F.when(F.col(_S).isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*spread_by), F.col(_S))).cast("int"))
                   .drop(_S))
    copied_right = (right.join(hot, key, "left")
                    .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_S), F.lit(1)) - 1)))
                    .drop(_S))
    return salted_left.join(copied_right, [key, _SALT], "inner").drop(_SALT)

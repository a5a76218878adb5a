"""Whether one prediction method really beats another, or only by chance: intervals for the gap between their errors."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 2_000
LOW, HIGH = 0.025, 0.975
# Poisson(1) draws above this are rarer than one in a hundred million.
_MOST = 11


def poisson_count(u: Column) -> Column:
    """How often a row is drawn when as many rows are drawn as there are: Poisson with mean 1, from a uniform number."""
    steps = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(_MOST)]
    return sum((u >= F.lit(s)).cast("int") for s in steps)


def error_gaps(standard: DataFrame, rivals: dict[str, DataFrame], draws: int = DRAWS) -> DataFrame:
    """(rival, n_users, gap, low, high): the rival's root mean squared error minus the standard one's, with its 95% interval.

    standard has user_id, actual and predicted, each rival user_id and predicted; users without both predictions are left out.
    Users are resampled by giving each an independent Poisson count in every draw, which one pass over the rows adds up, so no
    draw needs to know the others' or the number of rows. The counts come from a hash of user and draw, so a rerun
    gives the same interval, and the rivals are compared on the same draws. Always one row per rival; all but its name
    and a count of 0 are NULL where no user has both predictions.
    """
    names = F.explode(F.array(*[F.lit(n) for n in rivals])).alias("rival")
    errors = reduce(DataFrame.unionByName, [
        standard.where("predicted IS NOT NULL").join(r.where("predicted IS NOT NULL").select("user_id", F.col("predicted").alias("other")), "user_id")
        .select(F.lit(name).alias("rival"), "user_id", F.pow(F.col("predicted") - F.col("actual"), 2).alias("e"),
                F.pow(F.col("other") - F.col("actual"), 2).alias("f")) for name, r in rivals.items()])
    uniform = F.shiftrightunsigned(F.xxhash64("user_id", "draw"), 11) / F.lit(float(1 << 53))
    # Draw 0 holds every user once: the gap itself.
    drawn = (errors.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
             .withColumn("w", F.when(F.col("draw") == 0, 1).otherwise(poisson_count(uniform))).where("w > 0"))
    gap = F.sqrt(F.sum(F.col("w") * F.col("f")) / F.sum("w")) - F.sqrt(F.sum(F.col("w") * F.col("e")) / F.sum("w"))
    gaps = drawn.groupBy("rival", "draw").agg(gap.alias("gap"), F.sum("w").alias("n"))
    resampled = F.when(F.col("draw") > 0, F.col("gap"))
    found = gaps.groupBy("rival").agg(
        F.max(F.when(F.col("draw") == 0, F.col("n"))).cast("long").alias("n_users"), F.max(F.when(F.col("draw") == 0, F.col("gap"))).alias("gap"),
        F.percentile(resampled, F.lit(LOW)).alias("low"), F.percentile(resampled, F.lit(HIGH)).alias("high"))
    every = standard.sparkSession.range(1).select(names)
    return every.join(found, "rival", "left").select("rival", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"), "gap", "low", "high")

"""Co-rating statistics of user pairs: the one heavy join every similarity derives from.

For a pair (u, v) and C the businesses both rated, the sufficient statistics
are n_common = |C| and the integer sums over C of u_i, v_i, u_i*v_i, u_i^2 and
v_i^2. Together with each side's total S and count n they give every
similarity exactly:

    N  = sum (S_u - n_u u_i)(S_v - n_v v_i)      D1 = sum (S_u - n_u u_i)(S_v - n_v u_i)
    D2 = sum (S_u - n_u v_i)(S_v - n_v v_i)      Pu = sum (S_u - n_u u_i)^2
    Pv = sum (S_v - n_v v_i)^2

These are the mean-centred sums scaled by the counts, so signs and zeros are
exact. Hiding one rating h of u changes them by one known term: subtract h's
contribution from the sums when v rated h, and h's stars from S_u. That lets
one full-profile aggregation serve every holdout.

Scale: each pair is answered from the ratings of whichever of the two has
fewer. People with many friends mostly rate much, so starting from them would
read their ratings once per friend. Two users who list each other are compared
once. The ratings travel packed (see packed_ratings) to the one who has more and
are matched there by business, a popular user's in several tasks. Joining ratings to ratings on business alone would be quadratic in a
business's popularity and is avoided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators.packed_ratings import Packed, pack, unpacked_at
from tastecircle.operators.skew import spread_join
from tastecircle.session import keep

SUM_COLUMNS = ["n_common", "s_u", "s_v", "s_uv", "s_uu", "s_vv"]
TOTAL_COLUMNS = ["tot_u", "cnt_u", "tot_v", "cnt_v"]
EXACT = "decimal(38,0)"


def rating_counts(ratings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """(user_id, n) of every rater, from stats where they are given."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")) if stats is None else stats.select("user_id", "n")


def ordered_pairs(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Pairs with the one who has fewer ratings (n_few, 0 for none) as few, the other as many; turned tells that few is the neighbour.

    Further columns of counts are attached for both, as name_few and name_many.
    """
    names = [c for c in counts.columns if c != "user_id"]
    side = lambda user, end: counts.select(F.col("user_id").alias(user), *[F.col(c).alias(f"_{c}{end}") for c in names])
    # Pairs often come grouped by neighbour already.
    sized = (pairs.select("user_id", "neighbor_id").join(side("neighbor_id", "v"), "neighbor_id", "left")
             .join(side("user_id", "u"), "user_id", "left").fillna(0, ["_nu", "_nv"]))
    turned = F.struct("_nv", "neighbor_id") < F.struct("_nu", "user_id")
    pick = lambda v, u, name: F.when(turned, F.col(v)).otherwise(F.col(u)).alias(name)
    return sized.select("user_id", "neighbor_id", turned.alias("turned"), pick("neighbor_id", "user_id", "few"), pick("user_id", "neighbor_id", "many"),
                        *[pick(f"_{c}v", f"_{c}u", f"{c}_few") for c in names], *[pick(f"_{c}u", f"_{c}v", f"{c}_many") for c in names])


def co_rated(pairs: DataFrame, ratings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """(user_id, neighbor_id, business_id, u, v) for every business both rated.

    stats, when given, supplies each user's rating count. The first join pairs each row with every rating of few; a user
    in many pairs with many ratings is split across tasks (skew.spread_join).
    """
    counts = rating_counts(ratings, stats)
    ordered = ordered_pairs(pairs, counts).select("few", "many", "turned")
    own = lambda x, y: F.when(F.col("turned"), F.col(y)).otherwise(F.col(x))
    few = ratings.select(F.col("user_id").alias("few"), "business_id", F.col("stars").alias("a"))
    many = ratings.select(F.col("user_id").alias("many"), "business_id", F.col("stars").alias("b"))
    return spread_join(ordered, few, "few", ["many"], counts.toDF("few", "_nr")).join(many, ["many", "business_id"], "inner").select(
        own("few", "many").alias("user_id"), own("many", "few").alias("neighbor_id"), "business_id",
        own("a", "b").alias("u"), own("b", "a").alias("v"))


def _sums(shared: DataFrame, keys: list[str], u: str, v: str) -> DataFrame:
    u, v = F.col(u).cast("long"), F.col(v).cast("long")
    return shared.groupBy(*keys).agg(
        F.count(u * v).alias("n_common"), F.sum(u).alias("s_u"), F.sum(v).alias("s_v"),
        F.sum(u * v).alias("s_uv"), F.sum(u * u).alias("s_uu"), F.sum(v * v).alias("s_vv"))


def _packed_sums(pairs: DataFrame, ratings: DataFrame, stats: DataFrame | None, packed: Packed | None) -> DataFrame:
    """Co-rating sums of distinct pairs, from few's packed ratings among those of many; with stats also both sides' totals."""
    packed = (packed or pack(ratings)).users
    counts = packed.select("user_id", F.size("items").cast("long").alias("n"))
    profiles = [] if stats is None else ["total_few", "n_few", "total_many", "n_many"]
    ordered = ordered_pairs(pairs, counts if stats is None else stats.select("user_id", "n", "total"))
    if stats is not None:
        ordered = ordered.where("n_few > 0")
    ordered = keep(ordered.groupBy("few", "many").agg(F.collect_set("turned").alias("ways"), *[F.first(c).alias(c) for c in profiles or ["n_few"]]))
    others = ["ways", *profiles]
    sent = spread_join(ordered.select("few", "many", *others), packed.withColumnRenamed("user_id", "few"), "few", ["many"], counts.toDF("few", "_nr"))
    rows = unpacked_at(sent, ordered.groupBy("many").agg(F.sum("n_few")), packed, "many", "few")
    theirs = F.max(F.when(F.col("few").isNull(), F.col("stars"))).over(Window.partitionBy("many", "part", "item"))
    both = rows.withColumn("b", theirs).where("few IS NOT NULL").withColumn("a", F.when(F.col("b").isNotNull(), F.col("stars")))
    sums = _sums(both, ["many", "part", "few", *others], "a", "b").drop("part")
    if stats is None:
        sums = sums.unionByName(ordered.where("n_few = 0").select("many", "few", "ways", *[F.lit(0).cast("long").alias(c) for c in SUM_COLUMNS]))
    sums = sums.withColumn("turned", F.explode("ways"))
    own = lambda x, y: F.when(F.col("turned"), F.col(y)).otherwise(F.col(x))
    other = {"s_u": "s_v", "s_v": "s_u", "s_uu": "s_vv", "s_vv": "s_uu"}
    totals = [own(a, b).alias(c) for c, a, b in zip(TOTAL_COLUMNS, profiles, profiles[2:] + profiles[:2])]
    return sums.select(own("few", "many").alias("user_id"), own("many", "few").alias("neighbor_id"),
                       *[F.coalesce(own(c, other.get(c, c)), F.lit(0)).alias(c) for c in SUM_COLUMNS], *totals)


def pair_sums(pairs: DataFrame, ratings: DataFrame, shared: DataFrame | None = None, stats: DataFrame | None = None,
              packed: Packed | None = None) -> DataFrame:
    """Full-profile co-rating sums per distinct pair; pairs with nothing shared get zeros.

    shared may carry the pairs' co_rated rows when the caller already has them. stats, the totals of the same ratings, adds
    what with_profiles does, without further joins, and likewise leaves out pairs in which one has no rating. packed
    spares packing the ratings again.
    """
    if shared is None:
        return _packed_sums(pairs, ratings, stats, packed)
    sums = _sums(shared, ["user_id", "neighbor_id"], "u", "v")
    out = pairs.select("user_id", "neighbor_id").join(sums, ["user_id", "neighbor_id"], "left")
    out = out.select("user_id", "neighbor_id",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SUM_COLUMNS])
    return out if stats is None else with_profiles(out, stats)


def with_profiles(sums: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach each side's full total and count: tot_u, cnt_u, tot_v, cnt_v."""
    su = stats.select("user_id", F.col("total").alias("tot_u"), F.col("n").alias("cnt_u"))
    sv = stats.select(F.col("user_id").alias("neighbor_id"), F.col("total").alias("tot_v"),
                      F.col("n").alias("cnt_v"))
    return sums.join(su, "user_id", "inner").join(sv, "neighbor_id", "inner")


def hide_rating(df: DataFrame, actual: str = "actual", neighbor_stars: str = "v_h") -> DataFrame:
    """Remove the hidden rating from the user's side.

    The user's total and count lose the hidden stars; when the neighbour also
    rated the hidden business, that business leaves the shared sums.
    """
    a = F.col(actual).cast("long")
    vh = F.col(neighbor_stars).cast("long")
    rated = F.col(neighbor_stars).isNotNull()

    def minus(col: str, term: Column) -> Column:
        return F.when(rated, F.col(col) - term).otherwise(F.col(col)).alias(col)

    return df.select(
        *[c for c in df.columns if c not in SUM_COLUMNS + ["tot_u", "cnt_u"]],
        minus("n_common", F.lit(1)), minus("s_u", a), minus("s_v", vh),
        minus("s_uv", a * vh), minus("s_uu", a * a), minus("s_vv", vh * vh),
        (F.col("tot_u") - a).alias("tot_u"), (F.col("cnt_u") - 1).alias("cnt_u"))


def exact_moments(df: DataFrame) -> DataFrame:
    """Add num, d1, d2, pu, pv as exact decimals from the sums and profile totals."""
    d = {c: F.col(c).cast(EXACT) for c in SUM_COLUMNS + ["tot_u", "cnt_u", "tot_v", "cnt_v"]}
    c, su, sv, suv, suu, svv = (d[k] for k in SUM_COLUMNS)
    S_u, n_u, S_v, n_v = d["tot_u"], d["cnt_u"], d["tot_v"], d["cnt_v"]
    base = c * S_u * S_v
    num = base - S_u * n_v * sv - n_u * S_v * su + n_u * n_v * suv
    d1 = base - S_u * n_v * su - n_u * S_v * su + n_u * n_v * suu
    d2 = base - S_u * n_v * sv - n_u * S_v * sv + n_u * n_v * svv
    pu = c * S_u * S_u - F.lit(2).cast(EXACT) * S_u * n_u * su + n_u * n_u * suu
    pv = c * S_v * S_v - F.lit(2).cast(EXACT) * S_v * n_v * sv + n_v * n_v * svv
    return df.select("*", num.alias("num"), d1.alias("d1"), d2.alias("d2"),
                     pu.alias("pu"), pv.alias("pv"))

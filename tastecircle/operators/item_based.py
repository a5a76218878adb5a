"""Predicting hidden ratings from the user's own ratings of similar businesses.

Two businesses are alike when the same people rate both above, or both below, their own means. Only the pairs that a
prediction reads are scored: each hidden business with the other businesses of the user it is hidden for. There are at
most as many such pairs as ratings, and each is answered from the raters of its less popular business, so a popular
business costs no more than its partners have raters.

The hidden rating must not take part. Each pair's sums therefore run over all raters of both businesses, and the
user's own term is subtracted afterwards; whether anything but zeros remains is decided on exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastecircle.operators.packed_ratings import business_numbers, packed_ratings, unpacked_at
from tastecircle.operators.predict import NORMALISER_FLOOR
from tastecircle.operators.skew import spread_join
from tastecircle.session import keep


def rating_deviations(ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """(user_id, business_id, dev, off): stars minus the rater's mean, and whether they differ from it (1 or 0)."""
    off = F.col("stars") * F.col("n") != F.col("total")
    return ratings.join(stats, "user_id", "inner").select(
        "user_id", "business_id", (F.col("stars") - F.col("mean")).alias("dev"), off.cast("long").alias("off"))


def hidden_links(holdout: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row for each rating of an evaluated user other than the hidden one, paired with the hidden business.

    few and many name the pair's less and more popular business; on_few tells whether few is the hidden one.
    """
    sizes = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("size"))
    hidden = (holdout.join(sizes, "business_id", "inner")
              .select("user_id", F.col("business_id").alias("hidden"), F.col("size").alias("hidden_size")))
    others = ratings.join(sizes, "business_id", "inner").join(hidden, "user_id", "inner").where("business_id != hidden")
    on_few = F.struct("hidden_size", "hidden") < F.struct("size", "business_id")
    return others.select(
        "user_id", "hidden", "business_id", "stars", on_few.alias("on_few"),
        F.when(on_few, F.col("hidden")).otherwise(F.col("business_id")).alias("few"),
        F.when(on_few, F.col("business_id")).otherwise(F.col("hidden")).alias("many"))


def business_pair_sums(pairs: DataFrame, deviations: DataFrame) -> DataFrame:
    """Per (few, many): number of common raters, and the sums of their deviations' products and squares.

    A business's raters are packed as a user's ratings are, with businesses and users in each other's place. Those of few
    (a popular one is split across tasks) travel to many and are looked up among its own.
    """
    raters = deviations.select(F.col("business_id").alias("user_id"), F.col("user_id").alias("business_id"), F.col("dev").alias("stars"))
    packed = packed_ratings(raters, business_numbers(raters))
    sizes = packed.select(F.col("user_id").alias("few"), F.size("items").cast("long").alias("_nr"))
    pairs = keep(pairs.join(sizes, "few", "inner"))
    sent = spread_join(pairs.drop("_nr"), packed.withColumnRenamed("user_id", "few"), "few", ["many"], sizes)
    a, b = F.col("stars"), F.col("b")
    own = F.max(F.when(F.col("few").isNull(), a)).over(Window.partitionBy("many", "part", "item"))
    both = unpacked_at(sent, pairs.groupBy("many").agg(F.sum("_nr")), packed, "many", "few").withColumn("b", own)
    # A deviation is exactly 0 only where the stars equal the mean.
    return both.where("few IS NOT NULL AND b IS NOT NULL").groupBy("many", "part", "few").agg(
        F.count(F.lit(1)).alias("n_both"), F.sum(a * b).alias("ab"), F.sum(a * a).alias("aa"), F.sum(b * b).alias("bb"),
        F.count_if(a != 0).alias("off_a"), F.count_if(b != 0).alias("off_b")).drop("part")


def item_based_predictions(holdout: DataFrame, ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Every hidden rating predicted from the same user's ratings of similar businesses.

    predicted = mean of the other ratings + sum s (u_i - mean) / sum |s|, with s the similarity of business i to the
    hidden one among everybody else; no prediction where no business is similar. Friends play no part.
    """
    links = keep(hidden_links(holdout, ratings))
    deviations = keep(rating_deviations(ratings, stats))
    sums = business_pair_sums(links.select("few", "many").distinct(), deviations)
    own = deviations.select("user_id", "business_id", F.col("dev").alias("own"), F.col("off").alias("own_off"))
    own_hidden = own.toDF("user_id", "hidden", "own_h", "own_h_off")
    rows = (links.join(sums, ["few", "many"], "inner").join(own, ["user_id", "business_id"], "inner")
            .join(own_hidden, ["user_id", "hidden"], "inner"))

    def side(of_few: str, of_many: str):
        """The user's own value for few and for many."""
        return (F.when(F.col("on_few"), F.col(of_few)).otherwise(F.col(of_many)),
                F.when(F.col("on_few"), F.col(of_many)).otherwise(F.col(of_few)))

    (a, b), (off_a, off_b) = side("own_h", "own"), side("own_h_off", "own_off")
    linked = F.col("n_both") > 1
    varied = (F.col("off_a") > off_a) & (F.col("off_b") > off_b)
    s = F.when(linked & varied, (F.col("ab") - a * b) / F.sqrt((F.col("aa") - a * a) * (F.col("bb") - b * b))).otherwise(0.0)
    target = (holdout.join(stats, "user_id", "inner")
              .select("user_id", F.col("business_id").alias("hidden"), "actual",
                      ((F.col("total") - F.col("actual")) / (F.col("n") - 1)).alias("baseline")))
    scored = (rows.select("user_id", "stars", s.alias("s"), linked.alias("linked"))
              .join(target.select("user_id", "baseline"), "user_id", "inner")
              .groupBy("user_id").agg(F.count_if("linked").alias("n_linked"), F.sum(F.abs("s")).alias("weight"),
                                      F.sum(F.col("s") * (F.col("stars") - F.col("baseline"))).alias("pull")))
    predicted = F.when(F.col("weight") > NORMALISER_FLOOR, F.col("baseline") + F.col("pull") / F.col("weight"))
    return (target.join(scored, "user_id", "inner").withColumn("predicted", predicted)
            .select("user_id", F.col("hidden").alias("business_id"), "actual", "n_linked", "baseline", "predicted",
                    F.abs(F.col("predicted") - F.col("actual")).alias("abs_error")))

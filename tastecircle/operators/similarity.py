"""Similarity measures as column expressions over exact pair moments.

Each takes a frame carrying the columns of comoments.exact_moments (and the
sums and counts it was built from) and returns a double column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PEARSON = "pearson"
CROSS_MEAN = "cross_mean"
JACCARD = "jaccard"
EUCLIDEAN = "euclidean"
BLEND = "blend"
METRICS = [PEARSON, CROSS_MEAN, JACCARD, EUCLIDEAN, BLEND]

# Share of the overlap measure in the blended similarity.
BLEND_ALPHA = 0.1


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def pearson() -> Column:
    """N / sqrt(Pu * Pv); 0 when nothing is shared or either side has no spread."""
    ok = (F.col("n_common") > 0) & (F.col("pu") != 0) & (F.col("pv") != 0)
    return F.when(ok, _d("num") / F.sqrt(_d("pu") * _d("pv"))).otherwise(F.lit(0.0))


def user_mean() -> Column:
    """The user's mean over the ratings the pair was built from."""
    return F.col("tot_u") / F.col("cnt_u")


def cross_mean() -> Column:
    """The literal weight: N / sqrt(D1 * D2) when D1 * D2 > 0, else the user's mean; 0 when nothing is shared.

    The sign of the product is decided on the exact integers, so rounding
    never flips the branch.
    """
    positive = ((F.col("d1") > 0) & (F.col("d2") > 0)) | ((F.col("d1") < 0) & (F.col("d2") < 0))
    return (F.when(F.col("n_common") == 0, F.lit(0.0))
            .when(positive, _d("num") / F.sqrt(_d("d1") * _d("d2")))
            .otherwise(user_mean()))


def jaccard() -> Column:
    """|C| / (n_u + n_v - |C|); 0 when nothing is shared."""
    union = F.col("cnt_u") + F.col("cnt_v") - F.col("n_common")
    return F.when(F.col("n_common") > 0, F.col("n_common") / union).otherwise(F.lit(0.0))


def euclidean() -> Column:
    """1 / (1 + sqrt(sum (u_i - v_i)^2)) over shared businesses; 0 when nothing is shared."""
    sq = F.col("s_uu") - 2 * F.col("s_uv") + F.col("s_vv")
    return F.when(F.col("n_common") > 0, 1.0 / (1.0 + F.sqrt(sq.cast("double")))).otherwise(F.lit(0.0))


def blend(alpha: float = BLEND_ALPHA, base: Column | None = None) -> Column:
    """alpha * jaccard + (1 - alpha) * base (the literal weight unless given); 0 when nothing is shared."""
    b = cross_mean() if base is None else base
    return F.when(F.col("n_common") > 0, alpha * jaccard() + (1.0 - alpha) * b).otherwise(F.lit(0.0))


def measure(name: str) -> Column:
    return {PEARSON: pearson, CROSS_MEAN: cross_mean, JACCARD: jaccard,
            EUCLIDEAN: euclidean, BLEND: blend}[name]()

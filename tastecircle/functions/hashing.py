"""Seeded, partition-independent choice keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = "42"


def holdout_key(seed: str, user_id: Column, business_id: Column) -> Column:
    """Lowercase hex MD5 of 'seed|user_id|business_id'; the smallest key is hidden.

    Unlike rand(seed), the key depends only on the row's values, so the choice
    is the same however the data is partitioned.
    """
    return F.md5(F.concat_ws("|", F.lit(seed), user_id, business_id))

"""Writing job results as keyed tables that a rerun replaces rather than duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "key_bucket"

# Keys of each job's result table; a written table holds one row per key.
TABLE_KEYS = {
    "current_user_records": ["user_id"],
    "deduped_ratings": ["user_id", "business_id"],
    "user_rating_stats": ["user_id"],
    "holdout_picks": ["user_id"],
    "all_user_predictions_standard": ["user_id"],
    "all_user_predictions_compat": ["user_id"],
    "request_predictions_standard": ["request_id"],
    "request_predictions_compat": ["request_id"],
    "leave_one_out_evaluation": ["user_id", "business_id"],
    "review_quality_report": ["reason"],
}

# Results written in hash buckets of the user, so that readers of one user read one bucket.
BUCKETED = {"leave_one_out_evaluation": 64}


def write_table(df: DataFrame, path: str, buckets: int | None = None, key: str = "user_id") -> None:
    """Write a result, replacing what a previous (possibly interrupted) run left at path.

    The table is overwritten as a whole, so users that the new result lacks
    do not stay. Bucketed tables carry a bucket column derived from the key.
    """
    if buckets is None:
        df.write.mode("overwrite").parquet(path)
        return
    out = df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(BUCKET).parquet(path))


def write_job_result(name: str, df: DataFrame, path: str) -> None:
    write_table(df, path, BUCKETED.get(name))


def write_ratings_run(spark, data_dir: str, out_dir: str) -> None:
    """Write one run's ratings and, beside them, the counts of what became of every review row."""
    import os

    from tastecircle.inputs import Inputs
    from tastecircle.operators.quality import review_quality_report

    inputs = Inputs(spark, data_dir)
    write_table(inputs.ratings, os.path.join(out_dir, "ratings"))
    write_table(review_quality_report(inputs.reviews, inputs.records), os.path.join(out_dir, "review_quality"))

"""Readers for raw dump files: user JSON lines and review JSON lines, as the landed tables.

The jobs work on three tables (user_lines, reviews, target_requests). A site
export comes as JSON-lines files instead; these readers turn such files into
the same shapes so every job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Review fields the jobs read from a review export; other fields are ignored.
REVIEW_JSON = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Timestamp layout of review dates in the export.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_user_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines as (source_file, line_number, line).

    source_file is the file's name; line_number orders the lines of a file
    (it grows with the position in the file, so the latest line of a user
    wins as in the landed table) but is not guaranteed to be consecutive.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        (F.monotonically_increasing_id() + 1).alias("line_number"),
        F.col("value").alias("line"))


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Review JSON lines in the reviews table's shape.

    Unreadable lines keep all fields NULL and are dropped later like any
    review without a user; ingested_at is the file's modification time.
    """
    raw = spark.read.schema(REVIEW_JSON).option("mode", "PERMISSIVE").json(path)
    return raw.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        F.try_to_timestamp(F.col("date"), F.lit(DATE_FORMAT)).alias("date"),
        F.col("_metadata.file_modification_time").alias("ingested_at"))

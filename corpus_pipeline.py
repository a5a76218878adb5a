"""From raw documents to subword ids: filter, deduplicate, decontaminate, redact, encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read again as the
documents of the next one, so a stage that fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastecircle.llm import decontaminate, near_duplicates, quality, secrets, subwords, tables
from tastecircle.session import fresh_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, tables.benchmark(spark, data_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the remaining texts by a label."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into subword ids, next to the other columns."""
    return subwords.encode_documents(docs, subwords.read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("subword ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result is read from the last stage's files."""
    docs = tables.documents(spark, data_dir)
    folder = fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Readers for the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id long, text string"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(os.path.join(data_dir, "documents.parquet"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK).parquet(os.path.join(data_dir, "benchmark.parquet"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(os.path.join(data_dir, "pages.parquet"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS).parquet(os.path.join(data_dir, "embeddings.parquet"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(os.path.join(data_dir, "labels.parquet"))

"""Readers for the landed tables, with declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastecircle.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table with its declared schema.

    Columns the caller does not select are pruned at the scan and filters on
    them are pushed into it.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def user_dump_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of later dump files, in the form of ``user_lines``."""
    return read_table(spark, data_dir, "user_dump_updates")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def target_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_requests")

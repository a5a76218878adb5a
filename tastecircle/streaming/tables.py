"""Append-only tables written by streaming jobs: one folder of rows per micro-batch.

Each micro-batch writes its rows to ``<table>/batch=<id>``, overwriting that
folder, so a batch replayed after a failure replaces its own earlier attempt
and no input is applied twice. Tables with one current row per key are kept by
streaming.keyed_table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH}={batch_id:012d}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All upsert rows with their batch number (an empty frame when nothing was written yet)."""
    reader = spark.read.option("basePath", table_dir)
    try:
        return reader.parquet(os.path.join(table_dir, f"{BATCH}=*"))
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} long")


def latest_by(rows: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Per key, the row with the greatest ordering value (a grouped max over a struct)."""
    values = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max(F.struct(*[o.alias(f"_o{k}") for k, o in enumerate(order_cols)],
                          *[F.col(c) for c in values])).alias("_b")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values])

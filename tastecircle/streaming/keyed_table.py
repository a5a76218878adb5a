"""A table that a stream keeps current by key, batch after batch, without ever rewriting what is published.

Every micro-batch adds one folder with the rows it changed; every so many batches the current rows are written again in
full, so that reading never merges more than a bounded number of folders. Full copies are stored in buckets of one
column, and a batch that touches few users reads only their buckets.

A folder counts from the moment its success marker is there. Batch k reads what batches before k left, so a batch that is
repeated after a failure finds the same state, replaces its own folder and applies its input once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.sources.text_files import complete_folders
from tastecircle.streaming.tables import BATCH, batch_path, latest_by

BUCKET = "bucket"
CHANGES, FULL = "changes", "full"


@dataclass(frozen=True)
class KeyedTable:
    """The table under ``path`` with one row per ``keys``; ``columns`` is its schema as DDL.

    buckets and compact_every must stay the same for the life of the table's folder; the rest may be reopened freely.
    """

    path: str
    columns: str
    keys: tuple[str, ...]
    bucket_by: str = "user_id"
    buckets: int = 64
    compact_every: int = 16

    def _folders(self, spark: SparkSession, kind: str, first: int, end: int | None) -> list[str]:
        found = complete_folders(spark, os.path.join(self.path, kind), f"{BATCH}=*")
        number = lambda p: int(p.rsplit("=", 1)[1])
        return sorted(p for p in found if number(p) >= first and (end is None or number(p) < end))

    def _read(self, spark: SparkSession, kind: str, folders: list[str]) -> DataFrame:
        schema = f"{self.columns}, {BATCH} long, {BUCKET} int"
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", os.path.join(self.path, kind)).parquet(*folders)

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def current(self, spark: SparkSession, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The current rows, or those that held before a batch; with ``of``, only for the users whose ids it lists."""
        full = self._folders(spark, FULL, 0, before)[-1:]
        first = int(full[0].rsplit("=", 1)[1]) + 1 if full else 0
        rows = self._read(spark, FULL, full).unionByName(self._read(spark, CHANGES, self._folders(spark, CHANGES, first, before)))
        if of is not None:
            ids = of.select(F.col(of.columns[0]).alias(self.bucket_by)).distinct()
            touched = [r[0] for r in ids.select(self._bucket(self.bucket_by)).distinct().collect()]
            rows = rows.where(F.col(BUCKET).isin(touched)).join(ids, self.bucket_by, "left_semi")
        names = [f.split()[0] for f in self.columns.split(",")]
        return latest_by(rows.drop(BUCKET), list(self.keys), [BATCH]).select(*names)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Store the batch's rows, each replacing the one with the same key."""
        spark = rows.sparkSession
        bucketed = lambda df: df.withColumn(BUCKET, self._bucket(self.bucket_by))
        folder = lambda kind: batch_path(os.path.join(self.path, kind), batch_id)
        bucketed(rows).write.mode("overwrite").parquet(folder(CHANGES))
        if (batch_id + 1) % self.compact_every == 0 and not self._folders(spark, FULL, batch_id, batch_id + 1):
            current = bucketed(self.current(spark, before=batch_id + 1)).hint("rebalance", BUCKET)
            current.write.mode("overwrite").partitionBy(BUCKET).parquet(folder(FULL))

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no reader needs any more once two full copies follow them; a retention job may delete them."""
        full = self._folders(spark, FULL, 0, None)
        if len(full) < 2:
            return []
        last = int(full[-2].rsplit("=", 1)[1])
        return self._folders(spark, CHANGES, 0, last + 1) + full[:-2]

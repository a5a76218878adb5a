"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (broadcast only when a side is measured small, skew splitting
# for hot keys) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tastecircle", extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (local runs and tests) is a fresh folder made here.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tastecircle-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder for one run's outputs."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


@contextmanager
def scratch_folder(spark: SparkSession, label: str):
    """A new folder under the shared folder that is removed at the end of the block, with what was written there."""
    path = fresh_run_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keep(df):
    """Write a frame once to the shared checkpoint folder and read it from there afterwards."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

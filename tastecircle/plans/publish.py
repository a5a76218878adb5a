"""Publishing several tables together, so that readers see all of the new ones or all of the old ones.

Every run writes its tables into a new folder. A run becomes the current one by a marker that is created once
everything is written; its name carries the run's number and folder, so creating it is one atomic step on any store. A
run that fails leaves no marker, and the tables published before it stay as they were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastecircle.sources.text_files import create_file, file_names

RUNS, MARKERS = "runs", "published"


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the run published last, or None."""
    names = file_names(spark, os.path.join(root, MARKERS))
    return os.path.join(root, RUNS, max(names).split("-", 1)[1]) if names else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables published last."""
    run = current_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing was published under {root}")
    return spark.read.parquet(os.path.join(run, name))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write the tables into a folder of their own, then make it the current one; returns the folder."""
    run = uuid.uuid4().hex
    folder = os.path.join(root, RUNS, run)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(os.path.join(folder, name))
    last = max((int(n.split("-", 1)[0]) for n in file_names(spark, os.path.join(root, MARKERS))), default=0)
    create_file(spark, os.path.join(root, MARKERS, f"{last + 1:012d}-{run}"))
    return folder

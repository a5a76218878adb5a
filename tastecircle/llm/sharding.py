"""Contiguous shards of nearly equal size in bytes.

Documents are put in order of id over range partitions. The bytes of each partition, summed up over the
partitions before it, tell every task where its first document lies in the whole corpus; running sums give the
rest. The corpus is then cut at equal distances. Only one total for each partition and one for each shard reach
the driver, and texts are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.session import keep

SHARDS = 8


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32): UTF-8 bytes plus one for the separator; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def contiguous_shards(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (position in the shard, from 0) to rows with doc_id, size and text_crc32.

    A row belongs to the shard in which its first byte lies, so shards differ by less than one document from the
    ideal size. Rows with the same id keep a fixed order by checksum; a null id comes first.
    """
    order = ["doc_id", "text_crc32", "size"]
    placed = keep(sizes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    parts = sorted(placed.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    ends = np.cumsum([(r[1], r[2]) for r in parts], axis=0, dtype=np.int64).reshape(-1, 2)
    total = int(ends[-1, 0]) if parts else 0
    before = {r[0]: (int(e[0] - r[1]), int(e[1] - r[2])) for r, e in zip(parts, ends)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte = row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if byte is None:
                byte, row = before[batch.column("part")[0].as_py()]
            size = batch.column("size").to_numpy()
            ends = byte + np.cumsum(size)
            # Whole cuts are compared as integers, so no rounding moves a document.
            shard = np.searchsorted(cuts, ends - size, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(shard.astype(np.int32)), pa.array(row + np.arange(len(size)))],
                ["doc_id", "size", "text_crc32", "shard", "row"])
            byte, row = int(ends[-1]), row + len(size)

    cuts = np.array([-(-total * s // shards) for s in range(shards)], np.int64)
    numbered = placed.mapInArrow(number, "doc_id long, size long, text_crc32 long, shard int, row long")
    first = {r[0]: r[1] for r in numbered.groupBy("shard").agg(F.min("row")).collect()}
    start = F.element_at(F.create_map(*[F.lit(x) for pair in first.items() for x in pair]), F.col("shard")) if first else F.lit(0)
    return numbered.withColumn("slot", (F.col("row") - start).cast("long")).drop("row")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; sizes of the shards are near equal."""
    shards = contiguous_shards(document_sizes(tables.documents(spark, data_dir)))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

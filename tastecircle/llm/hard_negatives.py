"""Hard negatives for contrastive training: rows of another label that score close to a positive, but not too close.

Every anchor opens windows of scores, and each window takes the best k rows in it. First one window over all rows of the
anchor's label gives its positives; then each positive opens a window over the other labels, whose bounds are shares of
its own score.

Windows are filled by a threshold join. A row is indexed by its strongest dimensions only: those left out have so small a
norm that, with any anchor, they could not lift the score to the threshold. Scores are accumulated over the index, pairs
that the remaining norms can't bring to the threshold are dropped, and the others are finished exactly. Thresholds start
high, at what a bounded sample of rows suggests, and are lowered for the windows that stay open, so that the result
is that of comparing everything.

Anchors and rows are dealt into blocks of bounded size by a hash of their id, and each pair of blocks is one group, so
neither a frequent label nor a vector that occurs very often gathers in one task. Scores are whole numbers; equal ones go
to the smaller id, and the thresholds include the id, so copies of one vector can't flood a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.vectors import finite_vectors, matrix, same_length
from tastecircle.session import keep

POSITIVES, NEGATIVES = 5, 10
# Tenths of the positive's score between which a negative must lie.
LOW_TENTHS, HIGH_TENTHS = 3, 9
# Rows that first thresholds are read from, about; they only decide where the search starts.
SAMPLE_ROWS = 8_192
# A group compares at most about so many rows with so many anchors.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 32_768
LEAST_ROWS = 2_048
# Scores held at once in a task.
PAIRS = 1 << 22
STEP = 8

MATCH = "anchor_id long, place int, vec_id long, score long"
MATCH_TYPES = {"anchor_id": pa.int64(), "place": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}


def pair_scores(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Inner products of anchors and rows; pairs that can't reach the anchor's least score may be given as -inf."""
    order = np.argsort(-np.square(rows).sum(0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    edges = np.arange(0, rows.shape[1] + STEP, STEP)
    # Norms of what is left of each vector from every edge on, rounded up.
    left = lambda m: np.sqrt(np.stack([np.square(m[:, e:]).sum(1) for e in edges], 1)) * (1 + 1e-12)
    of_anchors, of_rows = left(anchors), left(rows)
    # The index holds a row's dimensions up to the first edge behind which no anchor can find enough.
    indexed = (of_rows * of_anchors.max(0) >= least.min()).sum(1)
    indexed = np.minimum(indexed, len(edges) - 1)
    longest = np.argsort(-indexed, kind="stable")
    rows, of_rows, indexed = rows[longest], of_rows[longest], indexed[longest]
    scores = np.zeros((len(anchors), len(rows)))
    ends = [int(np.searchsorted(-indexed, -step, "left")) for step in range(len(edges) - 1)]
    for start, n in zip(edges, ends):
        scores[:, :n] += anchors[:, start:start + STEP] @ rows[:n, start:start + STEP].T
    alive = scores + of_anchors[:, indexed] * of_rows[np.arange(len(rows)), indexed] >= least[:, None]
    if alive.sum() * 32 < alive.size:
        a, r = np.nonzero(alive)
        scores[a, r] = np.einsum("ij,ij->i", anchors[a], rows[r])
    else:
        for start, n in zip(edges, ends):
            scores[:, n:] += anchors[:, start:start + STEP] @ rows[n:, start:start + STEP].T
    scores[~alive] = -np.inf
    back = np.empty_like(longest)
    back[longest] = np.arange(len(longest))
    return scores[:, back]


def fill(anchors: dict, rows: dict, k: int, same: bool) -> dict:
    """The best k rows of each window, as columns anchor (position), place, row (position), score and rank from 0.

    anchors has id, label, x, and for each window upper, cut and cut_id: scores run from upper down to cut, and at cut
    itself only up to cut_id.
    """
    found = []
    at_once = max(1, PAIRS // len(rows["id"]))
    for first in range(0, len(anchors["id"]), at_once):
        part = {name: values[first:first + at_once] for name, values in anchors.items()}
        scores = pair_scores(part["x"], rows["x"], part["cut"].min(1))
        scores[((part["label"][:, None] == rows["label"]) != same) | (part["id"][:, None] == rows["id"])] = -np.inf
        for place in range(part["upper"].shape[1]):
            upper, cut, cut_id = (part[name][:, place, None] for name in ("upper", "cut", "cut_id"))
            inside = np.where((scores <= upper) & ((scores > cut) | ((scores == cut) & (rows["id"] <= cut_id))), scores, -np.inf)
            if k < inside.shape[1]:
                inside[inside < np.partition(inside, -k, axis=1)[:, -k, None]] = -np.inf
            a, r = np.nonzero(inside > -np.inf)
            order = np.lexsort((rows["id"][r], -inside[a, r], a))
            a, r = a[order], r[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            best = rank < k
            found.append((a[best] + first, np.full(best.sum(), place, np.int32), r[best], inside[a, r][best], rank[best]))
    return {name: np.concatenate(c) for name, c in zip(("anchor", "place", "row", "score", "rank"), zip(*found))}


def _arrays(table: pa.Table, scale: int) -> dict:
    """The columns of a table with at least one row, lists as matrices."""
    wide = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    return {"id": table.column("vec_id").to_numpy(), "label": table.column("label").to_numpy(), "x": matrix(table.column("vector"), scale),
            **{name: wide(name) for name in table.schema.names if name in ("upper", "lower", "cut", "cut_id")}}


class Rows:
    """The rows to search: ids, labels and vectors of one length, written once, with their number and a small sample."""

    def __init__(self, rows: DataFrame, scale: int):
        usable, _, self.count = same_length(finite_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vector"), "vector")
        self.scale, self.frame = scale, keep(usable.select("vec_id", "label", "vector"))
        spark = rows.sparkSession
        self.blocks = max(-(-self.count // BLOCK_ROWS), min(2 * spark.sparkContext.defaultParallelism, -(-self.count // LEAST_ROWS)))
        drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(max(self.count, 1))) < SAMPLE_ROWS
        self.sample = self.frame.where(drawn).limit(2 * SAMPLE_ROWS).toArrow()

    def with_cuts(self, anchors: DataFrame, k: int, same: bool, rank: int) -> DataFrame:
        """Start each window at its rank-th best row of the sample, or at its lower bound where the sample has fewer."""
        scale, sample = self.scale, anchors.sparkSession.sparkContext.broadcast(self.sample)

        def run(batches):
            rows = _arrays(sample.value, scale) if sample.value.num_rows else None
            for batch in batches:
                if not batch.num_rows:
                    continue
                a = _arrays(pa.Table.from_batches([batch]), scale)
                a |= {"cut": a["lower"].copy(), "cut_id": np.full(a["lower"].shape, np.iinfo(np.int64).max)}
                if rows:
                    best = fill(a, rows, k, same)
                    last = best["rank"] == rank - 1
                    at = best["anchor"][last], best["place"][last]
                    a["cut"][at], a["cut_id"][at] = best["score"][last], rows["id"][best["row"][last]]
                lists = [pa.array(a[name].tolist(), pa.list_(kind)) for name, kind in (("cut", pa.float64()), ("cut_id", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "cut", "cut_id"])

        return anchors.mapInArrow(run, anchors.selectExpr("*", "array(0D) AS cut", "array(0L) AS cut_id").schema)

    def search(self, anchors: DataFrame, k: int, same: bool) -> DataFrame:
        """The best k rows from each window's upper bound down to its cut."""
        scale, blocks = self.scale, self.blocks
        groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))
        # Both sides' keys must have one type: groups of different types are hashed apart and never meet.
        block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = anchors.withColumn("part", block(groups, "anchor")).withColumn("block", every(blocks))
        right = self.frame.withColumn("part", every(groups)).withColumn("block", block(blocks, "row"))

        def run(of_anchors: pa.Table, of_rows: pa.Table) -> pa.Table:
            if not of_anchors.num_rows or not of_rows.num_rows:
                return pa.table({name: pa.array([], kind) for name, kind in MATCH_TYPES.items()})
            a, rows = _arrays(of_anchors, scale), _arrays(of_rows, scale)
            best = fill(a, rows, k, same)
            return pa.table({"anchor_id": a["id"][best["anchor"]], "place": best["place"], "vec_id": rows["id"][best["row"]],
                             "score": best["score"].astype(np.int64)})

        found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(run, MATCH)
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def fill_windows(self, anchors: DataFrame, k: int, same: bool) -> DataFrame:
        """(anchor_id, place, rank, vec_id, score): the best k rows of every window.

        anchors carries vec_id, label, vector and the windows' bounds as arrays of doubles, upper and lower. The first
        search goes as far down as should give some four times k rows; anchors with a window still open are searched
        again, down to a score that k rows of the sample are known to reach.
        """
        share = max(1.0, self.count / max(1, self.sample.num_rows))
        rank = min(k, int(np.ceil(4 * k / share)))
        started = keep(self.with_cuts(anchors, k, same, rank))
        found = keep(self.search(started, k, same))
        if rank == k:
            return found
        full = found.where(F.col("rank") == k).groupBy("anchor_id").agg(F.count(F.lit(1)).alias("full"))
        # A window that was searched down to its lower bound is done, however few rows it has.
        done = F.size(F.filter(F.arrays_zip("cut", "lower"), lambda w: w["cut"] <= w["lower"]))
        still_open = keep(started.join(full, F.col("vec_id") == F.col("anchor_id"), "left")
                          .where(F.coalesce("full", F.lit(0)) + done < F.size("upper")).select(*anchors.columns))
        again = self.search(self.with_cuts(still_open, k, same, k), k, same)
        return found.join(still_open.select(F.col("vec_id").alias("anchor_id")), "anchor_id", "left_anti").unionByName(again)


def mine(rows: DataFrame, is_anchor, scale: int, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor among the rows.

    rows has distinct vec_id, label and vector, whose entries are multiplied by scale and rounded down before scoring.
    Rows with a null id, label or vector, or with a null or non-finite entry, take no part; nor do vectors of another length than
    most. An anchor without another row of its label, or whose windows are empty, gives no rows. A positive with a
    negative score has an empty window.
    """
    searched = Rows(rows, scale)
    anchors = keep(searched.frame.where(is_anchor))
    one = lambda value: F.array(F.lit(value))
    near = keep(searched.fill_windows(anchors.withColumn("upper", one(float("inf"))).withColumn("lower", one(float("-inf"))), positives, True))
    # Bounds are whole numbers: the scores nearest to them from inside.
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.floor(F.col("score") * HIGH_TENTHS / F.lit(10)).cast("double").alias("upper"),
        F.ceil(F.col("score") * LOW_TENTHS / F.lit(10)).cast("double").alias("lower")))).alias("w"))
    # Every anchor gets the same number of windows; those without a positive are empty.
    padded = lambda name, none: F.concat(F.col(f"w.{name}"), F.array_repeat(F.lit(none), F.lit(positives) - F.size("w"))).alias(name)
    bounds = windows.select("anchor_id", padded("upper", float("-inf")), padded("lower", float("inf")))
    far = searched.fill_windows(anchors.join(bounds, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), negatives, False)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding against all others, with entries in steps of 1/256.

    Every seventh embedding counts under the next label, as mislabelled rows would.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = tables.embeddings(spark, data_dir).select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return mine(rows, F.col("vec_id") % 100 == 0, 256)

"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification, connected classes.

Documents are compared by their five-word shingles, in lower case. A signature samples shingles with probabilities
in proportion to their weight, which grows with the logarithm of how often a shingle occurs: shingles arrive as
Poisson processes, the faster the heavier they are, each arrival falls on a random place of the signature, and the
first one on each place wins. A document stops as soon as no later arrival can win, after few arrivals for each
shingle. Two signatures agree in a place with the probability Jaccard similarity of the documents.

Copies with the same words are reduced to one representative first. Representatives that agree in a whole band meet
in a bucket. Pairs count as linked if the exact Jaccard similarity of their shingles is 0.8 or more; a class is what
links and copies connect. Links are found in two passes:

1. Each member of a bucket is compared with its leader, the one that shares its bands with the most documents, which
   is the original among edited copies. Pairs of bands form finer buckets in which large ones fall apart.
2. Members of a bucket that are still in different classes are compared with each other in blocks of bounded size: by
   longer signatures first, and by their shingles where the signatures leave 0.8 possible. A task keeps track of which
   classes it has joined and returns one link for each joining, so its output never exceeds its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import CHUNK_BYTES, Fingerprints, chunks, mixed, words
from tastecircle.operators.components import min_labels
from tastecircle.session import keep

SHINGLE = 5
SIMILARITY = 0.8
# Two documents at the limit share none of 20 bands of 4 places once in 40,000 times.
BANDS, ROWS = 20, 4
# Places of the longer signatures, one byte each. Of pairs at the limit, one in 20,000 agrees in fewer places than four
# standard deviations below what is expected.
FINE, DEVIATIONS = 512, 4
# Members of a bucket in one block, and bytes of signatures and shingles that a task compares at a time.
BLOCK, TASK_BYTES = 1000, 1 << 26
# Ids of up to this many documents to drop (8 bytes each) are broadcast; more are joined by shuffle.
MAX_BROADCAST_IDS = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GOLDEN = 0x9E3779B97F4A7C15


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and fingerprint of every shingle of a chunk, and a fingerprint of each row's words.

    A text with fewer words than a shingle has one shingle of all its words; a text without words has none.
    """
    found = words(~_SPACE[data], offsets)
    prints = Fingerprints(Fingerprints(data).of(found.starts, found.ends), 1)
    ends = found.first[1:][found.rows()]
    start = np.flatnonzero((np.arange(len(ends)) + size <= ends) | (np.arange(len(ends)) == found.first[:-1][found.rows()]))
    return found.rows()[start], prints.of(start, np.minimum(start + size, ends[start])), prints.of(found.first[:-1], found.first[1:])


def signatures(row: np.ndarray, shingle: np.ndarray, n_rows: int, places: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The shingle that wins each place of each row's signature, and the number of distinct shingles of each row."""
    distinct, first, counts = np.unique(mixed(shingle + row.astype(np.uint64) * np.uint64(_GOLDEN)), return_index=True, return_counts=True)
    row, shingle, rate = row[first], shingle[first], 1 + np.log(counts)
    n_distinct = np.bincount(row, minlength=n_rows)
    best, winner = np.full(n_rows * places, np.inf), np.zeros(n_rows * places, np.uint64)
    time, arrival = np.zeros(len(row)), 0
    while len(row):
        arrival += 1
        draw = mixed(shingle + np.uint64(arrival * _GOLDEN % 2**64))
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / rate
        place = row * places + (mixed(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(best, place, time)
        won = best[place] == time
        winner[place[won]] = shingle[won]
        open_ = time < best.reshape(n_rows, places).max(1)[row]
        row, shingle, rate, time = row[open_], shingle[open_], rate[open_], time[open_]
    return winner.reshape(n_rows, places), n_distinct


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of the buckets of each row: one for each band, and one for each pair of neighbouring bands."""
    bands = np.stack([Fingerprints(signature[:, i * ROWS:(i + 1) * ROWS].ravel()).of(
        np.arange(len(signature)) * ROWS, np.arange(1, len(signature) + 1) * ROWS) + np.uint64(i) for i in range(BANDS)], 1)
    return np.concatenate((bands, mixed(bands + mixed(np.roll(bands, -1, 1)))), 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            row, shingle, content = shingles(data, offsets)
            signature, n = signatures(row, shingle, end - first)
            keys = bucket_keys(signature).view(np.int64)
            part = pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array(content.view(np.int64)), pa.array(n),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))],
                ["doc_id", "content", "n", "keys"])
            yield part.filter(pa.array(n > 0))


def _distinct(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of the distinct shingles of each row."""
    keys, first = np.unique(mixed(shingle + row.astype(np.uint64) * np.uint64(_GOLDEN)), return_index=True)
    return row[first], keys


def similarities(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Exact Jaccard similarity of the shingles of each pair of texts."""
    out = np.zeros(len(one))
    for first, end, data, offsets in chunks(one):
        [(_, _, data_b, offsets_b)] = chunks(other.slice(first, end - first), 1 << 60)
        (row_a, keys_a), (row_b, keys_b) = _distinct(*shingles(data, offsets)[:2]), _distinct(*shingles(data_b, offsets_b)[:2])
        shared, in_a, in_b = (np.bincount(r, minlength=end - first) for r in (row_a[np.isin(keys_a, keys_b, assume_unique=True)], row_a, row_b))
        out[first:end] = shared / np.maximum(in_a + in_b - shared, 1)
    return out


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, and signatures of them whose share of equal places estimates the plain Jaccard similarity."""
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text"), CHUNK_BYTES // 4):
            row, shingle, _ = shingles(data, offsets)
            _, distinct = np.unique(mixed(shingle + row.astype(np.uint64) * np.uint64(_GOLDEN)), return_index=True)
            distinct.sort()
            row, shingle = row[distinct], shingle[distinct]
            signature, _ = signatures(row, shingle, end - first, FINE)
            starts = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array([s.tobytes() for s in mixed(signature).astype(np.uint8)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(shingle.view(np.int64)))],
                ["doc_id", "signature", "shingles"])


def _joining_links(limit: float):
    """Links between members of each unit of a task that reach the limit and join two classes."""
    least = FINE * limit - DEVIATIONS * (FINE * limit * (1 - limit)) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        unit, label, doc = (table.column(c).to_numpy() for c in ("unit", "label", "doc_id"))
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, FINE)
        lists = table.column("shingles").combine_chunks()
        n = lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(n) - n
        values, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.lexsort((label, unit))
        unit, label, doc, n, signature, begin = unit[order], label[order], doc[order], n[order], signature[order], starts[order]
        new_unit = np.diff(unit, prepend=unit[0] - 1) != 0
        new_class = new_unit | (np.diff(label, prepend=label[0] - 1) != 0)
        # Each row meets the rows of its unit that follow its own class, unless both classes have been joined meanwhile.
        after = lambda new: np.append(np.flatnonzero(new)[1:], len(new))[np.cumsum(new) - 1]
        links, held, joined = [], np.zeros(len(values), bool), label.copy()
        for i, (a, b) in enumerate(zip(after(new_class).tolist(), after(new_unit).tolist())):
            if a == b:
                continue
            other = a + np.flatnonzero((joined[a:b] != joined[i]) & (np.minimum(n[a:b], n[i]) >= limit * np.maximum(n[a:b], n[i])))
            other = other[np.count_nonzero(signature[other] == signature[i], axis=1) >= least]
            if not len(other):
                continue
            mine = shingle[begin[i]:begin[i] + n[i]]
            held[mine] = True
            ends = np.cumsum(n[other])
            at = np.arange(ends[-1]) + np.repeat(begin[other] - ends + n[other], n[other])
            shared = np.add.reduceat(held[shingle[at]].astype(np.int64), ends - n[other])
            held[mine] = False
            for j in other[shared / (n[i] + n[other] - shared) >= limit]:
                if joined[i] != joined[j]:
                    links.append((doc[i], doc[j]))
                    joined[joined == joined[j]] = joined[i]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return run


def _verify(limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(similarities(batch.column("text_a"), batch.column("text_b")) >= limit))
    return run


def _pairs_with_leaders(in_bucket: DataFrame, limit: float) -> DataFrame:
    """(a, b) of each member of a bucket and the bucket's leader."""
    company = in_bucket.groupBy("doc_id").agg(F.sum("size").alias("company"))
    leaders = in_bucket.join(company, "doc_id").groupBy("key").agg(F.max(F.struct("company", "doc_id", "n")).alias("leader"))
    # Sets that differ more in size than the limit allows need no comparison.
    return (in_bucket.join(leaders, "key")
            .where((F.col("doc_id") != F.col("leader.doc_id")) & (F.least("n", "leader.n") >= limit * F.greatest("n", "leader.n")))
            .select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct())


def _links_across_classes(in_bucket: DataFrame, labels: DataFrame, text: DataFrame, limit: float) -> DataFrame:
    """(a, b) of members of a bucket that reach the limit and join different classes."""
    # Two members are compared already. Pairs of bands only repeat what meets in a band.
    labelled = (in_bucket.where((F.col("size") > 2) & (F.col("place") < BANDS)).join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("key", "size", "doc_id", "n", F.coalesce("label", "doc_id").alias("label")))
    mixed_up = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    members = keep(labelled.join(mixed_up, "key", "left_semi"))
    fine = (text.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(_sign_finely, "doc_id long, signature binary, shingles array<long>"))
    # A unit is two blocks of a bucket, so every two members meet in one; a bucket of one block is a unit.
    blocks = F.ceil(F.col("size") / BLOCK)
    units = (members.withColumn("block", F.pmod(F.xxhash64("doc_id", "key"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .where((F.col("block") != F.col("other")) | (blocks == 1))
             .select("doc_id", "n", "label", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))
    parts = 32 + (units.agg(F.sum(FINE + 8 * F.col("n"))).first()[0] or 0) // TASK_BYTES
    return (units.join(fine, "doc_id").withColumn("part", F.pmod("unit", F.lit(parts)))
            .groupBy("part").applyInArrow(_joining_links(limit), "a long, b long").distinct())


def _verified(pairs: DataFrame, text: DataFrame, limit: float) -> DataFrame:
    """The pairs whose exact similarity reaches the limit."""
    compared = (pairs.join(text.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(text.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b"))
    return compared.mapInArrow(_verify(limit), "a long, b long")


def _classes(links: DataFrame) -> DataFrame:
    """(id, label) of all linked documents."""
    edges = keep(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    return min_labels(edges.select(F.col("a").alias("user_id")).distinct(), edges)


def _joined_classes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label) after further links, which join whole classes."""
    for end in ("a", "b"):
        links = (links.join(labels.select(F.col("id").alias(end), "label"), end, "left")
                 .withColumn(end, F.coalesce("label", end)).drop("label"))
    joined = keep(_classes(links.select("a", "b").distinct()).select(F.col("id").alias("old"), F.col("label").alias("new")))
    moved = labels.join(joined, labels["label"] == joined["old"], "left").select("id", F.coalesce("new", "label").alias("label"))
    # Documents without a link so far are classes of their own.
    alone = joined.join(labels, joined["old"] == labels["id"], "left_anti").select(F.col("old").alias("id"), F.col("new").alias("label"))
    return moved.unionAll(alone)


def near_duplicate_classes(docs: DataFrame, limit: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document with words; the class id is the smallest document id of the class.

    Texts that are null or have no words are not compared and do not appear. Rows that repeat an id count as one
    document; rows without an id are left out.
    """
    text = docs.where("doc_id IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    signed = keep(text.mapInArrow(_sign, "doc_id long, content long, n long, keys array<long>"))
    copies = signed.groupBy("content", "n").agg(F.min("doc_id").alias("copy_of"))
    members = keep(signed.select("doc_id", "content", "n").join(copies, ["content", "n"]).select("doc_id", "copy_of").distinct())

    single = signed.join(members.where("doc_id = copy_of").select("doc_id").distinct(), "doc_id", "left_semi")
    in_bucket = single.select("doc_id", "n", F.posexplode("keys").alias("place", "key"))
    sizes = in_bucket.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    in_bucket = keep(in_bucket.join(sizes, "key"))
    links = keep(_verified(_pairs_with_leaders(in_bucket, limit), text, limit))
    labels = _classes(links)
    more = keep(_links_across_classes(in_bucket, labels, text, limit))
    if not more.isEmpty():
        labels = _joined_classes(labels, more)
    return (members.join(labels.withColumnRenamed("id", "copy_of"), "copy_of", "left")
            .select("doc_id", F.coalesce("label", "copy_of").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, limit: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest id; documents without words or id all stay."""
    extra = keep(near_duplicate_classes(docs, limit).where("doc_id != class_id").select("doc_id"))
    if extra.count() <= MAX_BROADCAST_IDS:
        extra = F.broadcast(extra)
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of its class; a document unlike all others is a class of its own."""
    docs = tables.documents(spark, data_dir)
    return (docs.select("doc_id").join(near_duplicate_classes(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))

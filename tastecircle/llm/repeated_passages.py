"""Removal of passages that an earlier document already has, exact to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id. Whole copies are
settled first, by a digest of their text. The rest is a suffix array that is sorted in parts and only as far as
needed:

1. Every window of 50 bytes has an anchor, its 16-byte string with the smallest fingerprint. Equal windows have
   equal anchors, so a window whose anchor no other document has is unique. This leaves few suffixes to sort.
2. Suffixes are partitioned by their leading string, the anchor: splitters from a sample of the texts cut the alphabet
   into ranges of about the same size.
3. Each part sorts its suffixes word by word and marks those that an earlier document has too. Splitters are whole
   anchors, so equal suffixes never lie on both sides of a boundary.

An anchor that is in many documents counts once for each block of documents. Suffixes with the same text are compared
once for each chunk of documents: the later ones are settled on the spot. Strings that a sample finds in many documents
are anchors only where a window has no other, so the ends of a frequent passage, where each document goes on
differently, have anchors of their own. So frequent passages gather nowhere.
Documents without an id take no part; a null text counts as empty. Rows that repeat an id are judged each by its own
text: none of them is earlier than the others. They are told apart by a hash of the text, as rows with the same id and
text lose the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import Fingerprints, chunks, mixed
from tastecircle.session import keep

WINDOW, GRAM = 50, 16
# Bytes of text for each part of the suffix array, and anchors of a block of documents.
PART_BYTES, BLOCK_ANCHORS = 4 << 20, 1_000_000
MAX_BROADCAST_IDS = 1_000_000
# Bytes of text in the sample for frequent strings, and the documents and share of it that make a string frequent.
SAMPLE_BYTES, FREQUENT_DOCS, FREQUENT_SHARE = 4 << 20, 10, 0.01
# Ranges of leading strings, few enough for the sample to cut them evenly. Past this number, a range has several parts.
MAX_RANGES = 1 << 14


def frequent_strings(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Sorted fingerprints of the 16-byte strings that many of the texts have."""
    found = [np.zeros(0, np.uint64)]
    for row, end, data, offsets in chunks(texts):
        counts = np.maximum(np.diff(offsets) - GRAM + 1, 0)
        owner = np.repeat(np.arange(end - row), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][owner]
        prints = Fingerprints(data).of(at, at + GRAM)
        _, first = np.unique(prints + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        found.append(prints[first])
    prints, counts = np.unique(np.concatenate(found), return_counts=True)
    return prints[counts >= max(FREQUENT_DOCS, FREQUENT_SHARE * len(texts))]


def _among(prints: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Places of the fingerprints that are frequent; a table of their first bits rules out most others."""
    if not len(frequent):
        return np.zeros(0, np.int64)
    table = np.zeros(1 << 20, bool)
    table[frequent >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[prints >> np.uint64(44)])
    return maybe[frequent[np.minimum(np.searchsorted(frequent, prints[maybe]), len(frequent) - 1)] == prints[maybe]]


def window_anchors(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows inside a row, in order, the row of each, and the fingerprint and start of its anchor."""
    size = len(data)
    if size < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(size - GRAM + 1)
    prints = Fingerprints(data).of(at, at + GRAM)
    # The place in the low bits makes the first of equal strings the anchor.
    low = np.uint64((1 << max(24, size.bit_length())) - 1)
    rank = prints >> np.uint64(1)
    rank[_among(prints, frequent)] |= np.uint64(1 << 63)
    least = (rank & ~low) | at.astype(np.uint64)
    span = WINDOW - GRAM + 1
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:size - WINDOW + 1], least[span - reach:][:size - WINDOW + 1])
    counts = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][row]
    anchor = (least[start] & low).astype(np.int64)
    return start, row, prints[anchor], anchor


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key. Anchors are the least fingerprints of their windows, so they are scrambled to spread evenly."""
    return ((mixed(keys) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 16-byte strings at the given places, which compare in alphabetical order."""
    if not len(at):
        return np.zeros(0, f"S{GRAM}")
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]).view(f"S{GRAM}").ravel()


def splitters(texts: pa.Array | pa.ChunkedArray, frequent: np.ndarray, ranges: int) -> np.ndarray:
    """Leading strings that cut the suffixes of the texts into ranges of about the same number of different anchors."""
    found = [np.zeros(0, f"S{GRAM}")]
    for _, _, data, offsets in chunks(texts):
        *_, anchor = window_anchors(data, offsets, frequent)
        found.append(_strings(data, np.unique(anchor)))
    found = np.unique(np.concatenate(found))
    return np.unique(found[np.linspace(0, len(found) - 1, min(ranges, MAX_RANGES) + 1).astype(np.int64)[1:-1]]) if len(found) else found


def range_of(leading: np.ndarray, keys: np.ndarray, cuts: np.ndarray, parts: int) -> np.ndarray:
    """The part of each suffix, by its leading string and the fingerprint of that."""
    fold = -(-parts // MAX_RANGES)
    return (np.searchsorted(cuts, leading, "right") * fold + part_of(keys, fold)).astype(np.int32)


def _by_part(keys: np.ndarray, docs: np.ndarray, parts: int, told: bool) -> Iterator[dict]:
    """Rows of packed anchors, one for each part. Told ones need no comparison and are dealt by document."""
    where = part_of(docs.view(np.uint64) if told else keys, parts)
    order = np.argsort(where, kind="stable")
    keys, docs, where = keys[order], docs[order], where[order]
    cuts = np.flatnonzero(np.diff(where, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(where)]):
        first = int(docs[a:b].min())
        near = docs[a:b] - first
        yield {"part": int(where[a]), "told": told, "keys": keys[a:b].tobytes(), "first": first,
               "docs": (near.astype(np.uint32) if near.max() < 1 << 32 else near).tobytes()}


PACKED = pa.schema([("part", pa.int32()), ("told", pa.bool_()), ("keys", pa.binary()), ("first", pa.int64()), ("docs", pa.binary())])


def _pack_anchors(parts: int, frequent: np.ndarray):
    def pack(keys: list[np.ndarray], docs: list[np.ndarray]) -> pa.RecordBatch:
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])))
        keys, docs = keys[new], docs[new]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        shared = ~first | np.concatenate((~first[1:], [False]))
        rows = [*_by_part(keys[first], docs[first], parts, False)]
        if shared.any():
            rows += _by_part(keys[shared], docs[shared], parts, True)
        return pa.RecordBatch.from_pylist(rows, PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, held = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, end, data, offsets in chunks(batch.column("text")):
                _, owner, key, _ = window_anchors(data, offsets, frequent)
                new = np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))[:len(key)]
                keys.append(key[new])
                docs.append(ids[row:end][owner[new]])
                held += int(new.sum())
                if held >= BLOCK_ANCHORS:
                    yield pack(keys, docs)
                    keys, docs, held = [], [], 0
        if held:
            yield pack(keys, docs)
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """(doc_id, anchor) of the anchors in a part that several documents have."""
    keys, docs, told = [], [], []
    for r in table.to_pylist():
        keys.append(np.frombuffer(r["keys"], np.uint64))
        docs.append(np.frombuffer(r["docs"], np.uint32 if len(r["docs"]) < len(r["keys"]) else np.int64).astype(np.int64) + r["first"])
        told.append(np.full(len(keys[-1]), r["told"]))
    keys, docs, told = np.concatenate(keys), np.concatenate(docs), np.concatenate(told)
    asked = np.flatnonzero(~told)
    asked = asked[np.argsort(keys[asked])]
    same = keys[asked][1:] == keys[asked][:-1]
    told[asked[:-1][same]] = told[asked[1:][same]] = True
    return pa.table({"doc_id": docs[told], "anchor": keys[told].view(np.int64)})


def _suffixes(parts: int, frequent: np.ndarray, cuts: np.ndarray):
    """Runs of windows with the same shared anchor, as the text that they span.

    Where an earlier document of the chunk has the same text, the end of the run takes the place of the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("anchors").is_valid())
            ids, hashes, lists = batch.column("doc_id").to_numpy(), batch.column("text_hash").to_numpy(), batch.column("anchors")
            for row, end, data, offsets in chunks(batch.column("text")):
                start, owner, key, anchor = window_anchors(data, offsets, frequent)
                mine = lists.slice(row, end - row)
                wanted = np.stack((np.repeat(np.arange(end - row), mine.value_lengths().to_numpy()).astype(np.uint64), mine.flatten().to_numpy().view(np.uint64)))
                pair = lambda row, key: key + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                hit = np.flatnonzero(np.isin(pair(owner, key), pair(*wanted)))
                new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(key[hit], prepend=np.uint64(0)) != 0) | (np.diff(owner[hit], prepend=-1) != 0))
                a, b = start[hit[new]], start[hit[np.append(new[1:], len(hit)) - 1]] + WINDOW if len(hit) else start[:0]
                source = owner[hit[new]]
                text, docs, begin = data.tobytes(), ids[row:end][source], offsets[:-1][source]
                texts, earliest = [text[i:j] for i, j in zip(a.tolist(), b.tolist())], {}
                for t, doc in zip(texts, docs.tolist()):
                    earliest[t] = min(doc, earliest.get(t, doc))
                told = docs > np.array([earliest[t] for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(told, part_of(docs.view(np.uint64), parts), range_of(_strings(data, anchor[hit[new]]), key[hit[new]], cuts, parts))), pa.array(docs),
                     pa.array(hashes[row:end][source]), pa.array(a - begin), pa.array(b - begin, mask=~told), pa.array(texts, pa.binary(), mask=told)],
                    ["part", "doc_id", "text_hash", "start", "end", "text"])
    return run


def _repeats(table: pa.Table) -> pa.Table:
    """(doc_id, text_hash, start, end) of the windows in a part that an earlier document has, joined where they follow each other."""
    told = table.filter(table.column("end").is_valid()).select(["doc_id", "text_hash", "start", "end"])
    table = table.filter(table.column("end").is_null())
    return pa.concat_tables([told, _late_windows(table)]) if len(table) else told


def _late_windows(table: pa.Table) -> pa.Table:
    docs, hashes, start = (table.column(c).to_numpy() for c in ("doc_id", "text_hash", "start"))
    texts = table.column("text").combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    counts = np.diff(ends) - WINDOW + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = ends[:-1][owner] + shift
    # Suffixes as 64-bit words, compared word by word; only those still equal to a neighbour go on to the next word.
    word = np.lib.stride_tricks.sliding_window_view(data, 8)
    group, order = np.zeros(len(at), np.int64), np.arange(len(at))
    for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        value = np.ascontiguousarray(word[at[order] + step]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((value, group))
        order, value, group = order[by], value[by], group[by]
        new = np.concatenate(([True], (np.diff(group) != 0) | (value[1:] != value[:-1])))
        group = np.cumsum(new)
        tied = ~new | np.concatenate((~new[1:], [False]))
        order, group = order[tied], group[tied]
        if not len(order):
            break
    if not len(order):
        return pa.table({"doc_id": docs[:0], "text_hash": hashes[:0], "start": start[:0], "end": start[:0]})
    first = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0)))
    earliest = np.repeat(np.minimum.reduceat(docs[owner[order]], first), np.diff(np.append(first, len(order))))
    late = np.sort(order[docs[owner[order]] > earliest])
    new = np.flatnonzero((np.diff(late, prepend=-2) != 1) | (np.diff(owner[late], prepend=-1) != 0))
    last = late[np.append(new[1:], len(late)) - 1] if len(late) else late
    head = late[new]
    place = lambda i: start[owner[i]] + shift[i]
    return pa.table({"doc_id": docs[owner[head]], "text_hash": hashes[owner[head]], "start": place(head), "end": place(last) + WINDOW})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): byte ranges that an earlier document has, for the documents that have any; ranges may overlap.

    Each span carries the hash of the text that it belongs to; ``with_spans`` joins them to their rows.
    """
    text = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = keep(text.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"), F.md5("text").alias("digest"))
                   .where(F.col("size") >= WINDOW))
    originals = digests.groupBy("digest", "size").agg(F.min("doc_id").alias("original"))
    copies = keep(digests.join(originals, ["digest", "size"]).where("doc_id > original").select("doc_id", "text_hash", "size").distinct())
    copy_ids = copies.select("doc_id", "text_hash")
    rest = text.withColumn("text_hash", F.xxhash64("text")).join(
        F.broadcast(copy_ids) if copies.count() <= MAX_BROADCAST_IDS else copy_ids, ["doc_id", "text_hash"], "left_anti").select("doc_id", "text")
    parts = 32 + int((digests.agg(F.sum("size")).first()[0] or 0) // PART_BYTES)

    size = max(1, (parts - 32) * PART_BYTES)
    sample = (text.where(F.octet_length("text").between(WINDOW, SAMPLE_BYTES // 64)).sample(min(1.0, SAMPLE_BYTES / size), 1)
              .select("text").toArrow().column("text"))
    frequent = frequent_strings(sample)
    cuts = splitters(sample, frequent, parts)

    packed = rest.mapInArrow(_pack_anchors(parts, frequent), "part int, told boolean, keys binary, first long, docs binary")
    shared = packed.groupBy("part").applyInArrow(_shared_anchors, "doc_id long, anchor long")
    anchors = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # The same join as that of the texts with the result, so that Spark moves the texts once for both.
    suffixes = (docs.select("doc_id", "text").join(anchors, "doc_id", "left").withColumn("text_hash", F.xxhash64("text"))
                .mapInArrow(_suffixes(parts, frequent, cuts), "part int, doc_id long, text_hash long, start long, end long, text binary"))
    found = suffixes.groupBy("part").applyInArrow(_repeats, "doc_id long, text_hash long, start long, end long")
    whole = copies.select("doc_id", "text_hash", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    return found.unionAll(whole).groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("spans"))


def with_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans): all documents, each with the byte ranges of its text that an earlier document has."""
    mine = F.filter("spans", lambda s: s["text_hash"] == F.xxhash64("text"))
    return docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left").withColumn("spans", mine)


def remove_spans(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes of a text outside the spans, the number of removed bytes, and the number of gaps they leave."""
    data, kept, done, gaps = (text or "").encode(), [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > done or not gaps:
            kept.append(data[done:start])
            gaps += 1
        done = max(done, end)
    kept = b"".join([*kept, data[done:]])
    return kept, len(data) - len(kept), gaps


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its bytes, how many of them are removed in how many runs, and a digest of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [remove_spans(t.as_py(), s.as_py()) for t, s in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(k) + n for k, n, _ in out], pa.int64()), pa.array([n for _, n, _ in out], pa.int64()),
                 pa.array([g for *_, g in out], pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k, *_ in out], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (with_spans(tables.documents(spark, data_dir))
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))

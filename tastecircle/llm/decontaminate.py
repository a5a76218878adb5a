"""Benchmark decontamination: find benchmark passages in training text and drop the documents holding them.

Training text is cut into shards of about a megabyte. Each shard gets a suffix array over its words: the
positions of all words, ordered by the fingerprint of the words that follow up to the window length. Every
benchmark window is then looked up in that array by binary search, which gives all its occurrences, and
occurrences that continue each other are joined into the longest verbatim matches.

Text is compared as words of letters, digits and non-ASCII characters, with A-Z in lower case. An item
shorter than the window counts as one window of its own length; an item or document without words (null
and empty text included) matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import Fingerprints, Words, chunks, words

WINDOW = 10
# Benchmark text is searched in blocks of at most this many bytes, one pass over the documents each.
BLOCK_BYTES = 32 << 20

_LETTERS = np.zeros(256, np.uint8)
for _range in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[slice(*_range)] = np.arange(*_range)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)

MATCH = pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                   ("start_byte", pa.int64()), ("end_byte", pa.int64())])
SEARCHED = ("doc_id long, n_words long, "
            "matches array<struct<item_id string, first_word long, n_words long, start_byte long, end_byte long>>")


def _word_prints(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, Fingerprints]:
    plain = _LETTERS[data]
    found = words(plain > 0, offsets)
    return found, Fingerprints(Fingerprints(plain).of(found.starts, found.ends), 1)


@dataclass
class Windows:
    """Distinct windows of one length, in order of fingerprint, with where each occurs in the items."""

    length: int
    keys: np.ndarray
    begins: np.ndarray
    items: np.ndarray
    places: np.ndarray


def index_items(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> tuple[list[str | None], list[Windows]]:
    """Item ids, and the windows of all items by length."""
    keys: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for row, end, data, offsets in chunks(pa.array([t for _, t in items], pa.string())):
        found, prints = _word_prints(data, offsets)
        counts = np.diff(found.first)
        for length in np.unique(np.minimum(counts, window)):
            if length == 0:
                continue
            mine = counts >= window if length == window else counts == length
            start = np.flatnonzero(mine[found.rows()])
            rows = found.rows()[start]
            fits = start + length <= found.first[rows + 1]
            start, rows = start[fits], rows[fits]
            keys.setdefault(int(length), []).append((prints.of(start, start + length), rows + row, start - found.first[rows]))
    out = []
    for length, parts in sorted(keys.items()):
        k, item, place = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(k, kind="stable")
        distinct, begins = np.unique(k[order], return_index=True)
        out.append(Windows(length, distinct, np.append(begins, len(k)), item[order], place[order]))
    return [i for i, _ in items], out


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges low..high, and the index of its range."""
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which], which


def search(data: np.ndarray, offsets: np.ndarray, windows: list[Windows]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The shard's words, a mark for each word inside a match, and the longest matches as (item, first word, words)."""
    found, prints = _word_prints(data, offsets)
    n = len(found.starts)
    marks = np.zeros(n + 1, np.int64)
    ends = found.first[1:][found.rows()]
    matches = [np.zeros((0, 3), np.int64)]
    for w in windows:
        suffixes = np.flatnonzero(np.arange(n) + w.length <= ends)
        heads = prints.of(suffixes, suffixes + w.length)
        order = np.argsort(heads)
        suffixes, heads = suffixes[order], heads[order]
        at, which = _spread(np.searchsorted(heads, w.keys, "left"), np.searchsorted(heads, w.keys, "right"))
        if not len(at):
            continue
        np.add.at(marks, suffixes[at], 1)
        np.add.at(marks, suffixes[at] + w.length, -1)
        item_at, hit = _spread(w.begins[which], w.begins[which + 1])
        item, start = w.items[item_at], suffixes[at][hit]
        shift = start - w.places[item_at]
        order = np.lexsort((start, shift, item))
        item, start, shift = item[order], start[order], shift[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(start) != 1))))
        last = np.append(new[1:], len(item)) - 1
        matches.append(np.stack([item[new], start[new], start[last] - start[new] + w.length], 1))
    return found, np.cumsum(marks[:-1]) > 0, np.concatenate(matches)


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


def _search_batches(index, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search one block of items and add to the matches of earlier blocks; the text goes on unless this is the last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, windows = index.value
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                found, _, matches = search(data, offsets, windows)
                lists: list[list[dict]] = (batch.column("matches")[row:end].to_pylist() if "matches" in batch.schema.names
                                           else [[] for _ in range(end - row)])
                doc_of = np.searchsorted(found.first, matches[:, 1], "right") - 1
                for (item, first, n), doc in zip(matches.tolist(), doc_of.tolist()):
                    lists[doc].append({"item_id": ids[item], "first_word": first - int(found.first[doc]), "n_words": n,
                                       "start_byte": int(found.starts[first] - offsets[doc]),
                                       "end_byte": int(found.ends[first + n - 1] - offsets[doc])})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:end], pa.array(np.diff(found.first)), pa.array(lists, pa.list_(MATCH)),
                     *([] if last else [batch.column("text")[row:end]])], ["doc_id", "n_words", "matches", *([] if last else ["text"])])
    return run


def item_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items as (id, text), in lists of bounded size; the driver holds one list at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row[1] or "") > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its word count, and the longest matches with their places in words and bytes."""
    context = docs.sparkSession.sparkContext
    found, index = docs.select("doc_id", "text"), None
    for block in item_blocks(benchmark):
        if index:
            found = found.mapInArrow(_search_batches(index, False), SEARCHED + ", text string")
        index = context.broadcast(index_items(block, window))
    return found.mapInArrow(_search_batches(index, True), SEARCHED)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    context = docs.sparkSession.sparkContext

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, windows = index.value
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, end, data, offsets in chunks(batch.column("text")):
                    found, hit, _ = search(data, offsets, windows)
                    keep[row:end] = _per_row(hit, found.first) == 0
                yield batch.filter(pa.array(keep))
        return run

    for block in item_blocks(benchmark):
        docs = docs.mapInArrow(clean(context.broadcast(index_items(block, window))), docs.schema)
    return docs


def words_covered(matches):
    """Words inside at least one match, as a column."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("start"), (m["first_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found.

    ``longest_match`` is the length in words of the longest verbatim match, 0 without one. Items without an id
    mark words but are not listed.
    """
    items = tables.benchmark(spark, data_dir)
    found = find_matches(tables.documents(spark, data_dir), items)
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.withColumn("n_hit", words_covered("matches")).select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"))

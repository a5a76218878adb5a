"""Whole columns of text as numpy byte arrays: chunking, word boundaries and rolling fingerprints.

Texts arrive from Spark as Arrow string columns, whose UTF-8 bytes lie back to back in one buffer.
The functions here work on that buffer without a Python loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Odd multipliers for polynomial fingerprints modulo 2**64, with their inverses.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    A null text counts as empty. A text longer than the limit forms a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(base), run(pow(base, -1, 1 << 64))


class Fingerprints:
    """Fingerprints of any slice of a sequence, from prefix sums: equal slices give equal values."""

    def __init__(self, values: np.ndarray, which: int = 0):
        size = 1 << max(CHUNK_BYTES.bit_length(), int(len(values)).bit_length())
        powers, self._inverse = _powers(_BASES[which], size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    """Words of a chunk: byte range of each, and for each row its first word (one more entry ends the last row)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(in_word: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of True in ``in_word``, cut where a new row begins."""
    breaks = np.zeros(len(in_word) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], in_word[:-1])) if len(in_word) else in_word
    after = np.concatenate((in_word[1:], [False])) if len(in_word) else in_word
    starts = np.flatnonzero(in_word & (~before | breaks[:-1]))
    ends = np.flatnonzero(in_word & (~after | breaks[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mapped(batch: pa.RecordBatch, drop: list[str] = (), **columns: pa.Array) -> pa.RecordBatch:
    """The batch without the dropped columns, with the given ones replaced in place or added at the end."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in drop}
    kept |= columns
    return pa.RecordBatch.from_arrays(list(kept.values()), list(kept))

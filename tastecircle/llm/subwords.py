"""Encoding text to the subword ids of a SentencePiece model of kind BPE, and decoding.

Text is cut into words that no piece can cross, and each different word is segmented once. Words of equal length
advance together through a Viterbi search in numpy: at every position the hashes of all substrings ending there
probe the sorted hashes of the pieces, and the best last piece of every word is kept as a backpointer.

A BPE model ranks merges instead of giving probabilities, so the search is over admissible neighbours: two pieces
may stand side by side only if merging would have left them so. That leaves one last piece for every position, and
the same ids as merging gives. A character without a piece is written as its bytes, which makes decoding exact;
so is a literal U+2581, the sign that stands for a space in pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import Fingerprints, chunks, mapped

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Segmented words that an encoder remembers; when there are more, it starts afresh.
MAX_KNOWN_WORDS = 1_000_000


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge completes a piece; None if merging never arrives at it."""
    parts = list(piece)
    while len(parts) > 2:
        options = [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
        if not options:
            return None
        _, i = min(options)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class SortedKeys:
    """Distinct 64-bit keys in order, looked up by binary search after a glance at a bitmap of their hashes."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._seen = np.zeros(1 << 21, bool)
        self._seen[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given keys are present, and the place of each of those."""
        maybe = np.flatnonzero(self._seen[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == keys[maybe]
        return maybe[hit], at[hit]


@dataclass
class Pieces:
    """The tables of a model. Index 0 stands for a character without a piece; piece ids are shifted by one."""

    keys: SortedKeys
    key_ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: SortedKeys
    pair_rank: np.ndarray
    characters: np.ndarray
    longest: int
    byte_ids: np.ndarray
    surface: list[bytes]

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = reader.get_piece_size()
        names = [reader.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        ids = {names[i]: i + 1 for i in plain}
        merged = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: -reader.get_score(i))
        order = {names[i]: r for r, i in enumerate(merged, 1)}
        rank, left, right = np.zeros(n + 1, np.int64), np.arange(n + 1), np.arange(n + 1)
        usable, pairs = [i for i in plain if len(names[i]) == 1], {}
        for i in merged:
            name = names[i]
            for cut in range(1, len(name)):
                if name[:cut] in ids and name[cut:] in ids:
                    pairs[ids[name[:cut]] * (n + 1) + ids[name[cut:]]] = order[name]
            parts = _last_merge(name, order)
            if parts and parts[0] in ids and parts[1] in ids:
                usable.append(i)
                rank[i + 1], left[i + 1], right[i + 1] = order[name], ids[parts[0]], ids[parts[1]]
        text = np.frombuffer("".join(names[i] for i in usable).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(names[i]) for i in usable])
        keys = Fingerprints(text).of(np.concatenate(([0], ends[:-1])), ends)
        by_key, by_pair = np.argsort(keys), np.array(sorted(pairs), np.uint64)
        byte_ids = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        surface = [name.replace(SPACE, " ").encode() for name in names]
        for b, i in enumerate(byte_ids):
            surface[i] = bytes([b])
        return cls(SortedKeys(keys[by_key]), np.array(usable)[by_key] + 1, rank, left, right, SortedKeys(by_pair), np.array([pairs[p] for p in by_pair.tolist()]),
                   np.array(sorted(ord(names[i]) for i in plain if len(names[i]) == 1), np.uint32), max(map(len, ids)), byte_ids, surface)

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b side by side.

        Merges are undone from the last to the first on both sides of the border. The pieces are stable if no two
        that ever touched there would have merged with each other before the merge that is undone next to them.
        """
        answer, which = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(which):
            met, at = self.pairs.find((a * len(self.rank) + b).view(np.uint64))
            broken = np.zeros(len(which), bool)
            broken[met] = self.pair_rank[at] < limit[met]
            answer[which[broken]] = False
            undo_a, rank_a, rank_b = self.rank[a] > self.rank[b], self.rank[a], self.rank[b]
            # Of two equal merges the left one comes first.
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            on = ~broken & ((rank_a > 0) | (rank_b > 0))
            a, b, limit, which = a[on], b[on], limit[on], which[on]
        return answer

    def segment(self, prints: Fingerprints, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, back to back, and the number of pieces in each word."""
        n = len(starts)
        last, size = np.zeros((length + 1, n), np.int64), np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            # All pieces that could end here, of every size and for every word, are looked up at once.
            begin = np.arange(end - 1, max(end - self.longest, 0) - 1, -1)
            row, words = np.nonzero((size[begin] > 0) | (begin == 0)[:, None])
            begin = begin[row]
            hit, at = self.keys.find(prints.of(starts[words] + begin, starts[words] + end))
            words, begin, piece = words[hit], begin[hit], self.key_ids[at]
            fits = begin == 0
            inner = np.flatnonzero(begin)
            fits[inner] = self.stable(last[begin[inner], words[inner]], piece[inner])
            last[end][words[fits]], size[end][words[fits]] = piece[fits], end - begin[fits]
        back, place = np.zeros((length, n), np.int64), np.full(n, length)
        for step in range(length - 1, -1, -1):
            on = place > 0
            back[step][on] = last[place[on], np.flatnonzero(on)]
            place[on] -= size[place[on], np.flatnonzero(on)]
        return back.T[back.T > 0], (back > 0).sum(0)


class Encoder:
    """Encodes chunks of text and remembers the words that it has segmented."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.known, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, prints: Fingerprints, starts: np.ndarray, lengths: np.ndarray) -> None:
        ids, counts, learned = [self.ids], [], []
        for length in np.unique(lengths):
            mine = lengths == length
            found, sizes = self.pieces.segment(prints, starts[mine], int(length))
            learned.append(keys[mine])
            counts.append(sizes)
            ids.append((found - 1).astype(np.int32))
        sizes = np.concatenate([*counts, np.zeros(0, np.int64)])
        self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(sizes) - sizes))
        self.counts = np.concatenate((self.counts, sizes))
        self.known = np.concatenate([self.known, *learned])
        self.ids = np.concatenate(ids)
        order = np.argsort(self.known)
        self.known, self.begins, self.counts = self.known[order], self.begins[order], self.counts[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and the number of ids before each text and at the end."""
        spaced = [" " + t if t else "" for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in spaced]))).astype(np.int64)
        text = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32).copy()
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        literal, space = text == ord(SPACE), text == 32
        text[space] = ord(SPACE)
        at = np.minimum(np.searchsorted(self.pieces.characters, text), len(self.pieces.characters) - 1)
        unknown = literal | (self.pieces.characters[at] != text)
        begins = unknown.copy()
        begins[1:] |= (space[1:] & ~space[:-1]) | unknown[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(text))
        words = np.flatnonzero(~unknown[starts])
        prints = Fingerprints(text)
        keys = prints.of(starts[words], ends[words])
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        distinct, first = np.unique(keys, return_index=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        first = words[first[new]]
        self._learn(distinct[new], prints, starts[first], ends[first] - starts[first])

        # Ids of known words are copied from the table; the bytes of other characters come after it.
        odd = np.flatnonzero(unknown[starts])
        raw = [chr(c).encode() for c in text[starts[odd]].tolist()]
        table = np.concatenate((self.ids, self.pieces.byte_ids[np.frombuffer(b"".join(raw), np.uint8)].astype(np.int32)))
        begin, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if len(words):
            place = np.searchsorted(self.known, keys)
            begin[words], count[words] = self.begins[place], self.counts[place]
        count[odd] = [len(r) for r in raw]
        begin[odd] = len(self.ids) + np.cumsum(count[odd]) - count[odd]
        before = np.concatenate(([0], np.cumsum(count)))
        ids = table[np.arange(before[-1]) - np.repeat(before[:-1], count) + np.repeat(begin, count)]
        return ids, before[np.searchsorted(starts, offsets)]


def decode(ids: list[int], pieces: Pieces) -> str:
    return b"".join([pieces.surface[i] for i in ids])[1:].decode()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``token_ids`` and ``decodes``, which tells that decoding them gives the text back; a null text has null ids."""
    # A worker process keeps the encoder, and so the words it knows, from one task to the next.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(Pieces.load(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for row, end, _, _ in chunks(batch.column("text")):
                part = batch.slice(row, end - row)
                texts = part.column("text").to_pylist()
                ids, before = encoder.encode([t or "" for t in texts])
                missing = np.append([t is None for t in texts], False)
                lists = pa.ListArray.from_arrays(pa.array(before.astype(np.int32), mask=missing), pa.array(ids))
                same = [t is None or decode(ids[a:b].tolist(), encoder.pieces) == t for t, a, b in zip(texts, before, before[1:])]
                yield mapped(part, drop=["text"], token_ids=lists, decodes=pa.array(same, pa.bool_()))

    kept = docs.drop("token_ids", "decodes")
    return kept.mapInArrow(run, kept.drop("text").selectExpr("*", "CAST(NULL AS array<int>) AS token_ids", "CAST(NULL AS boolean) AS decodes").schema)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's subword ids, their number, and whether they decode to the text."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, read_model()).withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long"))

"""Language identification word by word, with a linear-chain conditional random field.

Each word votes for a language through its first and last letters, its letter groups and itself as an entry of the
lexicon; learned transition weights say how likely neighbouring words change language. Forward-backward combines
both into a probability for each word, so a document that switches language gets a label for each passage. The
document's language is the one with the most probability over all its words.

The model is fitted on a bounded number of labelled documents per language. They are written in one language each,
so switches are taught by chains put together from passages of different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import Fingerprints, Words, chunks, mapped, words

# Different labelled texts that the model is fitted on, for each language.
TRAINING_DOCUMENTS = 100
# Words are labelled in chains of this length; a chain never crosses documents.
CHAIN = 64
PASSAGE = 16
FEATURE_BITS = 18
GROUPS = (2, 3, 4)
STEPS, RATE, DECAY = 25, 0.3, 1e-6

_LETTERS = np.zeros(256, bool)
for _first, _end in ((0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[_first:_end] = True


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of a chunk, and for each of them the feature numbers of its bytes, one row per kind of feature.

    Column i belongs to byte i: the letter groups that begin there, and at a word's first byte its affixes and the
    word itself. Feature 0 stands for none.
    """
    found = words(_LETTERS[data], offsets)
    prints, size = Fingerprints(data), len(data)
    end_of = np.zeros(size, np.int64)
    lengths = found.ends - found.starts
    at = np.repeat(found.starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    end_of[at] = np.repeat(found.ends, lengths)
    rows = np.zeros((len(GROUPS) + 3, size), np.int32)
    number = lambda starts, ends, kind: ((prints.of(starts, ends) + np.uint64(kind * 0x632BE59BD9B4E019 % 2**64)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) | 1
    for kind, n in enumerate(GROUPS):
        begin = np.flatnonzero(np.arange(size) + n <= end_of)
        rows[kind, begin] = number(begin, begin + n, kind)
    s, e = found.starts, found.ends
    for kind, (a, b) in enumerate(((s, np.minimum(s + 3, e)), (np.maximum(e - 3, s), e), (s, e)), len(GROUPS)):
        rows[kind, s] = number(a, b, kind)
    return found, rows


@dataclass
class ChainModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, found: Words, features: np.ndarray) -> np.ndarray:
        """One row of language scores for each word."""
        if not len(found.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        each = self.weights[features[0]]
        for row in features[1:len(GROUPS)]:
            each += self.weights[row]
        sums = np.add.reduceat(each, found.starts)
        for row in features[len(GROUPS):]:
            sums += self.weights[row[found.starts]]
        return sums

    def probabilities(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains laid back to back: each word's language probabilities, and expected transitions."""
        order = np.argsort(-lengths, kind="stable")
        first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        emitted = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) + 1e-30
        step = np.exp(self.transitions - self.transitions.max()).astype(np.float64)
        forward, backward = np.empty_like(emitted), np.empty_like(emitted)
        alive = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
        for t, n in enumerate(alive):
            now = first[:n] + t
            f = emitted[now] * (forward[now - 1] @ step if t else 1.0)
            forward[now] = f / f.sum(1, keepdims=True)
        expected = np.zeros_like(step)
        backward[first + lengths - 1] = 1.0
        for t in range(len(alive) - 1, 0, -1):
            now = first[:alive[t]] + t
            ahead = emitted[now] * backward[now]
            b = ahead @ step.T
            total = (forward[now - 1] * b).sum(1, keepdims=True)
            expected += (forward[now - 1] / total).T @ ahead * step
            backward[now - 1] = b / b.sum(1, keepdims=True)
        both = forward * backward
        return both / both.sum(1, keepdims=True), expected


def chain_lengths(first: np.ndarray, limit: int = CHAIN) -> np.ndarray:
    """Lengths of the chains that rows of words are cut into."""
    counts = np.diff(first)
    full = -(-counts // limit)
    lengths = np.full(full.sum(), limit)
    last = np.cumsum(full)[counts > 0] - 1
    lengths[last] = counts[counts > 0] - (full[counts > 0] - 1) * limit
    return lengths


def train(samples: list[tuple[str, str]], seed: int = 0) -> ChainModel:
    """Fit the model to (language, text) samples by gradient ascent on the likelihood of their chains."""
    languages = sorted({lang for lang, _ in samples})
    label_of = np.array([languages.index(lang) for lang, _ in samples], np.int64)
    table, labels, rng = [], [], np.random.default_rng(seed)
    for row, end, data, offsets in chunks(pa.array([t.lower() for _, t in samples], pa.string())):
        found, features = word_features(data, offsets)
        owner = np.repeat(np.arange(len(found.starts)), found.ends - found.starts)
        inside = np.repeat(found.starts, found.ends - found.starts) + np.arange(len(owner)) - np.repeat(np.cumsum(found.ends - found.starts) - (found.ends - found.starts), found.ends - found.starts)
        table.append((np.tile(owner, len(features)), features[:, inside].ravel(), len(found.starts)))
        labels.append(label_of[row:end][found.rows()])
    before = np.cumsum([0, *(n for *_, n in table)])
    word = np.concatenate([w + b for (w, _, _), b in zip(table, before)])
    feature, labels = np.concatenate([f for _, f, _ in table]), np.concatenate(labels)
    word, feature = word[feature > 0], feature[feature > 0]

    # Passages in random order, so that about every other chain holds a switch of language.
    n = len(labels)
    place = np.concatenate([np.arange(p * PASSAGE, min(n, (p + 1) * PASSAGE)) for p in rng.permutation(-(-n // PASSAGE))] or [np.zeros(0, int)])
    lengths = chain_lengths(np.array([0, n]))
    starts = np.zeros(n, bool)
    starts[np.cumsum(lengths)[:-1]] = True
    truth = labels[place]
    inner = ~starts[1:]
    count = len(languages)
    observed = np.bincount(truth[:-1][inner] * count + truth[1:][inner], minlength=count * count).reshape(count, count)

    model = ChainModel(languages, np.zeros((1 << FEATURE_BITS, count), np.float32), np.zeros((count, count)))
    seen_w, seen_t = np.full(model.weights.shape, 1e-6, np.float32), np.full((count, count), 1e-6)
    for _ in range(STEPS if count > 1 else 0):
        scores = np.stack([np.bincount(word, model.weights[feature, k], n) for k in range(count)], 1)
        likely, expected = model.probabilities(scores[place], lengths)
        error = np.zeros((n, count))
        error[place] = -likely
        error[np.arange(n), labels] += 1
        gradient = np.stack([np.bincount(feature, error[word, k], 1 << FEATURE_BITS) for k in range(count)], 1) / n - DECAY * model.weights
        change = (observed - expected) / n
        seen_w += gradient ** 2
        seen_t += change ** 2
        model.weights += (RATE * gradient / np.sqrt(seen_w)).astype(np.float32)
        model.transitions += RATE * change / np.sqrt(seen_t)
    return model


def training_sample(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """Up to ``per_language`` different texts of each language, as (language, text).

    They are chosen among fingerprints, so copies of a text count as one and can't displace the others of their language.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("mark"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("mark"), "mark")
    chosen = (usable.select("lang", "mark").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("lang", "mark"))
    # At most per_language rows for each language; copies are merged before they reach the driver.
    return sorted((r[0], r[1]) for r in usable.join(F.broadcast(chosen), ["lang", "mark"]).select("lang", "text").distinct().collect())


SEGMENT = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])


def label_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, the runs of words in one language, in place of the text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, names = shared.value, np.array([*shared.value.languages, "und"], object)
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                found, features = word_features(data, offsets)
                likely, _ = model.probabilities(model.scores(found, features), chain_lengths(found.first))
                sums = np.concatenate((np.zeros((1, likely.shape[1])), np.cumsum(likely, 0)))
                sums = sums[found.first[1:]] - sums[found.first[:-1]]
                counts = np.diff(found.first)
                best = np.where(counts > 0, sums.argmax(1), len(names) - 1)
                score = np.clip(sums.max(1) / np.maximum(counts, 1), 0, 1)
                label, owner = likely.argmax(1), found.rows()
                new = np.flatnonzero(np.concatenate(([True], (np.diff(label) != 0) | (np.diff(owner) != 0)))[:len(label)])
                runs = pa.StructArray.from_arrays(
                    [pa.array(names[label[new]], pa.string()), pa.array(new - found.first[owner[new]]), pa.array(np.diff(np.append(new, len(label))))],
                    fields=list(SEGMENT))
                yield mapped(batch.slice(row, end - row), drop=["text"], lang_pred=pa.array(names[best], pa.string()), score=pa.array(score),
                             segments=pa.ListArray.from_arrays(pa.array(np.searchsorted(new, found.first).astype(np.int32)), runs))

    text = docs.drop("lang_pred", "score", "segments").withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    schema = text.drop("text").selectExpr(
        "*", "'' AS lang_pred", "0D AS score", "CAST(NULL AS array<struct<lang:string,first_word:bigint,n_words:bigint>>) AS segments").schema
    return text.mapInArrow(run, schema)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, chosen by id, is held out from training."""
    docs = tables.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = training_sample(docs.where(~held_out))
    text = docs.select("doc_id", held_out.alias("held_out"), "text")
    if not samples:
        return text.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return label_languages(text, train(samples)).select("doc_id", "held_out", "lang_pred", "score")

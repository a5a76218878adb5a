"""Toxic texts, found by a small convolutional network over hashed word embeddings.

A word's vector is the sum of hashed vectors of the word itself, its beginning and its end, so forms of a known word are
recognised too. Filters of several widths read every run of words, and each filter keeps its strongest response anywhere
in the text: one insult in a long document counts as much as in a short one. The whole text is always read.

A second output guesses the text's language from the same responses. Languages differ in how high harmless texts score,
so every language gets its own threshold, set on labelled documents kept out of the fitting. The threshold is moved to
0.7 on the scale of the returned score, which therefore means the same in every language. The language column itself
only teaches that second output; a score depends on the text alone.

The model is fitted on every labelled text, copies counted once. Each task goes once through its share of the texts, starting
from the same model; then every value moves by the mean of what the tasks that moved it did. This is repeated a few times.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import Fingerprints, chunks, mapped, words
from tastecircle.session import keep

# Texts that one task learns from, and the most words it looks at in one step unless a single text has more.
TEXTS_PER_TASK, WORDS_PER_STEP = 8_000, 500_000
THRESHOLD = 0.7
HASH_BITS, SIZE, WIDTHS, FILTERS = 16, 16, (1, 2, 3), 16
BEGINNING, END = 6, 4
ROUNDS, BATCH, RATE = 8, 64, 0.01
# One document in this many is kept for setting thresholds.
KEPT_OUT = 4
# How much a document of another language counts when a language's threshold is set, and a false alarm against a miss.
FOREIGN, ALARM = 0.02, 4.0

_PAD = max(WIDTHS) - 1
_IN_WORD = np.zeros(256, bool)
for _first, _end in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _IN_WORD[_first:_end] = True


def word_numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three hashed numbers for each word of a chunk (itself, its beginning, its end), and each row's first word.

    Rows are followed by enough zeros that no filter reads from one text into the next.
    """
    found, prints = words(_IN_WORD[data], offsets), Fingerprints(data)
    s, e = found.starts, found.ends
    parts = ((s, e), (s, np.minimum(s + BEGINNING, e)), (np.maximum(e - END, s), e))
    first = found.first + _PAD * np.arange(len(found.first))
    numbers = np.zeros((3, len(s) + _PAD * (len(found.first) - 1)), np.int32)
    at = np.arange(len(s)) + _PAD * found.rows()
    for kind, (a, b) in enumerate(parts):
        numbers[kind, at] = ((prints.of(a, b) + np.uint64(kind * 0x632BE59BD9B4E019 % 2**64)) >> np.uint64(64 - HASH_BITS)).astype(np.int32) | 1
    return numbers, first


def logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(p) - np.log1p(-p)


@dataclass
class ToxicityModel:
    """Embeddings, filters (size of a word times width, by filter) and the two outputs; shifts holds each language's threshold."""

    words: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    toxic: np.ndarray
    language: np.ndarray
    shifts: np.ndarray

    def fitted(self) -> list[np.ndarray]:
        """The arrays that learning changes."""
        return [self.words, *self.filters, self.biases, self.toxic, self.language]

    def values(self) -> np.ndarray:
        """All fitted values in rows of SIZE; the first rows are the word vectors."""
        flat = np.concatenate([v.ravel() for v in self.fitted()])
        return np.append(flat, np.zeros(-len(flat) % SIZE, np.float32)).reshape(-1, SIZE)

    def move(self, rows: np.ndarray, change: np.ndarray) -> None:
        """Add a change to the given rows of values()."""
        values = self.values()
        values[rows] += change
        flat, at = values.ravel(), 0
        for v in self.fitted():
            v[...] = flat[at:at + v.size].reshape(v.shape)
            at += v.size

    def responses(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text, not below 0, and the word where it begins."""
        count = len(first) - 1
        best, where = np.zeros((count, FILTERS * len(WIDTHS) + 1), np.float32), np.zeros((count, FILTERS * len(WIDTHS)), np.int64)
        best[:, -1] = 1
        vectors = self.words[numbers[0]] + self.words[numbers[1]] + self.words[numbers[2]]
        vectors[numbers[0] == 0] = 0
        vectors = np.concatenate((vectors, np.zeros((_PAD, SIZE), np.float32)))
        full = np.flatnonzero(np.diff(first) > _PAD)
        for k, width in enumerate(WIDTHS):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            value = sum(vectors[i:len(vectors) - _PAD + i] @ self.filters[k][i * SIZE:(i + 1) * SIZE] for i in range(width)) + self.biases[columns]
            value[numbers[0] == 0] = 0
            if len(full):
                top = np.maximum.reduceat(value, first[full], axis=0)
                best[full, columns] = np.maximum(top, 0)
                if count <= BATCH:
                    for row in full:
                        where[row, columns] = first[row] + value[first[row]:first[row + 1]].argmax(0)
        return best, where

    def scores(self, best: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic, on the scale where its language's threshold is 0.7."""
        raw = best @ self.toxic
        return 1 / (1 + np.exp(-np.clip(raw - self.shifts[(best @ self.language).argmax(1)] + logit(THRESHOLD), -50, 50)))


class Adam:
    """Step sizes that adapt to each parameter; rows of a matrix that have no gradient stay as they are."""

    def __init__(self, values: np.ndarray):
        self.values, self.mean, self.square = values, np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = 0.99 * self.square[rows] + 0.01 * gradient ** 2
        self.values[rows] -= RATE * self.mean[rows] / (np.sqrt(self.square[rows]) + 1e-7)


def learn(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, language: np.ndarray, rng: np.random.Generator) -> None:
    """Go through the texts once, minimising the error of both outputs. Only the words at a filter's strongest response have a gradient."""
    steps = {name: Adam(getattr(model, name)) for name in ("words", "biases", "toxic", "language")}
    filters = [Adam(f) for f in model.filters]
    order = rng.permutation(len(texts))
    step = np.arange(len(order)) // BATCH + np.cumsum([texts[i].shape[1] for i in order]) // WORDS_PER_STEP
    for some in np.split(order, np.flatnonzero(np.diff(step)) + 1):
        numbers = np.concatenate([texts[i] for i in some], 1)
        first = np.concatenate(([0], np.cumsum([texts[i].shape[1] for i in some])))
        best, where = model.responses(numbers, first)
        dropped = best * np.append(rng.random(best.shape[1] - 1) < 0.8, True)
        off = (1 / (1 + np.exp(-dropped @ model.toxic)) - toxic[some]) / len(some)
        guess = dropped @ model.language
        guess = np.exp(guess - guess.max(1, keepdims=True))
        guess = guess / guess.sum(1, keepdims=True)
        guess[np.arange(len(some)), language[some]] -= 1
        guess /= 4 * len(some)
        back = ((np.outer(off, model.toxic) + guess @ model.language.T) * (dropped > 0))[:, :-1].astype(np.float32)
        steps["toxic"].step(dropped.T @ off)
        steps["language"].step(dropped.T @ guess)
        steps["biases"].step(back.sum(0))
        padded = np.concatenate((numbers, np.zeros((3, _PAD), np.int32)), 1)
        touched, pull = [], []
        for k, width in enumerate(WIDTHS):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.zeros_like(model.filters[k])
            for i in range(width):
                here = padded[:, where[:, columns] + i]
                vectors = model.words[here].sum(0) * (here[0] > 0)[..., None]
                part = slice(i * SIZE, (i + 1) * SIZE)
                gradient[part] = np.einsum("nf,nfs->sf", back[:, columns], vectors)
                to_words = back[:, columns, None] * model.filters[k][part].T
                touched.append(here.reshape(3, -1))
                pull.append(np.broadcast_to(to_words.reshape(1, -1, SIZE), (3, to_words.shape[0] * FILTERS, SIZE)))
            filters[k].step(gradient)
        touched, pull = np.concatenate(touched, 1).ravel(), np.concatenate(pull, 1).reshape(-1, SIZE)
        moved = np.flatnonzero(pull.any(1) & (touched > 0))
        rows, place = np.unique(touched[moved], return_inverse=True)
        gradient = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(gradient, place, pull[moved])
        steps["words"].step(gradient, rows)


def thresholds(raw: np.ndarray, toxic: np.ndarray, language: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """Per language, the score in the middle of the range that costs least: missed toxic texts and, dearer, false alarms.

    texts tells how many documents each entry stands for. Documents of other languages count a little, which decides where a language has few of its own.
    """
    order = np.argsort(raw)
    raw, toxic, language, texts = raw[order], toxic[order], language[order], texts[order]
    edges = np.concatenate((raw[:1] - 2, (raw[1:] + raw[:-1]) / 2, raw[-1:] + 2)) if len(raw) else np.zeros(1)
    out = np.zeros(count)
    for k in range(count):
        weight = np.where(language == k, 1.0, FOREIGN) * texts
        bad, good = weight * (toxic == 1), weight * (toxic == 0)
        missed = np.append(0, np.cumsum(bad)) / max(bad.sum(), 1e-9)
        alarms = 1 - np.append(0, np.cumsum(good)) / max(good.sum(), 1e-9)
        cost = missed + ALARM * alarms
        least = edges[cost <= cost.min() + 1e-9]
        out[k] = (least[0] + least[-1]) / 2
    return out


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the word numbers of their texts."""
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            yield batch.slice(row, end - row), *word_numbers(data, offsets)


def one_pass(examples: DataFrame, model: ToxicityModel, seed: int) -> None:
    """Let every task learn from its examples, and move the model by the mean of the changes to each row of values."""
    shared = examples.sparkSession.sparkContext.broadcast(model)
    columns = [f"c{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, language = [], [], []
        for part, numbers, first in numbered(batches):
            texts += np.split(numbers, first[1:-1], 1)
            toxic += part.column("toxic").to_pylist()
            language += part.column("language").to_pylist()
        if texts:
            own = pickle.loads(pickle.dumps(shared.value))
            learn(own, texts, np.array(toxic), np.array(language), np.random.default_rng(seed))
            change = own.values() - shared.value.values()
            rows = np.flatnonzero(change.any(1))
            yield pa.record_batch([pa.array(rows.astype(np.int32)), *[pa.array(c) for c in change[rows].T.astype(np.float32)]], ["row", *columns])

    changes = examples.mapInArrow(run, "row int, " + ", ".join(f"{c} float" for c in columns))
    # As many rows as the model has, however many texts there are.
    mean = changes.groupBy("row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    model.move(mean["row"].to_numpy(), np.stack([mean[c].to_numpy() for c in columns], 1))
    shared.unpersist()


def set_thresholds(examples: DataFrame, model: ToxicityModel) -> None:
    """Set each language's threshold on labelled texts that the model was not fitted on."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers, first in numbered(batches):
            best = shared.value.responses(numbers, first)[0]
            yield pa.record_batch([pa.array((best @ shared.value.toxic).astype(np.float64)), part.column("toxic"),
                                   pa.array((best @ shared.value.language).argmax(1).astype(np.int32))], ["raw", "toxic", "guess"])

    # Counted at hundredths of a score, so that the number of rows has a bound.
    found = (examples.mapInArrow(run, "raw double, toxic int, guess int").groupBy(F.round("raw", 2).alias("raw"), "toxic", "guess")
             .agg(F.count(F.lit(1)).alias("texts")).toArrow())
    model.shifts = thresholds(*[found[c].to_numpy() for c in ("raw", "toxic", "guess", "texts")], len(model.shifts))


def train(examples: DataFrame, seed: int = 0) -> ToxicityModel:
    """Fit the model to all examples (lang, text, toxic); without any it gives every text the same low score."""
    names = sorted(r[0] for r in examples.select("lang").distinct().collect()) or [""]
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    outputs = FILTERS * len(WIDTHS)
    model = ToxicityModel(normal(1 << HASH_BITS, SIZE), [normal(w * SIZE, FILTERS) * 3 for w in WIDTHS], np.zeros(outputs, np.float32),
                          normal(outputs + 1), normal(outputs + 1, len(names)), np.zeros(len(names)))
    model.toxic[-1] = -1
    count = examples.count()
    if not count:
        model.toxic[:-1] = 0
        return model
    number = F.array_position(F.array(*map(F.lit, names)), F.col("lang")) - 1
    ready = examples.select(F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic"), number.cast("int").alias("language"))
    kept_out = F.pmod(F.xxhash64("text"), F.lit(KEPT_OUT)) == 0 if count >= 2 * KEPT_OUT else F.lit(False)
    fitted = keep(ready.where(~kept_out).repartition(math.ceil(count / TEXTS_PER_TASK)))
    for k in range(ROUNDS):
        one_pass(fitted, model, seed + k)
    set_thresholds(ready.where(kept_out) if count >= 2 * KEPT_OUT else fitted, model)
    return model


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(lang, text, toxic) of every labelled text; copies with the same language and label count as one."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    usable = docs.where("text IS NOT NULL").select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    marks = usable.select("doc_id", "lang", F.xxhash64("text").alias("mark")).join(known, "doc_id")
    different = marks.groupBy("lang", "toxic", "mark").agg(F.min("doc_id").alias("doc_id"))
    return (usable.withColumn("mark", F.xxhash64("text")).join(different, ["doc_id", "lang", "mark"])
            .dropDuplicates(["doc_id", "lang", "toxic", "mark"]).select("lang", "text", "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` (1 from a score of 0.7 on) in place of the text.

    A null or empty text, or one without a word, is scored as a text in which nothing was found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                score = model.scores(model.responses(*word_numbers(data, offsets))[0]).astype(np.float64)
                yield mapped(batch.slice(row, end - row), drop=["text"], score=pa.array(score),
                             predicted=pa.array((score >= THRESHOLD).astype(np.int32)))

    text = docs.drop("score", "predicted").withColumn("text", F.lower("text"))
    return text.mapInArrow(run, text.drop("text").selectExpr("*", "0D AS score", "0 AS predicted").schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents, chosen by id, is held out from training."""
    docs = tables.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(keep(training_texts(docs.where(~held_out), tables.labels(spark, data_dir))))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")

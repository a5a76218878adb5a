"""URL rules answered by a Bloom filter cascade.

A rule names a host with all its subdomains and the start of a path. The possible rule keys of a url are its host
suffixes joined with its path prefixes; membership of these keys in the rule list decides the verdict.

The first Bloom filter holds the listed keys. The keys of the whole corpus that pass it without being listed go
into a second filter, the listed keys that pass that one into a third, and so on until none is left. For every key
of the corpus the first filter that it fails tells exactly whether it is listed. Its false positive rate is set
from the numbers of listed and other keys, which keeps the cascade in proportion to the list, however large the
corpus is. Pages are judged where they lie: they are neither shuffled nor joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import mixed
from tastecircle.session import keep

# (action, host, path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Listed keys that one cascade may hold; at about 30 bits a key its filters stay under 64 MB.
MAX_LISTED = 16_000_000


class BloomFilter:
    """Bits over 64-bit key hashes; ``level`` makes the filters of a cascade independent of each other."""

    def __init__(self, keys: np.ndarray, rate: float, level: int):
        self.level = level
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(1.4427 * len(keys) * -math.log2(rate)))
        bits = np.zeros(self.size, bool)
        for place in self._places(keys):
            bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.hashes):
            yield (mixed(keys ^ np.uint64((self.level * 64 + i + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(self.size)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        passed = np.ones(len(keys), bool)
        for place in self._places(keys):
            passed &= (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
        return passed


@dataclass
class Cascade:
    filters: list[BloomFilter]

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Exact for every key that was listed or in the corpus when the cascade was built."""
        answer, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level, f in enumerate(self.filters):
            passed = f.holds(keys[open_])
            answer[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        answer[open_] = len(self.filters) % 2 == 1
        return answer


def build_cascade(listed: np.ndarray, universe: DataFrame) -> Cascade:
    """A cascade for the listed key hashes that is exact over ``universe``, a frame with one column ``hash``."""
    context = universe.sparkSession.sparkContext
    listed = np.unique(listed)
    others = universe.count()
    first = BloomFilter(listed, min(0.5, max(len(listed), 1) / max(others, 1) / math.sqrt(2)), 0)
    shared = context.broadcast((first, listed))

    def false_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, listed = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(first.holds(keys) & ~np.isin(keys, listed)))

    # About len(listed) / sqrt(2) keys, by the choice of the first filter's rate.
    passed = universe.mapInArrow(false_positives, "hash long").toPandas()["hash"].to_numpy(np.int64).view(np.uint64)
    filters, inside, outside = [first], listed, passed
    while len(outside):
        filters.append(BloomFilter(outside, 0.5, len(filters)))
        inside, outside = outside, inside[filters[-1].holds(inside)]
    return Cascade(filters)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """The keys that a rule for this url can have, longest first."""
    keys = [F.when((F.size(F.split(host, r"\.")) >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
            for n in labels for size in lengths]
    longest_first = F.transform(F.array_sort(F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct(-F.length(k), k.alias("key")))), lambda k: k["key"])
    return longest_first


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule and verdict to rows with page_id and url.

    The longest fitting rule decides; a url without one is not listed and so allowed. Host and path are compared as
    they stand, the host in lower case.
    """
    if len(rules) > MAX_LISTED:
        raise ValueError(f"{len(rules)} rules; one cascade holds {MAX_LISTED}. Judge the pages by parts of the list.")
    session = pages.sparkSession
    host, path = host_and_path("url")
    keys = rule_keys(F.col("host"), F.col("path"), sorted({h.count(".") + 1 for _, h, _ in rules}), sorted({len(p) for _, _, p in rules}))
    parsed = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path).withColumn("keys", keys)
    universe = keep(parsed.select(F.explode("keys").alias("key")).distinct().select(F.xxhash64("key").alias("hash")))
    hashes = {tuple(r) for r in session.createDataFrame([(a, h + p) for a, h, p in rules], "action string, key string")
              .select("action", F.xxhash64("key")).collect()}
    cascades = session.sparkContext.broadcast(
        [build_cascade(np.array([h for a, h in hashes if a == action], np.int64).view(np.uint64), universe) for action in ("allow", "block")])

    @F.pandas_udf("struct<place int, verdict string>")
    def decide(keys: pd.Series) -> pd.DataFrame:
        counts = keys.map(len).to_numpy(np.int64)
        flat = (np.concatenate(keys.to_list()) if counts.sum() else np.zeros(0)).astype(np.int64).view(np.uint64)
        allow, block = (c.listed(flat) for c in cascades.value)
        hits = np.flatnonzero(allow | block)
        row = np.repeat(np.arange(len(counts)), counts)[hits]
        rows, first = np.unique(row, return_index=True)
        place, verdict = np.zeros(len(counts), np.int32), np.full(len(counts), "allow", object)
        place[rows] = hits[first] - (np.cumsum(counts) - counts)[rows] + 1
        verdict[rows] = np.where(block[hits[first]], "block", "allow")
        return pd.DataFrame({"place": place, "verdict": verdict})

    judged = parsed.withColumn("decision", decide(F.transform("keys", lambda k: F.xxhash64(k))))
    return judged.select("page_id", "url", "host", "path",
                         F.when(F.col("decision.place") > 0, F.element_at("keys", F.greatest("decision.place", F.lit(1)))).alias("rule"),
                         "decision.verdict")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(tables.pages(spark, data_dir), RULES).drop("url")

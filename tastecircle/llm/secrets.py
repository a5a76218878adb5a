"""Secret scan: fixed patterns, and strings that compression shows to be random.

Besides assignments to password-like names, access key ids and long hexadecimal strings, secrets of unknown form
are found by their novelty. A candidate is a string of 16 or more key characters that mixes lower case, upper case and
digits, or two of them, shortly after a word such as "key" or "auth". Its surroundings and a dictionary of identifiers prime a zstandard compressor;
the bytes that the candidate adds to the compressed surroundings measure what is new in it. Names, paths and
repeated text add little, random strings add most of their length. Names of words that no dictionary has are as new as
random strings; with fewer than three digits, a string must also have unusual pairs of neighbouring characters.

A null text counts as empty and has no secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.packed_text import mapped

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(r"passw|pwd|secret|token|credential|private|auth|bearer|key", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# How far after a sensitive word a candidate may start, and how much text on each side primes the compressor.
REACH, AROUND = 40, 200
# Compressed bytes that each character of a candidate must add.
NOVELTY = 0.85
# Bytes that short surroundings may save by being compressed together with a random string.
SAVED = 4

# Words that identifiers, settings and paths in source code are made of.
IDENTIFIERS = (
    "abstract account action active address admin amount application argument array assert async attribute author "
    "authentication authorization await backend background base64 binary boolean branch browser buffer build button "
    "cache callback certificate change channel character class client cluster collection column command comment "
    "commit component config configuration connection constructor container content context controller cookie count "
    "create credential current custom database dataset datetime default define delete dependency description "
    "destination device directory document domain download element email enable encoding encrypt endpoint entity "
    "environment error event example exception execute expected export extension factory feature field filename "
    "filter format function generate global handler header height hostname identifier image implementation import "
    "index initialize input insert instance integer interface internal iterator keyboard language length library "
    "license listener local location logger manager mapping master memory message metadata method middleware model "
    "module namespace network number object operation option output package parameter parent password path pattern "
    "payload permission platform plugin pointer position prefix previous private process production profile "
    "project property protected protocol provider public query random record reference register release remote "
    "repository request required resource response result return router schema script secret security select "
    "server service session setting shared signature source static status storage stream string struct subscribe "
    "success suffix summary support system table target template test thread timeout timestamp token transaction "
    "transform type undefined update upload username utility validate value variable vector version view virtual "
    "warning website width window worker wrapper abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
).encode()


def _pair_scores() -> tuple[dict[str, float], dict[str, float]]:
    """How much likelier than by chance a character follows another in names; and for pairs that names lack, by the first."""
    known = IDENTIFIERS.decode().split()[:-3]
    text = " ".join([*known, "".join(w.title() for w in known), "_".join(known).upper(), "/".join(known), "-".join(known)])
    pairs, first = Counter(map("".join, zip(text, text[1:]))), Counter(text)
    score = lambda n, a: math.log2((n + 0.5) * 64 / (first[a] + 32))
    return {p: score(n, p[0]) for p, n in pairs.items()}, {a: score(0, a) for a in first}


PAIRS, NEW_PAIRS = _pair_scores()


def looks_random(value: str) -> bool:
    """Whether the pairs of characters are, on the whole, less likely in names than by chance."""
    return sum(PAIRS.get(a + b, NEW_PAIRS.get(a, 0.0)) for a, b in zip(value, value[1:])) < 0


class NoveltyMeter:
    """Marginal compressed size of a string after the text around it."""

    def __init__(self) -> None:
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._size = lambda text, c=zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False): len(c.compress(text.encode()))

    def __call__(self, text: str, start: int, end: int) -> float:
        """Added bytes for each character of text[start:end]."""
        around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
        return (self._size(around + text[start:end]) - self._size(around)) / (end - start)


def find_secrets(text: str | None, novelty: NoveltyMeter) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret, in order; positions count code points."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, done = list(found), 0
    for word in CONTEXT.finditer(text):
        for m in CANDIDATE.finditer(text, max(done, word.end()), min(len(text), word.end() + REACH + 16)):
            full = CANDIDATE.match(text, m.start())
            done = full.end()
            value = full[0]
            digits = sum(c.isdigit() for c in value)
            mixed = any(c.islower() for c in value) + any(c.isupper() for c in value) + (digits > 0) >= 2
            odd = mixed and looks_random(value)
            measured = odd or mixed and digits >= 3
            least = NOVELTY - (SAVED / len(value) if odd else 0)
            if measured and not any(s < full.end() and full.start() < e for s, _, e in known) and novelty(text, *full.span()) >= least:
                found.append((full.start(), 3, full.end()))
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the spans as (kind, start, end) in code points, to rows with a text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = NoveltyMeter()
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text.as_py(), novelty)]
                     for text in batch.column("text")]
            yield mapped(batch, drop=["text"], secrets=pa.array(spans, kind))

    return docs.mapInArrow(scan, docs.drop("text").selectExpr("*", "CAST(NULL AS array<struct<kind:string,start:bigint,end:bigint>>) AS secrets").schema)


def redact_secrets(docs: DataFrame, label: str = "[SECRET]") -> DataFrame:
    """Replace each secret by a label; overlapping secrets become one. ``n_chars``, where present, is counted anew."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = NoveltyMeter()
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                out, done = [], 0
                for start, _, end in find_secrets(text, novelty):
                    if start >= done:
                        out += [text[done:start], label]
                    done = max(done, end)
                texts.append("".join([*out, text[done:]]) if out else text)
            columns = {"text": pa.array(texts, pa.string())}
            yield mapped(batch, **columns)

    clean = docs.mapInArrow(redact, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: counts by kind, a digest of the pattern spans, and all spans as text."""
    found = secret_spans(tables.documents(spark, data_dir).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"), count("novel").alias("n_novel"))

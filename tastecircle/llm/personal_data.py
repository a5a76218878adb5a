"""Personal data: fixed patterns, and identifiers that their context gives away.

The patterns for mail addresses, IP addresses, card and phone numbers find what has a known form. Identifiers of
unknown form (customer numbers, account names) are found by bootstrapping. The known spans are seeds. The two words
before an identifier form a candidate pattern, such as "account number ___". A pattern is as reliable as the share
of known identifiers among the different ones that it introduces over the whole corpus. An identifier becomes known if
at least half of the patterns that introduce it are reliable, and then supports further patterns, until nothing new is
found. So numbers that stand everywhere, like 5, are not taken for personal data.

An identifier is a word with a digit, "@" or "_". The members of a list ("accounts 77123, 88231 and 99412") share the
words before the first one. Everything is made of DataFrame functions, and only words that look like identifiers leave
their documents. A null text counts as empty; rows that repeat a doc_id are kept apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.session import keep

# A match begins where the last one ended or where a run of its characters begins: trying every place inside a run
# would give the same matches in quadratic time. Possessive groups keep long matches off the call stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"

# Words end at white space, commas and semicolons. Short words may stand between the members of a list.
SPACE = r"\s,;"
IDENTIFIER = rf"(?<![^{SPACE}])[^0-9@_{SPACE}]*+[0-9@_][^{SPACE}]*+"
LIST = rf"{IDENTIFIER}(?:[{SPACE}]++(?:[^0-9@_{SPACE}]{{1,3}}[{SPACE}]++)?+{IDENTIFIER})*+"
# The leading .* lets the search begin at the end of the text.
CONTEXT = rf"(?s).*[{SPACE}]([^{SPACE}]++[{SPACE}]++[^{SPACE}]++[{SPACE}]++)$"
CLOSING = ".:!?)]}\"'"
# A pattern is reliable from this many different known identifiers on, if this share of all it introduces is known.
MIN_KNOWN, MIN_SHARE = 3, 0.6
MIN_PATTERN_SHARE = 0.5
BLOCK = 256

NO_SPANS = "CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array that is not empty.

    Adding to an array copies it, so sums are built in blocks, which are then moved up by the sum of those before.
    """
    def sums(part: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
        return F.aggregate(part, F.expr("CAST(array() AS array<int>)"), lambda done, x: F.concat(done, F.array(last(done) + x)))

    def moved(blocks: Column) -> Column:
        return _with(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(F.transform(
            blocks, lambda block, i: _with(F.when(i > 0, F.get(ends, i - 1)).otherwise(0), lambda up: F.transform(block, lambda x: x + up)))))

    return _with(numbers, lambda n: _with(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(n) - 1) / BLOCK).cast("int")), lambda b: sums(F.slice(n, b * BLOCK + 1, F.lit(BLOCK)))), moved))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value, before) of all matches, in code points; ``before`` is the text since the last match."""
    def placed(found: Column, before: Column) -> Column:
        ends = running_sums(F.zip_with(before, found, lambda b, v: F.char_length(b) + F.char_length(v)))
        return F.transform(F.arrays_zip(ends.alias("end"), found.alias("value"), before.alias("before")), lambda m: F.struct(
            (m["end"] - F.char_length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, _with(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda before: placed(found, before))).otherwise(F.expr(NO_SPANS)))


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right is doubled."""
    def part(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)
    return F.aggregate(F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), part), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def pattern_spans(text: Column) -> Column:
    """Spans as (kind, start, end, value) of everything that the fixed patterns find, by kind, then place."""
    per_kind = []
    for kind, pattern in PATTERNS.items():
        good = F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"]))
        per_kind.append(F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"])))
    return F.concat(*per_kind)


def identifiers(text: Column) -> Column:
    """(start, end, value, context) of all words that look like identifiers; value and context are hashes."""
    def members(run: Column) -> Column:
        # The marks stand for the start of the text or another identifier, where fewer than two words come before.
        context = F.xxhash64(F.lower(F.regexp_extract(F.concat(F.lit(" ^ ^ "), run["before"]), CONTEXT, 1)))
        return _with(context, lambda c: F.transform(matches(run["value"], IDENTIFIER), lambda m: _with(F.rtrim(m["value"], F.lit(CLOSING)), lambda v: F.struct(
            (run["start"] + m["start"]).alias("start"), (run["start"] + m["start"] + F.char_length(v)).alias("end"),
            F.xxhash64(v).alias("value"), c.alias("context")))))
    # Most texts have no such word, which one quick look tells.
    return F.flatten(F.transform(matches(F.when(text.rlike("[0-9@_]"), text).otherwise(""), LIST), members))


def revealed(seen: DataFrame) -> DataFrame:
    """(context, value) of the identifiers that reliable contexts introduce.

    ``seen`` has context, value and known, one row for each place. Each round scores all contexts by their known values,
    then all values by their contexts. What is known stays known, so the rounds end.
    """
    links = keep(seen.groupBy("context", "value").agg(F.max("known").alias("known")))
    while True:
        good = (links.groupBy("context").agg(F.count_if("known").alias("n_known"), F.count("*").alias("n"))
                .where((F.col("n_known") >= MIN_KNOWN) & (F.col("n_known") >= MIN_SHARE * F.col("n"))).select("context", F.lit(True).alias("good")))
        rated = keep(links.join(good, "context", "left"))
        new = keep(rated.groupBy("value").agg(F.max("known").alias("known"), F.count("good").alias("n_good"), F.count("*").alias("n"))
                   .where(~F.col("known") & (F.col("n_good") >= MIN_PATTERN_SHARE * F.col("n"))).select("value", F.lit(True).alias("new")))
        if new.isEmpty():
            return rated.where("good AND known").select("context", "value")
        links = keep(links.join(new, "value", "left").select("context", "value", (F.col("known") | F.col("new").isNotNull()).alias("known")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, learned): spans by fixed patterns, and spans of identifiers found by their context."""
    text = F.coalesce("text", F.lit(""))
    found = keep(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pattern_spans(text).alias("base"), identifiers(text).alias("words")))
    # A word is known if a pattern's span that starts before its end reaches beyond its start.
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*", F.col("w.end").alias("place"), F.lit(0).alias("reach"))
    spans = found.where(F.size("words") > 0).select("row", F.explode("base").alias("b")).select("row", F.col("b.start").alias("place"), F.col("b.end").alias("reach"))
    so_far = Window.partitionBy("row").orderBy("place", "reach").rowsBetween(Window.unboundedPreceding, 0)
    words = keep(words.unionByName(spans, allowMissingColumns=True).withColumn("known", F.max("reach").over(so_far) > F.col("start"))
                 .where("value IS NOT NULL").select("row", "start", "end", "value", "context", "known"))
    learned = (words.where(~F.col("known")).join(revealed(words), ["context", "value"], "left_semi")
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("learned")))
    return found.join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", F.expr(
        "CAST(array() AS array<struct<start:int,end:int>>)")).alias("learned"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: counts by kind, a digest of the pattern spans, and all spans as text."""
    listed = lambda spans, kind=None: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(listed("base"), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(listed("base"), listed("learned", "learned")), ",").alias("spans"),
        F.size("learned").cast("long").alias("n_learned"))

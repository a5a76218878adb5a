"""Quality rules with thresholds that follow the corpus.

Each document gets a few rates: characters per word, symbols per word, repeated lines per line and repeated
words per word. Their usual range differs between languages and sources, so the limits are not fixed: quantile
sketches of every rate are built per language and source, and a document is rejected when a rate lies far
outside the range of its own group. The sketches merge, so a group as large as the corpus is summed up in small
parts by all tasks, and groups with few documents borrow the merged sketch of their language.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.session import keep

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _with(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often and deep the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows found at least twice: sorting windows by hash puts equal ones side by side."""
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))

    def sorted_windows(h: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))

    def places(found: Column) -> Column:
        again = lambda x, i: x["hash"].eqNullSafe(F.get(found, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(found, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(found, again), lambda x: x["place"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(found: Column) -> Column:
        # Most texts repeat no window, which one comparison for each tells.
        again = F.filter(found, lambda x, i: x["hash"] == F.get(found, i - 1)["hash"])
        return F.when(F.size(again) == 0, F.lit(0).cast("long")).otherwise(_with(places(found), covered))

    return _with(words, lambda w: _with(hashes(w), lambda h: _with(sorted_windows(h), repeated)))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; null text counts as empty.

    A document fails the base rule with fewer than 50 words, or when over half of its words are repeated.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = (docs
               .withColumn("n_symbols", F.size(F.split(text, SYMBOLS)) - F.lit(1).cast("long"))
               .withColumn("_lines", lines)
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
               .drop("_lines")
               .withColumn("_words", F.array_remove(F.split(text, SPACE), "")))
    counted = (counted.withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_repeat_words", _repeated_words(F.col("_words"))).drop("_words"))
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


# Each rate, and the least distance of a limit from the usual range. Ordinary documents
# of one language vary by less than the least distance even when most of a group is identical.
RATES = {
    "chars_per_word": ("word_chars / nullif(n_words, 0)", 1.5),
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", 0.1),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", 0.5),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", 0.45),
}
# The usual range ends at the quartiles, which junk moves only when it makes up a quarter of a group.
LOW, MIDDLE, HIGH = 0.25, 0.5, 0.75
# A limit lies this many times the distance between the middle and the end of the usual range beyond that end: for a
# normal distribution, 5.1 standard deviations from the middle.
REACH = 6.6
# Groups with fewer documents than this use the sketches of their language.
MIN_GROUP = 200
# Tables of limits up to this many rows (about 200 bytes each) are broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


def rate_limits(counted: DataFrame) -> DataFrame:
    """(lang, source, limits): the accepted range of every rate, from the documents that pass the base rule."""
    # Not a filter: the optimizer would compute the counts once for the filter and once more for the sketches.
    usable = ~F.col("base_failed")
    groups = keep(counted.groupBy("lang", "source").agg(
        F.count_if(usable).alias("n"),
        *[F.kll_sketch_agg_double(F.when(usable, F.expr(rate))).alias(name) for name, (rate, _) in RATES.items()]))
    by_lang = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(name) for name in RATES]).select(F.col("lang").alias("_lang"), F.struct(*RATES).alias("merged"))
    own = F.struct(*RATES)
    chosen = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn(
        "sketches", F.when(F.col("n") >= MIN_GROUP, own).otherwise(F.col("merged")))

    def limits(name: str, least: float) -> Column:
        sketch = F.col("sketches")[name]
        filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        low, middle, high = (F.kll_sketch_get_quantile_double(filled, F.lit(q)) for q in (LOW, MIDDLE, HIGH))
        return F.struct((low - F.greatest(REACH * (middle - low), F.lit(least))).alias("low"),
                        (high + F.greatest(REACH * (high - middle), F.lit(least))).alias("high")).alias(name)

    return chosen.select("lang", "source", F.struct(*[limits(n, least) for n, (_, least) in RATES.items()]).alias("limits"))


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the base rule holds and every rate is inside the limits of the document's language and source.

    Missing languages and sources form groups of their own. A group without any usable document has no limits.
    """
    limits = keep(limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits"))
    if limits.count() <= MAX_BROADCAST_ROWS:
        limits = F.broadcast(limits)
    joined = counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for name, (rate, _) in RATES.items():
        usual &= F.coalesce(F.expr(rate).between(F.col("limits")[name]["low"], F.col("limits")[name]["high"]), F.lit(True))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(usual)
    return joined.withColumn("kept", kept).drop("_lang", "_source", "limits")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns only.

    The counts are computed once for the limits and once more beside the text, which saves moving any text.
    """
    counted = text_counts(docs.select(F.struct("*").alias("row"), "text", "lang", "source")).drop("text")
    return judge(counted, rate_limits(text_counts(docs.select("text", "lang", "source")))).where("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule, and whether it is kept."""
    counted = keep(text_counts(tables.documents(spark, data_dir).select("doc_id", "text", "lang", "source")).drop("text"))
    return judge(counted, rate_limits(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

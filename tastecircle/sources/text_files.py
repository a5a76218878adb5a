"""Tab-separated text written between the stages, and readers that turn it back into tables.

All writers refuse an existing output location (the stages need a fresh one)
and write plain text with no header. Readers declare what they parse; the
friend-list reader fails rather than skipping text it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAB = "\t"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on its file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).mkdirs(p)


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, False).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    every = jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    return [f.getPath().getName() for f in every.getFileSystem(conf).globStatus(every) or []]


def complete_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Folders under parent that match the pattern and were written to the end, as their success marker tells."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = jvm.org.apache.hadoop.fs.Path(f"{parent}/{pattern}/_SUCCESS")
    found = markers.getFileSystem(conf).globStatus(markers)
    return [str(f.getPath().getParent().toString()) for f in found or []]


def write_lines(df: DataFrame, line: str, path: str, order_by: list[str] | None = None) -> None:
    """Write one text column, optionally globally ordered, refusing an existing path."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def _empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# -------------------------------------------------------------- joined reviews

def joined_review_line(df: DataFrame) -> Column:
    """user_id, stars, business_id, user_id, name joined by tabs; NULL fields as empty text."""
    f = [F.coalesce(F.col("user_id"), F.lit("")), F.coalesce(F.col("stars").cast("string"), F.lit("")),
         F.coalesce(F.col("business_id"), F.lit("")), F.coalesce(F.col("user_id"), F.lit("")),
         F.coalesce(F.col("name"), F.lit(""))]
    return F.concat_ws(TAB, *f)


def parse_joined_reviews(lines: DataFrame) -> DataFrame:
    """(user_id, stars, business_id) from the first three tab-separated fields, trimmed."""
    parts = F.split(F.col("value"), TAB, 4)

    def field(k: int) -> Column:
        return _empty_as_null(F.trim(F.get(parts, k)))

    return lines.select(field(0).alias("user_id"), field(1).try_cast("int").alias("stars"),
                        field(2).alias("business_id"))


# -------------------------------------------------------------- friend lists

def friend_list_line() -> Column:
    """user_id, a tab, the friends as compact JSON array text (listed order, repeats kept)."""
    return F.concat(F.col("user_id"), F.lit(TAB), F.to_json(F.col("friends")))


def _split_first_tab(value: Column) -> tuple[Column, Column]:
    pos = F.instr(value, TAB)
    return F.substring_index(value, TAB, 1), F.when(pos > 0, F.substr(value, pos + 1))


def parse_friend_list_records(lines: DataFrame) -> DataFrame:
    """(user_id, friends) from friend-list text; unreadable text raises instead of being skipped."""
    uid, rest = _split_first_tab(F.col("value"))
    parsed = F.from_json(rest, "array<string>", {"mode": "FAILFAST"})
    checked = F.when(rest.isNull() | parsed.isNull(),
                     F.raise_error(F.concat(F.lit("unreadable friend-list line: "), F.col("value"))))
    return lines.select(uid.alias("user_id"), F.coalesce(parsed, checked.cast("array<string>")).alias("friends"))


def parse_friend_lists(lines: DataFrame) -> DataFrame:
    """(user_id, friend_id), one row per distinct listed pair; an empty list gives no row."""
    rec = parse_friend_list_records(lines)
    return rec.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")).distinct()


# -------------------------------------------------------------- rating vectors

def parse_vector_entries(vector: Column) -> Column:
    """The comma-separated business:stars entries of a vector (empty vector: no entries)."""
    return F.when(vector != F.lit(""), F.split(vector, ","))


def parse_rating_vectors(lines: DataFrame) -> DataFrame:
    """(user_id, business_id, stars) from rating-vector lines; entries split at their last colon."""
    uid, rest = _split_first_tab(F.col("value"))
    entries = lines.select(uid.alias("user_id"), F.explode(parse_vector_entries(rest)).alias("e"))
    return entries.select("user_id", F.regexp_extract("e", r"^(.*):([^:]*)$", 1).alias("business_id"),
                          F.regexp_extract("e", r"^(.*):([^:]*)$", 2).try_cast("int").alias("stars"))


def target_vector_line() -> Column:
    """target_id, a tab, then the member's rating-vector line (itself id, tab, vector)."""
    return F.concat(F.col("target_id"), F.lit(TAB), F.col("line"))


def parse_target_vectors(lines: DataFrame) -> DataFrame:
    """(target_id, user_id, business_id, stars) from the rating stage's per-target output."""
    target, rest = _split_first_tab(F.col("value"))
    inner = lines.select(target.alias("target_id"), rest.alias("value"))
    uid, vec = _split_first_tab(F.col("value"))
    entries = inner.select("target_id", uid.alias("user_id"), F.explode(parse_vector_entries(vec)).alias("e"))
    return entries.select("target_id", "user_id",
                          F.regexp_extract("e", r"^(.*):([^:]*)$", 1).alias("business_id"),
                          F.regexp_extract("e", r"^(.*):([^:]*)$", 2).try_cast("int").alias("stars"))

"""Streaming jobs that keep the derived tables current as dump lines and reviews land.

Every job reads a folder of parquet files as a stream with a declared
schema, writes its upserts per micro-batch (see streaming.tables) and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off. Readers turn the written batches back into the current table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastecircle.operators import friend_graph, similarity
from tastecircle.operators import holdout as H
from tastecircle.operators import predict as P
from tastecircle.operators import ratings as R
from tastecircle.operators.neighbors import STANDARD
from tastecircle.operators.social import plain_edges
from tastecircle.schemas import REVIEWS, USER_LINES
from tastecircle.session import keep
from tastecircle.sources import user_dump
from tastecircle.sources.text_files import make_dirs
from tastecircle.streaming import tables as T
from tastecircle.streaming.keyed_table import KeyedTable

LATENESS = "7 days"


def stream_source(spark: SparkSession, source_dir: str, schema) -> DataFrame:
    """Parquet files under source_dir (any depth) as a stream, oldest files first."""
    make_dirs(spark, source_dir)
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("latestFirst", "false").parquet(source_dir))


# ------------------------------------------------------------------ user records

def record_table(out_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(out_dir, "records"),
                      "user_id string, name string, friends array<string>, source_file string, line_number long", ("user_id",))


def newest_records(batch: DataFrame, table: KeyedTable, batch_id: int) -> DataFrame:
    """The batch's records that are newer than the stored ones of the same users; an old dump that lands late changes none."""
    stored = (table.current(batch.sparkSession, before=batch_id, of=batch.select("user_id"))
              .select("user_id", F.col("source_file").alias("_file"), F.col("line_number").alias("_line")))
    newer = F.col("_file").isNull() | (F.struct("source_file", "line_number") > F.struct("_file", "_line"))
    return batch.join(stored, "user_id", "left").where(newer).drop("_file", "_line")


def start_user_record_upserts(spark: SparkSession, source_dir: str, out_dir: str,
                              checkpoint_dir: str) -> StreamingQuery:
    """Upsert current user records and quarantine rejected lines as dump lines arrive.

    Outputs under out_dir: ``records`` (one current row per user_id) and
    ``rejected`` (the failing lines with their reasons).
    """
    parsed = user_dump.parse_lines(stream_source(spark, source_dir, USER_LINES))
    table = record_table(out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        T.write_batch(user_dump.rejected_lines(batch), os.path.join(out_dir, "rejected"), batch_id)
        table.upsert(newest_records(user_dump.current_records(batch), table, batch_id), batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def read_user_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current record per user: the latest line by (source_file, line_number) over all batches."""
    return record_table(out_dir).current(spark)


def read_rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return (T.read_batches(spark, os.path.join(out_dir, "rejected")).drop(T.BATCH)
            .dropDuplicates(["source_file", "line_number"]))


# ------------------------------------------------------------------ friend edges

def file_edge_changes(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """(source_file, user_id, friend_id, change) for each dump file of a batch, in file order.

    stored holds the records before the batch. In each file a user's last readable record counts; it is compared with
    the user's record in the file before, or the stored one. A record without a usable friend list has no edges.
    """
    last = F.max(F.struct("line_number", "friends")).alias("r")
    files = (parsed.where(F.col("user_id").isNotNull()).groupBy("user_id", "source_file").agg(last)
             .select("user_id", "source_file", F.col("r.friends").alias("friends"), F.lit(True).alias("new")))
    known = stored.select("user_id", "source_file", "friends", F.lit(False).alias("new"))
    w = Window.partitionBy("user_id").orderBy("source_file", "new")
    after = F.array_distinct(F.coalesce("friends", F.array().cast("array<string>")))
    steps = (files.join(known.select("user_id", F.col("source_file").alias("_file")), "user_id", "left")
             .where(F.col("_file").isNull() | (F.col("source_file") > F.col("_file"))).drop("_file")
             .unionByName(known).withColumn("after", after)
             .withColumn("before", F.coalesce(F.lag("after").over(w), F.array().cast("array<string>"))).where("new"))
    changed = lambda these, those, kind: F.transform(
        F.array_except(these, those), lambda f: F.struct(f.alias("friend_id"), F.lit(kind).alias("change")))
    return steps.select("source_file", "user_id", F.inline(F.concat(changed("after", "before", "added"), changed("before", "after", "removed"))))


def start_friend_edge_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Log the friend edges that each dump file adds or removes, beside the current records.

    Files are expected whole and in the order of their names. Several that wait together are still compared one after
    the other; one older than what a user's record already comes from changes nothing for that user.
    """
    parsed = user_dump.parse_lines(stream_source(spark, source_dir, USER_LINES))
    table = record_table(out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records = user_dump.current_records(batch)
        stored = table.current(batch.sparkSession, before=batch_id, of=records.select("user_id"))
        T.write_batch(file_edge_changes(batch, stored), os.path.join(out_dir, "edge_changes"), batch_id)
        table.upsert(newest_records(records, table, batch_id), batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def read_edge_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return T.read_batches(spark, os.path.join(out_dir, "edge_changes")).drop(T.BATCH)


# ------------------------------------------------------------------ ratings, stats, similarities, predictions

def rating_table(out_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(out_dir, "ratings"), "user_id string, business_id string, date timestamp, stars int, n_reviews long",
                      ("user_id", "business_id"))


def stats_table(out_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(out_dir, "stats"), "user_id string, total long, n long, mean double", ("user_id",))


def prediction_table(out_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(out_dir, "predictions"),
                      "user_id string, business_id string, actual int, n_neighbors long, n_raters long, baseline double, "
                      "predicted double, abs_error double", ("user_id",))


def similarity_table(out_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(out_dir, "similarities"),
                      "user_id string, friend_id string, n_common long, similarity double", ("user_id", "friend_id"))


def merge_reviews(batch: DataFrame, records: DataFrame, table: KeyedTable, batch_id: int) -> DataFrame:
    """Bring the ratings table up to date with a batch of reviews; returns the distinct users with a new or changed rating.

    The stored row carries the winning review's date, so the rule that the latest review wins gives the same result in
    whatever order reviews arrive, and no streaming state is kept beside the table.
    """
    usable = (batch.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
              .select("user_id", "business_id", "date", R.stars_as_int("stars").alias("stars"), F.lit(1).cast("long").alias("n_reviews"),
                      F.lit(None).cast("int").alias("old"), F.lit(True).alias("arrived"))
              .where(F.col("stars").isNotNull()).join(records.select("user_id"), "user_id", "left_semi"))
    stored = table.current(batch.sparkSession, before=batch_id, of=usable.select("user_id"))
    both = usable.unionByName(stored.withColumn("old", F.col("stars")).withColumn("arrived", F.lit(False)))
    winner = F.max(F.struct(F.col("date").isNotNull().alias("has_date"), F.col("date"), F.col("stars")))
    merged = keep(both.groupBy("user_id", "business_id")
                  .agg(winner.alias("w"), F.sum("n_reviews").alias("n_reviews"), F.max("old").alias("old"), F.max("arrived").alias("arrived"))
                  .where("arrived").select("user_id", "business_id", "w.date", "w.stars", "n_reviews", "old"))
    table.upsert(merged.drop("old"), batch_id)
    return keep(merged.where(~F.col("stars").eqNullSafe(F.col("old"))).select("user_id").distinct())


def read_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return rating_table(out_dir).current(spark).select("user_id", "business_id", "stars", "n_reviews")


def read_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return stats_table(out_dir).current(spark)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current predictions, in the form of the all-user prediction."""
    return prediction_table(out_dir).current(spark)


def read_friend_similarities(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current similarity of every friend pair in which both have a rating."""
    return similarity_table(out_dir).current(spark)


def watched(edges: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, friend_id) of every edge with one of the given distinct users at either end."""
    return (edges.join(users.select("user_id", F.lit(True).alias("own")), "user_id", "left")
            .join(users.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("theirs")), "friend_id", "left")
            .where("own OR theirs").select("user_id", "friend_id"))


def ends(edges: DataFrame) -> DataFrame:
    """The distinct users at either end of the given edges."""
    return edges.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id"))).distinct()


def start_rating_upserts(spark: SparkSession, source_dir: str, records: DataFrame, out_dir: str,
                         checkpoint_dir: str, with_stats: bool = True,
                         with_predictions: bool = False) -> StreamingQuery:
    """Keep ratings (and optionally per-user stats and standard predictions) current as reviews land.

    Each micro-batch writes the changed ratings, then recomputes only the
    affected rows: stats of users whose ratings changed, and predictions of
    those users and of every user who lists one of them as a friend (their
    neighbour profiles changed). Only ratings of these users and their friends are read.
    """
    edges = keep(plain_edges(records))
    ratings_table, stats, predictions = rating_table(out_dir), stats_table(out_dir), prediction_table(out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = merge_reviews(batch, records, ratings_table, batch_id)
        read = lambda users: ratings_table.current(batch.sparkSession, before=batch_id + 1, of=users)
        if with_stats:
            stats.upsert(R.user_rating_stats(read(changed)), batch_id)
        if with_predictions:
            affected = keep(changed.unionByName(watched(edges, changed).select("user_id")).distinct())
            ratings = keep(read(affected.unionByName(ends(edges.join(affected, "user_id", "left_semi")))))
            holdout = H.holdout_picks(ratings.join(affected, "user_id", "left_semi"))
            predictions.upsert(P.all_user_predictions(holdout, records, ratings, R.user_rating_stats(ratings), STANDARD), batch_id)

    return (stream_source(spark, source_dir, REVIEWS).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def start_friend_similarity_upserts(spark: SparkSession, source_dir: str, records: DataFrame, out_dir: str,
                                    checkpoint_dir: str) -> StreamingQuery:
    """Keep the Pearson-weighted friend graph current as reviews land.

    A changed rating changes its author's mean and so every pair the author is in; only those pairs are computed again,
    from the ratings of the users in them. Friends without a record never have a rating, so their edges are left out.
    """
    known = records.select(F.col("user_id").alias("friend_id"))
    edges = keep(plain_edges(records).join(known, "friend_id", "left_semi").select("user_id", "friend_id"))
    ratings_table, similarities = rating_table(out_dir), similarity_table(out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = keep(watched(edges, merge_reviews(batch, records, ratings_table, batch_id)))
        ratings = keep(ratings_table.current(batch.sparkSession, before=batch_id + 1, of=ends(pairs)))
        rated = ratings.select("user_id").distinct()
        both = (pairs.join(rated, "user_id", "left_semi").withColumnRenamed("friend_id", "neighbor_id")
                .join(rated.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_semi"))
        similarities.upsert(friend_graph.pair_similarity(both, ratings, R.user_rating_stats(ratings), similarity.PEARSON), batch_id)

    return (stream_source(spark, source_dir, REVIEWS).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).start())


# ------------------------------------------------------------------ daily counts

def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def daily_review_ids(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counted, late): the (business, day, review_id) of rows that count, and the rows set aside.

    A row counts when business_id and date are set and it landed at most
    seven days after its date; later rows go to the late output. Neither
    needs state or a watermark, so a review dated in the future has no
    effect on those after it.
    """
    has_keys = F.col("business_id").isNotNull() & F.col("date").isNotNull()
    in_time = F.col("ingested_at") <= F.col("date") + F.expr(f"INTERVAL {LATENESS}")
    counted = reviews.where(has_keys & in_time).select("business_id", utc_day("date").alias("day"), "review_id")
    return counted, reviews.where(has_keys & ~in_time)


def start_daily_review_counts(spark: SparkSession, source_dir: str, out_dir: str,
                              checkpoint_dir: str) -> list[StreamingQuery]:
    """Two queries over the same stream: the review ids of each business and day, and the late rows set aside."""
    counted, late = daily_review_ids(stream_source(spark, source_dir, REVIEWS))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        T.write_batch(batch.distinct(), os.path.join(out_dir, "counts"), batch_id)

    q_counts = (counted.writeStream.outputMode("append").foreachBatch(on_batch)
                .option("checkpointLocation", os.path.join(checkpoint_dir, "counts")).start())
    q_late = (late.writeStream.outputMode("append").format("parquet")
              .option("path", os.path.join(out_dir, "late"))
              .option("checkpointLocation", os.path.join(checkpoint_dir, "late")).start())
    return [q_counts, q_late]


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (business, day): the number of different reviews over all batches."""
    rows = T.read_batches(spark, os.path.join(out_dir, "counts"))
    return rows.groupBy("business_id", "day").agg(F.countDistinct("review_id").alias("n_reviews"))


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REVIEWS).parquet(os.path.join(out_dir, "late"))


def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Batch form of the daily counts over a whole table, for comparison with the stream."""
    counted, _ = daily_review_ids(reviews)
    return counted.groupBy("business_id", "day").agg(F.countDistinct("review_id").alias("n_reviews"))

"""Raw JSON-lines exports give the same results as the landed tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.inputs import Inputs
from tastecircle.operators import predict as P
from tastecircle.plans import stages
from tastecircle.sources import raw_files


def _export(spark, data_dir):
    """Write the landed tables as JSON-lines files, one user file per dump."""
    out = tempfile.mkdtemp(prefix="tastecircle-raw-")
    users = os.path.join(out, "users")
    os.makedirs(users)
    lines = spark.read.parquet(os.path.join(data_dir, "user_lines.parquet")).orderBy("source_file", "line_number")
    current = None
    handle = None
    for r in lines.toLocalIterator():
        if r["source_file"] != current:
            if handle:
                handle.close()
            current = r["source_file"]
            handle = open(os.path.join(users, current), "w", encoding="utf-8")
        handle.write(r["line"].replace("\n", " ") + "\n")
    handle.close()
    reviews = os.path.join(out, "reviews")
    (spark.read.parquet(os.path.join(data_dir, "reviews.parquet"))
     .withColumn("date", F.date_format("date", raw_files.DATE_FORMAT))
     .drop("ingested_at").write.json(reviews))
    return users, reviews


def test_raw_export_matches_tables(spark, sf0001):
    users, reviews = _export(spark, sf0001)
    inputs = Inputs.from_frames(spark, raw_files.read_user_dump_files(spark, users),
                                raw_files.read_review_files(spark, reviews))
    got = {(r["user_id"], r["business_id"]): r["stars"] for r in inputs.ratings.collect()}
    want = {(r["user_id"], r["business_id"]): r["stars"] for r in jobs.deduped_ratings(spark, sf0001).collect()}
    assert got == want
    rec = {r["user_id"]: (r["name"], r["friends"]) for r in inputs.records.collect()}
    want_rec = {r["user_id"]: (r["name"], r["friends"]) for r in jobs.current_user_records(spark, sf0001).collect()}
    assert rec == want_rec
    preds = P.all_user_predictions(inputs.holdout, inputs.records, inputs.ratings, inputs.stats, "standard")
    want_preds = {r["user_id"]: r["predicted"] for r in jobs.all_user_predictions_standard(spark, sf0001).collect()}
    assert {r["user_id"]: r["predicted"] for r in preds.collect()} == want_preds
    target = sorted(u for u in want_preds)[0]
    run = os.path.join(tempfile.mkdtemp(prefix="tastecircle-run-"), "run")
    report = stages.run_from_raw_files(spark, users, reviews, run,
                                       spark.createDataFrame([(target,)], "user_id string"))
    kinds = {r["kind"] for r in report.collect()}
    assert {"prediction", "error"} <= kinds

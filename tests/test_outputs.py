"""Written results: a rerun replaces rows instead of duplicating them."""

import os
import tempfile

from tastecircle import jobs
from tastecircle.__main__ import job_names, main
from tastecircle.plans.outputs import write_job_result


def _keys(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_rerun_leaves_one_row_per_key(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tastecircle-out-")
    for name, keys in [("all_user_predictions_standard", ["user_id"]),
                       ("leave_one_out_evaluation", ["user_id", "business_id"]),
                       ("request_predictions_standard", ["request_id"])]:
        path = os.path.join(out, name)
        for _ in range(2):
            write_job_result(name, getattr(jobs, name)(spark, sf0001), path)
        keys_written = _keys(spark.read.parquet(path), keys)
        assert len(keys_written) == len(set(keys_written)) > 0


def test_command_line(spark, sf0001):
    assert "all_user_predictions_compat" in job_names() and "Inputs" not in job_names()
    out = tempfile.mkdtemp(prefix="tastecircle-cli-")
    main(["run", "deduped_ratings", "--data", sf0001, "--out", out])
    assert spark.read.parquet(os.path.join(out, "deduped_ratings")).count() == \
        jobs.deduped_ratings(spark, sf0001).count()


def test_ratings_run_writes_counts_beside_ratings(spark, sf0001):
    from tastecircle.plans.outputs import write_ratings_run
    out = tempfile.mkdtemp(prefix="tastecircle-ratings-")
    write_ratings_run(spark, sf0001, out)
    ratings = spark.read.parquet(os.path.join(out, "ratings")).count()
    counts = {r["reason"]: r["n_rows"] for r in spark.read.parquet(os.path.join(out, "review_quality")).collect()}
    assert counts["kept"] == ratings


def test_sharing_inputs_reuses_materialised_frames(spark, sf0001):
    with jobs.sharing_inputs():
        a = jobs.deduped_ratings(spark, sf0001)
        b = jobs.deduped_ratings(spark, sf0001)
    c = jobs.deduped_ratings(spark, sf0001)
    assert a is b and c is not a


def test_users_missing_from_a_rerun_go(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tastecircle-rerun-"), "table")
    both = spark.createDataFrame([("a", 1), ("b", 2)], "user_id string, x int")
    write_job_result("leave_one_out_evaluation", both, path)
    write_job_result("leave_one_out_evaluation", both.where("user_id = 'a'"), path)
    assert _keys(spark.read.parquet(path), ["user_id", "x"]) == [("a", 1)]

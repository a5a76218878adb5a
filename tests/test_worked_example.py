"""A hand-sized example whose weights and predictions were worked out on paper.

The users, names and ratings are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tastecircle.operators import predict as P
from tastecircle.operators import ratings as R
from tastecircle.sources import user_dump

USERS = [("a", "Ann", ["b", "c", "d", "e", "g", "x"]), ("b", "Bo", ["a", "c"]),
         ("c", "Cy O'Neil", ["a", "b", "d", "d"]), ("d", "Di", []), ("e", "Ed", ["a", "e"]),
         ("f", "Flo", ["a"]), ("g", "Gus", ["a"])]
REVIEWS = [("a", "b1", 5), ("a", "b2", 3), ("a", "b3", 4), ("a", "b4", 1), ("a", "b5", 4),
           ("b", "b1", 1), ("b", "b1", 4), ("b", "b2", 2), ("b", "b3", 5), ("b", "b4", 1), ("b", "b5", 5),
           ("c", "b1", 1), ("c", "b2", 5), ("c", "b4", 4), ("c", "b5", 2), ("d", "b2", 3), ("d", "b5", 3),
           ("e", "b9", 2), ("f", "b1", 5), ("f", "b5", 1), ("z", "b1", 3)]
REVIEW_DDL = ("review_id string, user_id string, business_id string, stars double, useful int, funny int, "
              "cool int, text string, date timestamp, ingested_at timestamp")


@pytest.fixture(scope="module")
def example(spark):
    lines = [("users-2026-01-01-000.json", i + 1, json.dumps({"user_id": u, "name": n, "friends": f}))
             for i, (u, n, f) in enumerate(USERS)]
    base = dt.datetime(2020, 1, 1)
    rows = [(f"r{k}", u, b, float(s), 0, 0, 0, "t", base + dt.timedelta(days=k), base + dt.timedelta(days=k))
            for k, (u, b, s) in enumerate(REVIEWS)]
    ul = spark.createDataFrame(lines, "source_file string, line_number long, line string")
    rv = spark.createDataFrame(rows, REVIEW_DDL)
    records = user_dump.current_records(user_dump.parse_lines(ul))
    ratings = R.dedupe_ratings(rv, records)
    stats = R.user_rating_stats(ratings)
    targets = spark.createDataFrame([("a", "a", "b5", 4), ("c", "c", "b5", 2), ("d", "d", "b5", 3)],
                                    "tkey string, user_id string, business_id string, actual int")
    return records, ratings, stats, targets


def test_deduplication_keeps_latest(example):
    _, ratings, _, _ = example
    assert ratings.count() == 19
    b1 = ratings.where((F.col("user_id") == "b") & (F.col("business_id") == "b1")).first()
    assert b1["stars"] == 4 and b1["n_reviews"] == 2


@pytest.mark.parametrize("mode,expected", [
    ("standard", {"a": (3, 3.25, 4.569464), "c": (3, 3.333333, 2.256722), "d": (0, 3.0, None)}),
    ("compat", {"a": (3, 3.4, 4.025095), "c": (3, 3.4, 2.848538), "d": (0, 3.0, None)}),
])
def test_predictions(example, mode, expected):
    records, ratings, stats, targets = example
    got = {r["tkey"]: r for r in P.predict(targets, records, ratings, stats, mode).collect()}
    for user, (n_raters, baseline, predicted) in expected.items():
        row = got[user]
        assert row["n_raters"] == n_raters
        assert row["baseline"] == pytest.approx(baseline, abs=1e-6)
        if predicted is None:
            assert row["predicted"] is None
        else:
            assert row["predicted"] == pytest.approx(predicted, abs=1e-6)


def test_pair_moments_and_weights(example):
    records, ratings, stats, targets = example
    rows = P.neighbor_rows(targets, records, ratings, stats, "compat")
    got = {(r["tkey"], r["neighbor_id"]): r for r in
           P.with_contribution(rows, P.mode_weight("compat")).collect()}
    ab = got[("a", "b")]
    assert (ab["n_common"], int(ab["num"]), int(ab["d1"]), int(ab["d2"]), int(ab["pu"]), int(ab["pv"])) == \
        (4, 160, 175, 208, 140, 266)
    assert ab["weight"] == pytest.approx(0.838628, abs=1e-6)
    assert got[("a", "d")]["weight"] == pytest.approx(3.25)
    assert got[("c", "c")]["weight"] == pytest.approx(1.0)
    assert got[("c", "d")]["weight"] == pytest.approx(3.333333, abs=1e-6)
    assert ("c", "a") not in got

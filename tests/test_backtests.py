"""Predictions from similar businesses and predictions in order of time, against plain-Python versions."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.inputs import Inputs
from tastecircle.operators import backtest, item_based, skew, timeline
from tastecircle.operators.ratings import joined_reviews, user_rating_stats

from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.World(data_dir)


def _close(a, b):
    return (a is None and b is None) if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def item_based_by_loops(user_ratings: dict, holdout: dict) -> dict:
    raters = defaultdict(set)
    for u, rated in user_ratings.items():
        for b in rated:
            raters[b].add(u)
    mean = {u: sum(r.values()) / len(r) for u, r in user_ratings.items()}
    out = {}
    for u, (h, actual) in holdout.items():
        rest = {b: s for b, s in user_ratings[u].items() if b != h}
        mu = sum(rest.values()) / len(rest)
        linked, pull, weight = 0, 0.0, 0.0
        for b, stars in rest.items():
            both = (raters[h] & raters[b]) - {u}
            linked += bool(both)
            x = [user_ratings[v][h] - mean[v] for v in both]
            y = [user_ratings[v][b] - mean[v] for v in both]
            if any(x) and any(y):
                s = sum(p * q for p, q in zip(x, y)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y))
                pull, weight = pull + s * (stars - mu), weight + abs(s)
        out[u] = (h, actual, linked, mu, mu + pull / weight if weight > 1e-9 else None)
    return out


@pytest.mark.parametrize("rows_per_task", [skew.ROWS_PER_TASK, 16])
def test_item_based_predictions(spark, case, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    data_dir, world = case
    got = {r["user_id"]: r for r in jobs.item_based_predictions(spark, data_dir).collect()}
    want = item_based_by_loops(world.user_ratings, world.holdout)
    assert set(got) == set(want)
    assert any(w[4] is not None for w in want.values())
    for u, (h, actual, linked, mu, predicted) in want.items():
        r = got[u]
        assert (r["business_id"], r["actual"], r["n_linked"]) == (h, actual, linked), u
        assert _close(r["baseline"], mu) and _close(r["predicted"], predicted), (u, r, predicted)


def test_hidden_stars_do_not_matter(spark, sf001):
    i = Inputs(spark, sf001)
    changed = (i.ratings.join(i.holdout.select("user_id", "business_id", F.lit(True).alias("h")), ["user_id", "business_id"], "left")
               .where(F.col("user_id") <= "M").select("user_id", "business_id", F.when(F.col("h"), 6 - F.col("stars")).otherwise(F.col("stars")).alias("stars"), "h"))
    plain = i.ratings.where(F.col("user_id") <= "M")
    one_user = plain.groupBy("user_id").count().where("count > 3").orderBy("user_id").first()["user_id"]
    # Only this user's hidden stars change, so nobody else's profile does.
    flipped = plain.where(F.col("user_id") != one_user).select("user_id", "business_id", "stars").unionByName(
        changed.where(F.col("user_id") == one_user).select("user_id", "business_id", "stars"))
    got = []
    for ratings in (plain, flipped):
        holdout = (i.holdout.where(F.col("user_id") == one_user).drop("actual")
                   .join(ratings.select("user_id", "business_id", F.col("stars").alias("actual")), ["user_id", "business_id"]))
        got.append(item_based.item_based_predictions(holdout, ratings, user_rating_stats(ratings)).first())
    assert got[0]["actual"] + got[1]["actual"] == 6
    assert _close(got[0]["predicted"], got[1]["predicted"])


def newest_by_loops(world) -> dict:
    reviews = defaultdict(list)
    for r in world.reviews.itertuples(index=False):
        if r.user_id in world.records and r.business_id is not None and not pd.isna(r.stars) and not pd.isna(r.date):
            reviews[r.user_id].append((r.date, r.business_id, int(r.stars)))

    def before(user, t):
        best = {}
        for date, business, stars in reviews.get(user, ()):
            if date < t:
                best[business] = max(best.get(business, (date, stars)), (date, stars))
        return {b: s for b, (_, s) in best.items()}

    out = {}
    for u, rows in reviews.items():
        t = max(d for d, _, _ in rows)
        h = min(b for d, b, _ in rows if d == t)
        actual = max(s for d, b, s in rows if (d, b) == (t, h))
        own = {b: s for b, s in before(u, t).items() if b != h}
        if not own:
            continue
        mu = sum(own.values()) / len(own)
        neighbors = raters = 0
        pull = weight = 0.0
        for v in brute.friends_of(world.records, u):
            theirs = before(v, t)
            neighbors += bool(theirs)
            if h in theirs:
                w = brute.pearson(own, theirs)
                raters, weight = raters + 1, weight + abs(w)
                pull += w * (theirs[h] - sum(theirs.values()) / len(theirs))
        out[u] = (h, t, actual, neighbors, raters, mu, mu + pull / weight if weight > 1e-9 else None)
    return out


def test_time_ordered_backtest(spark, case):
    data_dir, world = case
    rows = jobs.time_ordered_backtest(spark, data_dir).withColumn("micros", F.unix_micros("cutoff")).collect()
    got, want = {r["user_id"]: r for r in rows}, newest_by_loops(world)
    assert len(rows) == len(got) and set(got) == set(want)
    assert any(w[6] is not None for w in want.values())
    for u, (h, t, actual, neighbors, raters, mu, predicted) in want.items():
        r = got[u]
        assert r["micros"] == pd.Timestamp(t).value // 1000
        assert (r["business_id"], r["actual"], r["n_neighbors"], r["n_raters"]) == (h, actual, neighbors, raters), u
        assert _close(r["baseline"], mu) and _close(r["predicted"], predicted), (u, r, predicted)


def test_later_reviews_of_others_change_nothing(spark, sf001):
    i = Inputs(spark, sf001)
    joined = joined_reviews(i.reviews, i.records)
    full = {r["user_id"]: r for r in backtest.time_ordered_backtest(joined, i.records).collect()}
    chosen = sorted((u for u, r in full.items() if r["predicted"] is not None), key=lambda u: full[u]["cutoff"])[0]
    cut = joined.where((F.col("user_id") == chosen) | (F.col("date") < F.lit(full[chosen]["cutoff"])))
    again = {r["user_id"]: r for r in backtest.time_ordered_backtest(cut, i.records).collect()}
    assert again[chosen] == full[chosen]


def test_totals_before_counts_replaced_ratings_once(spark):
    # Made up for the test: one rating that is edited a year later, and one at the very moment that is asked for.
    dated = spark.sql("""SELECT * FROM VALUES ('u', 'a', 2, TIMESTAMP'2020-01-01'), ('u', 'a', 5, TIMESTAMP'2021-01-01'),
                         ('u', 'b', 3, TIMESTAMP'2021-06-01') AS t(user_id, business_id, stars, date)""")
    moments = spark.sql("""SELECT * FROM VALUES ('u', TIMESTAMP'2020-01-01'), ('u', TIMESTAMP'2020-06-01'), ('u', TIMESTAMP'2021-06-01'),
                           ('u', TIMESTAMP'2022-01-01'), ('nobody', TIMESTAMP'2022-01-01') AS t(user_id, moment)""")
    got = timeline.totals_before(timeline.rating_versions(dated), moments).orderBy("user_id", "moment").collect()
    assert [(r["user_id"], r["total"], r["n"]) for r in got] == [("nobody", 0, 0), ("u", 0, 0), ("u", 2, 1), ("u", 5, 1), ("u", 8, 2)]

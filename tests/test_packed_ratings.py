"""Ratings that travel packed give the same sums however receivers are split, and take far fewer rows to send."""

import pytest
from pyspark.sql import functions as F

from tastecircle.operators import comoments, item_based, packed_ratings, recommend


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame([(f"u{u}", f"b{b}", 1 + (u * b) % 5) for u in range(8) for b in range(0, 30, 1 + u)],
                                 "user_id string, business_id string, stars int")


@pytest.mark.parametrize("per_task", [3, 1 << 22])
def test_sums_of_pairs(spark, ratings, monkeypatch, per_task):
    monkeypatch.setattr(packed_ratings, "RATINGS_PER_TASK", per_task)
    pairs = [(f"u{a}", f"u{b}") for a in range(8) for b in range(a, 8)] + [("u5", "u0"), ("u1", "nobody"), ("nobody", "u1")]
    got = {r[:2]: r[2:] for r in map(tuple, comoments.pair_sums(spark.createDataFrame(pairs, "user_id string, neighbor_id string"), ratings).collect())}
    stars = {(r[0], r[1]): r[2] for r in ratings.collect()}
    want = {}
    for p in pairs:
        both = [(s, stars[p[1], b]) for (u, b), s in stars.items() if u == p[0] and (p[1], b) in stars]
        want[p] = (len(both), *(sum(f(x, y) for x, y in both) for f in (
            lambda x, y: x, lambda x, y: y, lambda x, y: x * y, lambda x, y: x * x, lambda x, y: y * y)))
    assert got == want


@pytest.mark.parametrize("per_task", [3, 1 << 22])
def test_recommendations_send_one_row_per_friend(spark, ratings, monkeypatch, per_task):
    monkeypatch.setattr(packed_ratings, "RATINGS_PER_TASK", per_task)
    sent, plain = [], recommend.spread_join
    monkeypatch.setattr(recommend, "spread_join", lambda *args: sent.append(plain(*args)) or sent[-1])
    stats = ratings.groupBy("user_id").agg(F.count("stars").alias("n"), F.avg("stars").alias("mean"))
    alike = spark.createDataFrame([("u7", f"u{f}", 0.5 - f / 4) for f in range(6)], "user_id string, friend_id string, similarity double")
    got = recommend.friend_recommendations(alike, ratings, stats).collect()
    assert sent[0].count() == 6
    stars, means = {(r[0], r[1]): r[2] for r in ratings.collect()}, {r["user_id"]: r["mean"] for r in stats.collect()}
    scores = {}
    for b in {b for _, b in stars if ("u7", b) not in stars}:
        raters = [(0.5 - f / 4, stars[f"u{f}", b] - means[f"u{f}"]) for f in range(6) if (f"u{f}", b) in stars]
        if sum(abs(w) for w, _ in raters) > 1e-9:
            scores[b] = (means["u7"] + sum(w * d for w, d in raters) / sum(abs(w) for w, _ in raters), len(raters))
    best = sorted(scores, key=lambda b: (-round(scores[b][0], 9), b))[:10]
    assert [(r["rank"], r["business_id"], r["n_raters"]) for r in sorted(got, key=lambda r: r["rank"])] == [(k + 1, b, scores[b][1]) for k, b in enumerate(best)]
    assert all(abs(r["score"] - scores[r["business_id"]][0]) < 1e-9 for r in got)


def test_business_pairs_send_one_row_each(spark, ratings, monkeypatch):
    sent, plain = [], item_based.spread_join
    monkeypatch.setattr(item_based, "spread_join", lambda *args: sent.append(plain(*args)) or sent[-1])
    monkeypatch.setattr(packed_ratings, "RATINGS_PER_TASK", 3)
    deviations = ratings.select("user_id", "business_id", (F.col("stars") - 3.0).alias("dev"))
    pairs = [("b4", "b0"), ("b6", "b0"), ("b1", "b2"), ("b6", "b12")]
    got = {(r["few"], r["many"]): (r["n_both"], r["ab"], r["aa"], r["bb"], r["off_a"], r["off_b"])
           for r in item_based.business_pair_sums(spark.createDataFrame(pairs, "few string, many string"), deviations).collect()}
    dev, want = {(r[0], r[1]): r[2] for r in deviations.collect()}, {}
    for p in pairs:
        both = [(d, dev[u, p[1]]) for (u, b), d in dev.items() if b == p[0] and (u, p[1]) in dev]
        want[p] = (len(both), *(sum(f(*d) for d in both) for f in (
            lambda a, b: a * b, lambda a, b: a * a, lambda a, b: b * b, lambda a, b: a != 0, lambda a, b: b != 0)))
    assert got == want and sent[0].count() == len(pairs)

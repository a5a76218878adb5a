"""Trust by random walks against a dense solution, and the backtest of recommendation lists against plain loops."""

import datetime as dt
import random
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.inputs import Inputs
from tastecircle.operators import list_backtest, trust
from tastecircle.operators.ratings import joined_reviews

from tests import brute


def exact_trust(edges, restart=0.15):
    """Share of steps at each user, from the linear equations of the walk."""
    names = sorted({x for u, v, _ in edges for x in (u, v)})
    at = {n: k for k, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for u, v, s in edges:
        if s > 1e-9:
            m[at[u], at[v]] = s
    total = m.sum(1, keepdims=True)
    m = np.divide((1 - restart) * m, total, out=np.zeros_like(m), where=total > 0)
    visits = np.linalg.inv(np.eye(len(names)) - m)
    share = visits / visits.sum(1, keepdims=True)
    return {(u, v): share[at[u], at[v]] for u in names for v in names if u != v and share[at[u], at[v]] > 0}


def agrees(got, want):
    assert all(abs(t - want.get(k, 0)) <= 0.05 * want.get(k, 0) for k, t in got.items())
    assert {k for k, t in want.items() if t > 0.0105} <= set(got)
    assert all(want[k] >= 0.0095 for k in got)


@pytest.mark.parametrize("links_per_task", [trust.LINKS_PER_TASK, 5])
def test_trust_equals_a_dense_solution(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(trust, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(5)
    edges = {(f"u{a}", f"u{b}") for a, b in (rng.sample(range(60), 2) for _ in range(150))}
    edges |= {("hub", f"u{i}") for i in range(60)} | {(f"u{i}", "hub") for i in range(0, 60, 2)} | {("a", "b"), ("b", "a"), ("c", "end")}
    rows = [(u, v, rng.choice([0.1, 0.9, 0.5, -0.4, 0.0])) for u, v in sorted(edges - {("a", "b"), ("b", "a"), ("c", "end")})]
    rows += [("a", "b", 0.3), ("b", "a", 0.2), ("c", "end", 1.0)]
    pearson = spark.createDataFrame(rows, "user_id string, friend_id string, similarity double")
    got = {(r["user_id"], r["rater_id"]): r for r in trust.trusted_raters(pearson, pearson.select("user_id", "friend_id")).collect()}
    agrees({k: r["trust"] for k, r in got.items()}, exact_trust(rows))
    assert all(r["is_friend"] == (k in edges) for k, r in got.items())
    assert any(not r["is_friend"] for r in got.values())


def test_small_amounts_are_written_once(spark, monkeypatch, tmp_path):
    # Made-up circle: two friends keep the walks going for dozens of rounds, which must not rewrite what 2,000 others left behind.
    monkeypatch.setattr(trust, "scratch_folder", lambda *_: nullcontext(str(tmp_path)))
    rows = [("hub", f"u{i}", 1.0) for i in range(2_000)] + [("a", "b", 1.0), ("b", "a", 1.0)]
    pearson = spark.createDataFrame(rows, "user_id string, friend_id string, similarity double")
    got = {(r["user_id"], r["rater_id"]): r["trust"] for r in trust.trusted_raters(pearson, pearson.select("user_id", "friend_id")).collect()}
    agrees(got, exact_trust(rows[-2:]))
    assert len(list(tmp_path.iterdir())) > 20
    assert sum(spark.read.parquet(str(f)).count() for f in tmp_path.iterdir()) < 10_000


def test_trust_without_friends(spark):
    none = spark.createDataFrame([], "user_id string, friend_id string, similarity double")
    assert trust.trusted_raters(none, none.select("user_id", "friend_id")).count() == 0


def test_trusted_raters_on_the_landed_tables(spark, sf0001):
    edges = [(r["user_id"], r["friend_id"], r["similarity"]) for r in jobs.friend_similarity_pearson(spark, sf0001).collect()]
    agrees({(r["user_id"], r["rater_id"]): r["trust"] for r in jobs.trusted_raters(spark, sf0001).collect()}, exact_trust(edges))


def backtest_by_loops(reviews, records, cutoff, k=10):
    past, later = {}, {}
    for u, b, stars, date in reviews:
        if date < cutoff:
            past.setdefault(u, {}).setdefault(b, []).append((date, stars))
        else:
            later.setdefault(u, set()).add(b)
    past = {u: {b: max(v)[1] for b, v in r.items()} for u, r in past.items()}
    targets = {u: later[u] - set(past[u]) for u in later if u in past and later[u] - set(past[u])}
    counts = Counter(b for r in past.values() for b in r)
    popular = sorted(counts, key=lambda b: (-counts[b], b))
    mean = {u: sum(r.values()) / len(r) for u, r in past.items()}
    lists = {"friends": {}, "popular": {}}
    for u in targets:
        lists["popular"][u] = [b for b in popular if b not in past[u]][:k]
        sums = {}
        for v in {f for f in brute.friends_of(records, u) if f in past and f != u}:
            w = brute.pearson(past[u], past[v])
            for b in set(past[v]) - set(past[u]):
                s = sums.setdefault(b, [0.0, 0.0])
                s[0] += w * (past[v][b] - mean[v])
                s[1] += abs(w)
        scores = {b: mean[u] + x / y for b, (x, y) in sums.items() if y > 1e-9}
        lists["friends"][u] = sorted(scores, key=lambda b: (-round(scores[b], 9), b))[:k]
    out = {}
    for method, of in lists.items():
        hits = {u: len(set(of[u]) & targets[u]) for u in targets}
        listed = sum(map(len, of.values()))
        out[method] = (len(targets), listed, sum(hits.values()), sum(hits.values()) / listed if listed else None,
                       sum(hits[u] / len(targets[u]) for u in targets) / len(targets) if targets else None)
    return out


@pytest.mark.parametrize("folder, cutoff", [("sf001", list_backtest.CUTOFF), ("odd", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))])
def test_recommendation_backtest(spark, request, folder, cutoff):
    data_dir = request.getfixturevalue(folder)
    i = Inputs(spark, data_dir)
    joined = joined_reviews(i.reviews, i.records)
    got = {r["method"]: tuple(r)[1:] for r in list_backtest.recommendation_backtest(joined, i.records, cutoff).collect()}
    rows = [tuple(r) for r in joined.where("business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL")
            .select("user_id", "business_id", "stars", F.unix_micros("date")).collect()]
    want = backtest_by_loops(rows, brute.World(data_dir).records, int(cutoff.timestamp() * 1_000_000))
    assert set(got) == {"friends", "popular"} and got["popular"][2] > 0
    for method, values in want.items():
        assert got[method] == pytest.approx(values), method


def test_backtest_without_later_reviews(spark, sf0001):
    i = Inputs(spark, sf0001)
    none = list_backtest.recommendation_backtest(joined_reviews(i.reviews, i.records), i.records, dt.datetime(2090, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(tuple(r) for r in none.collect()) == [("friends", 0, 0, 0, None, None), ("popular", 0, 0, 0, None, None)]

"""Friend suggestions, triangles, error intervals and the full refresh against plain-Python versions."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tastecircle import jobs
from tastecircle.operators import intervals, skew, suggest, triangles
from tastecircle.plans import publish
from tastecircle.session import fresh_run_dir

from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.World(data_dir)


@pytest.mark.parametrize("rows_per_task", [skew.ROWS_PER_TASK, 16])
def test_friend_suggestions(spark, case, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    data_dir, world = case
    friends = {u: set(brute.friends_of(world.records, u)) for u in world.records}
    want = {}
    for u, mine in friends.items():
        mutual = Counter(w for f in mine for w in friends.get(f, ()) if w != u and w not in mine and w in world.records)
        for rank, (w, n) in enumerate(sorted(mutual.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            both = u in world.user_ratings and w in world.user_ratings
            a, b = world.user_ratings.get(u), world.user_ratings.get(w)
            want[u, rank] = (w, n, len(set(a) & set(b)) if both else None, brute.pearson(a, b) if both else None)
    got = {(r["user_id"], r["rank"]): r for r in jobs.friend_suggestions_top10(spark, data_dir).collect()}
    assert got.keys() == want.keys() and want
    for key, (w, n, common, alike) in want.items():
        r = got[key]
        assert (r["suggested_id"], r["n_mutual"], r["n_common"]) == (w, n, common), key
        assert (r["similarity"] is None) == (alike is None) and (alike is None or math.isclose(r["similarity"], alike, abs_tol=1e-6))


def test_suggestions_of_a_hub_are_counted_without_moving_each_path(spark, monkeypatch):
    # Everybody lists the hub and the hub lists everybody, which makes about 40 * 40 paths; the hub's are counted in parts.
    monkeypatch.setattr(suggest, "PATHS_PER_TASK", 30)
    names = [f"u{i:02d}" for i in range(40)]
    friends = {"hub": names} | {u: ["hub", names[(i + 1) % 40]] for i, u in enumerate(names)}
    records = spark.createDataFrame([(u, u, f) for u, f in friends.items()], "user_id string, name string, friends array<string>")
    best = suggest.best_friends_of_friends(records, 3)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert not any("hashpartitioning(u#" in line and " w#" in line.split("hashpartitioning")[1] for line in plan.splitlines() if "hashpartitioning" in line)
    got = {(r["user_id"], r["rank"]): (r["suggested_id"], r["n_mutual"]) for r in best.collect()}
    want = {}
    for u, mine in friends.items():
        mutual = Counter(w for f in mine for w in friends[f] if w != u and w not in mine)
        want |= {(u, k): x for k, x in enumerate(sorted(mutual.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    assert got == want


def test_friend_triangles(spark, case):
    data_dir, world = case
    linked = defaultdict(set)
    for u in world.records:
        for f in brute.friends_of(world.records, u):
            if f in world.records:
                linked[u].add(f)
                linked[f].add(u)
    got = {r["user_id"]: r for r in jobs.friend_triangles(spark, data_dir).collect()}
    assert got.keys() == world.records.keys()
    for u, r in got.items():
        n, d = sum(b in linked[a] for a, b in itertools.combinations(linked[u], 2)), len(linked[u])
        assert (r["degree"], r["n_triangles"]) == (d, n)
        assert r["clustering"] == (None if d < 2 else pytest.approx(n / (d * (d - 1) / 2)))


def test_word_of_mouth(spark, case):
    data_dir, world = case
    first = {}
    for r in world.reviews.itertuples(index=False):
        if r.user_id in world.records and r.business_id is not None and not pd.isna(r.date):
            first[r.user_id, r.business_id] = min(r.date, first.get((r.user_id, r.business_id), r.date))
    want = defaultdict(lambda: [0, 0, 0])
    for (u, b), t in first.items():
        others = [first[f, b] for f in brute.friends_of(world.records, u) if (f, b) in first]
        for k, counts in enumerate((True, any(o < t for o in others), any(o > t for o in others))):
            want[b][k] += counts
    got = {r["business_id"]: r for r in jobs.word_of_mouth(spark, data_dir).collect()}
    assert {b: [r["n_visitors"], r["n_after_friend"], r["n_before_friend"]] for b, r in got.items()} == dict(want)
    assert all(r["share_after"] == r["n_after_friend"] / r["n_visitors"] for r in got.values()) and any(c[1] for c in want.values())


def test_triangles_of_a_star_with_one_closed_side(spark):
    # Made up for the test: a hub with 500 friends, two of whom know each other.
    rows = [("hub", [f"f{i}" for i in range(500)])] + [(f"f{i}", ["f1"] if i == 0 else []) for i in range(500)]
    got = {r["user_id"]: r["n_triangles"] for r in triangles.friend_triangles(spark.createDataFrame(rows, "user_id string, friends array<string>")).collect()}
    assert {u for u, n in got.items() if n} == {"hub", "f0", "f1"} and max(got.values()) == 1


def test_error_gaps(spark):
    rng = np.random.default_rng(5)
    n = 300
    actual = rng.integers(1, 6, n)
    standard, rival = actual + rng.normal(0, 1, n), actual + rng.normal(0.1, 1.1, n)
    frame = lambda p, a=None: spark.createDataFrame(
        [(f"u{i}", int(actual[i]), None if i < 9 else float(p[i])) for i in range(n)], "user_id string, actual int, predicted double")
    got = {r["rival"]: r for r in intervals.error_gaps(
        frame(standard), {"other": frame(rival), "same": frame(standard), "none": frame(standard).where("false")}).collect()}
    e, f = (standard - actual)[9:] ** 2, (rival - actual)[9:] ** 2
    picks = rng.integers(0, n - 9, (40_000, n - 9))
    gaps = np.sqrt(f[picks].mean(1)) - np.sqrt(e[picks].mean(1))
    r = got["other"]
    assert r["n_users"] == n - 9 and r["gap"] == pytest.approx(np.sqrt(f.mean()) - np.sqrt(e.mean()))
    assert np.quantile(gaps, 0.01) < r["low"] < np.quantile(gaps, 0.05) and np.quantile(gaps, 0.95) < r["high"] < np.quantile(gaps, 0.99)
    assert (got["same"]["gap"], got["same"]["low"], got["same"]["high"]) == (0, 0, 0)
    assert tuple(got["none"]) == ("none", 0, None, None, None)


def test_full_refresh(spark, sf0001):
    root = fresh_run_dir(spark, "refresh-test")
    first = sorted(tuple(r) for r in jobs.full_refresh(spark, sf0001, root).collect())
    run = publish.current_run(spark, root)
    for name, n_rows, n_users in first:
        want = getattr(jobs, name)(spark, sf0001)
        got = publish.read_published(spark, root, name)
        assert got.columns == want.columns
        rounded = lambda df: Counter(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in df.collect())
        assert rounded(got) == rounded(want) and sum(rounded(got).values()) == n_rows
        assert (n_users is None) == (name == "rejected_user_lines")
    assert sorted(tuple(r) for r in jobs.full_refresh(spark, sf0001, root).collect()) == first
    assert publish.current_run(spark, root) != run


def test_a_failed_run_leaves_the_last_one_readable(spark):
    root = fresh_run_dir(spark, "publish-test")
    good, bad = spark.range(3), spark.range(3).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, root, "a")
    publish.publish(spark, root, {"a": good, "b": good})
    with pytest.raises(Exception, match="stopped"):
        publish.publish(spark, root, {"a": spark.range(9), "b": bad})
    assert publish.read_published(spark, root, "a").count() == 3


def test_graph_text_has_nodes_first(spark, sf0001):
    path = os.path.join(fresh_run_dir(spark, "graph-test"), "cypher")
    rows = jobs.friend_graph_cypher(spark, sf0001, path).collect()
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in files for line in open(os.path.join(path, f), encoding="utf-8")]
    kinds = ["-[" in line and ":USER" not in line for line in lines]
    assert kinds == sorted(kinds) and any(kinds) and not all(kinds)
    assert Counter(lines) == Counter(r["statement"] for r in rows)
    with pytest.raises(Exception, match="exists"):
        jobs.friend_graph_cypher(spark, sf0001, path)

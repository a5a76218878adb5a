"""Evaluation, recommendation and neighbour jobs against plain-Python versions and each other."""

import math
from collections import defaultdict

import pytest

from tastecircle import jobs

from tests import brute


@pytest.fixture(scope="module")
def world(sf001):
    return brute.World(sf001)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_compat_requests(spark, sf001, world):
    got = {r["request_id"]: r for r in jobs.request_predictions_compat(spark, sf001).collect()}
    for req in world.requests.itertuples(index=False):
        row = got[req.request_id]
        if row["status"] != "ok":
            continue
        u, h = req.user_id, row["business_id"]
        n_nb, n_r, base, pred = brute.predict_user(u, h, world.user_ratings[u][h], world.records,
                                                   world.user_ratings, "compat")
        assert (row["n_neighbors"], row["n_raters"]) == (n_nb, n_r)
        assert _close(row["baseline"], base) and _close(row["predicted"], pred)


def test_metric_comparison_and_blend_search_agree_with_standard(spark, sf001):
    acc = {r["mode"]: r for r in jobs.prediction_accuracy(spark, sf001).collect()}["standard"]
    metrics = {r["metric"]: r for r in jobs.metric_accuracy_comparison(spark, sf001).collect()}
    assert set(metrics) == {"pearson", "cross_mean", "jaccard", "euclidean", "blend"}
    assert metrics["pearson"]["n_predicted"] == acc["n_predicted"]
    assert _close(metrics["pearson"]["rmse"], acc["rmse"]) and _close(metrics["pearson"]["mae"], acc["mae"])
    alphas = {r["alpha"]: r for r in jobs.blend_alpha_search(spark, sf001).collect()}
    assert sorted(alphas) == [round(0.1 * k, 1) for k in range(11)]
    assert _close(alphas[0.0]["rmse"], acc["rmse"])
    chosen = [a for a, r in alphas.items() if r["chosen"]]
    best = min((r["rmse"], a) for a, r in alphas.items() if r["rmse"] is not None)[1]
    assert chosen == [best]


def test_metric_jaccard_row(spark, sf001, world):
    errs = []
    for u, (h, a) in world.holdout.items():
        t = {b: s for b, s in world.user_ratings[u].items() if b != h}
        mu = sum(t.values()) / len(t)
        ws = wn = 0.0
        for v in brute.friends_of(world.records, u):
            rv = world.user_ratings.get(v)
            if not rv or h not in rv:
                continue
            c = len([b for b in t if b in rv])
            w = c / (len(t) + len(rv) - c) if c else 0.0
            ws += w * (rv[h] - sum(rv.values()) / len(rv))
            wn += abs(w)
        if wn > 1e-9:
            errs.append(abs(mu + ws / wn - a))
    row = {r["metric"]: r for r in jobs.metric_accuracy_comparison(spark, sf001).collect()}["jaccard"]
    assert row["n_predicted"] == len(errs)
    assert _close(row["rmse"], math.sqrt(sum(e * e for e in errs) / len(errs)))


def test_recommendations(spark, sf001, world):
    ur = world.user_ratings
    expected = {}
    for u in ur:
        score = defaultdict(lambda: [0.0, 0.0, 0])
        for v in brute.friends_of(world.records, u):
            if v not in ur:
                continue
            w = brute.pearson(ur[u], ur[v])
            mv = sum(ur[v].values()) / len(ur[v])
            for b, s in ur[v].items():
                if b in ur[u]:
                    continue
                acc = score[b]
                acc[0] += w * (s - mv)
                acc[1] += abs(w)
                acc[2] += 1
        mu = sum(ur[u].values()) / len(ur[u])
        ranked = sorted(((mu + a / n, b, k) for b, (a, n, k) in score.items() if n > 1e-9),
                        key=lambda x: (-x[0], x[1]))[:10]
        for rank, (sc, b, k) in enumerate(ranked, 1):
            expected[(u, rank)] = (b, sc, k)
    got = {(r["user_id"], r["rank"]): (r["business_id"], r["score"], r["n_raters"])
           for r in jobs.friend_recommendations_top10(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (b, sc, n) in expected.items():
        gb, gs, gn = got[k]
        assert _close(gs, sc) and gn == n
        if gb != b:
            assert _close(gs, sc, 1e-12)


def test_most_similar_friend(spark, sf001):
    rows = jobs.friend_similarity_pearson(spark, sf001).collect()
    best = {}
    for r in rows:
        if r["n_common"] < 1:
            continue
        key = (-r["similarity"], -r["n_common"], r["friend_id"])
        if r["user_id"] not in best or key < best[r["user_id"]]:
            best[r["user_id"]] = key
    got = {r["user_id"]: r["friend_id"] for r in jobs.most_similar_friend(spark, sf001).collect()}
    assert got == {u: k[2] for u, k in best.items()}


def test_cold_start_complements_predictions(spark, sf001, world):
    cold = {r["user_id"]: r for r in jobs.cold_start_users(spark, sf001).collect()}
    preds = world.predictions("standard")
    predicted = {u for u, p in preds.items() if p[5] is not None}
    assert set(cold) == set(world.records) - predicted
    for u, row in cold.items():
        n = len(world.user_ratings.get(u, {}))
        assert row["n_ratings"] == n
        assert row["n_friends"] == len(brute.friends_of(world.records, u))
        if n == 0:
            assert row["reason"] == "no_ratings"
        elif n == 1:
            assert row["reason"] == "one_rating"
        elif preds[u][2] == 0:
            assert row["reason"] == "no_rated_friends"
        elif preds[u][3] == 0:
            assert row["reason"] in ("no_shared_business", "no_rater")
        else:
            assert row["reason"] in ("no_shared_business", "zero_weights")


def test_mode_disagreement(spark, sf001, world):
    std = world.predictions("standard")
    cmp_ = world.predictions("compat")
    got = {r["user_id"]: r for r in jobs.mode_disagreement(spark, sf001).collect()}
    both = {u for u in std if std[u][5] is not None and cmp_[u][5] is not None}
    assert set(got) == both
    for u in both:
        assert _close(got[u]["difference"], cmp_[u][5] - std[u][5])
        ego = sorted(m for m in set([u] + brute.friends_of(world.records, u)) if m in world.user_ratings)
        assert got[u]["self_neighbor"] == (ego[0] != u)


def test_sums_and_raters_are_consistent(spark, sf001):
    preds = {r["user_id"]: r for r in jobs.all_user_predictions_standard(spark, sf001).collect()}
    sums = {(r["user_id"], r["mode"]): r for r in jobs.prediction_sums(spark, sf001).collect()}
    raters = defaultdict(list)
    for r in jobs.holdout_raters(spark, sf001).collect():
        raters[(r["user_id"], r["mode"])].append(r)
    base = {(r["user_id"], r["mode"]): r["baseline"] for r in jobs.baseline_means(spark, sf001).collect()}
    for u, p in preds.items():
        s = sums[(u, "standard")]
        assert s["n_raters"] == p["n_raters"] == len(raters[(u, "standard")])
        assert _close(s["weighted_sum"], sum(r["contribution"] for r in raters[(u, "standard")]))
        assert _close(base[(u, "standard")], p["baseline"])
        if p["predicted"] is not None:
            assert _close(p["predicted"], p["baseline"] + s["weighted_sum"] / s["weight_sum"])


def test_friend_changes(spark, sf001, world):
    per = {}
    for r in world.parsed:
        if r["reason"] is None:
            k = (r["user_id"], r["source_file"])
            if k not in per or r["line_number"] > per[k]["line_number"]:
                per[k] = r
    by_user = defaultdict(list)
    for (u, f), r in per.items():
        by_user[u].append((f, set(r["friends"])))
    expected = set()
    for u, items in by_user.items():
        items.sort()
        for (f0, s0), (f1, s1) in zip(items, items[1:]):
            expected |= {(u, f0, f1, x, "added") for x in s1 - s0}
            expected |= {(u, f0, f1, x, "removed") for x in s0 - s1}
    got = {(r["user_id"], r["from_file"], r["to_file"], r["friend_id"], r["change"])
           for r in jobs.friend_changes_between_dumps(spark, sf001).collect()}
    assert got == expected


def test_baseline_comparison(spark, sf001, world):
    rows = {r["method"]: r for r in jobs.baseline_vs_friend_accuracy(spark, sf001).collect()}
    errs = []
    biz = defaultdict(list)
    for (_, b), (s, _) in world.ratings.items():
        biz[b].append(s)
    b_errs = []
    for u, (h, a) in world.holdout.items():
        t = [s for b, s in world.user_ratings[u].items() if b != h]
        errs.append(abs(sum(t) / len(t) - a))
        others = len(biz[h]) - 1
        if others > 0:
            b_errs.append(abs((sum(biz[h]) - a) / others - a))
    assert rows["user_mean"]["n_users"] == len(world.holdout)
    assert _close(rows["user_mean"]["mae"], sum(errs) / len(errs))
    assert rows["business_mean"]["n_predicted"] == len(b_errs)
    assert _close(rows["business_mean"]["rmse"], math.sqrt(sum(e * e for e in b_errs) / len(b_errs)))
    acc = {r["mode"]: r for r in jobs.prediction_accuracy(spark, sf001).collect()}
    assert _close(rows["standard"]["rmse"], acc["standard"]["rmse"])


def test_similar_friends_top5(spark, sf001):
    rows = [r for r in jobs.friend_similarity_pearson(spark, sf001).collect() if r["n_common"] >= 1]
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_id"]].append((-r["similarity"], -r["n_common"], r["friend_id"]))
    want = {(u, k + 1): t[2] for u, items in by_user.items() for k, t in enumerate(sorted(items)[:5])}
    got = {(r["user_id"], r["rank"]): r["friend_id"] for r in jobs.similar_friends_top5(spark, sf001).collect()}
    assert got == want

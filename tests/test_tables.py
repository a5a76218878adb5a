"""Table-shaped jobs against plain-Python versions on the landed tables."""

from collections import Counter, defaultdict

import pytest

from tastecircle import jobs

from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.World(data_dir)


def test_friend_edges(spark, case):
    data_dir, world = case
    want = {}
    for u, r in world.records.items():
        for f in set(r["friends"] or []):
            want[(u, f)] = (u == f, f in world.records)
    got = {(r["user_id"], r["friend_id"]): (r["is_self"], r["friend_known"])
           for r in jobs.friend_edges(spark, data_dir).collect()}
    assert got == want


def test_joined_reviews_and_vectors(spark, case):
    data_dir, world = case
    want = Counter()
    for r in world.reviews.itertuples(index=False):
        if r.user_id is not None and r.user_id in world.records:
            stars = None if r.stars is None or r.stars != r.stars else int(r.stars)
            want[(r.review_id, r.user_id, r.business_id, stars, world.records[r.user_id]["name"])] += 1
    got = Counter((r["review_id"], r["user_id"], r["business_id"], r["stars"], r["name"])
                  for r in jobs.joined_reviews(spark, data_dir).collect())
    assert got == want
    lines = {r["user_id"]: r["line"] for r in jobs.rating_vectors(spark, data_dir).collect()}
    for u, rs in world.user_ratings.items():
        assert lines[u] == u + "\t" + ",".join(f"{b}:{rs[b]}" for b in sorted(rs, key=lambda x: x.encode()))
    assert set(lines) == set(world.user_ratings)


def test_business_totals_and_training_stats(spark, case):
    data_dir, world = case
    biz = defaultdict(list)
    for (_, b), (s, _) in world.ratings.items():
        biz[b].append(s)
    got = {r["business_id"]: (r["n_ratings"], r["total_stars"]) for r in
           jobs.business_rating_totals(spark, data_dir).collect()}
    assert got == {b: (len(v), sum(v)) for b, v in biz.items()}
    tr = {r["user_id"]: (r["total"], r["n"]) for r in jobs.training_stats(spark, data_dir).collect()}
    want = {u: (sum(world.user_ratings[u].values()) - a, len(world.user_ratings[u]) - 1)
            for u, (h, a) in world.holdout.items()}
    assert tr == want


def test_ego_sets(spark, case):
    data_dir, world = case
    want = {}
    for u in world.records:
        want[(u, u)] = (True, u in world.user_ratings)
        for f in brute.friends_of(world.records, u):
            want[(u, f)] = (False, f in world.user_ratings)
    got = {(r["user_id"], r["member_id"]): (r["is_self"], r["has_ratings"])
           for r in jobs.ego_networks(spark, data_dir).collect()}
    assert got == want
    targets = set(world.requests["user_id"])
    want_r = set()
    for t in targets:
        for m in set([t] + brute.friends_of(world.records, t)):
            for b, s in world.user_ratings.get(m, {}).items():
                want_r.add((t, m, b, s))
    got_r = [(r["target_id"], r["member_id"], r["business_id"], r["stars"])
             for r in jobs.ego_ratings(spark, data_dir).collect()]
    assert len(got_r) == len(set(got_r)) and set(got_r) == want_r


def _neighbours(world, u):
    ur = world.user_ratings
    std = [f for f in brute.friends_of(world.records, u) if f in ur]
    ego = sorted(m for m in set([u] + brute.friends_of(world.records, u)) if m in ur)
    return std, ego[0], [m for m in ego if m != ego[0]]


def test_candidates_overlap_and_moments(spark, case):
    data_dir, world = case
    want_c = set()
    pairs = set()
    for u in world.holdout:
        std, anchor, cmp_ = _neighbours(world, u)
        want_c |= {(u, "standard", v, None) for v in std}
        want_c |= {(u, "compat", v, anchor) for v in cmp_}
        pairs |= {(u, v) for v in std + cmp_}
    got_c = {(r["user_id"], r["mode"], r["neighbor_id"], r["anchor_id"])
             for r in jobs.candidate_neighbors(spark, data_dir).collect()}
    assert got_c == want_c
    mom = {(r["user_id"], r["neighbor_id"]): r for r in jobs.pair_moments(spark, data_dir).collect()}
    ov = {(r["user_id"], r["neighbor_id"]): r for r in jobs.item_overlap(spark, data_dir).collect()}
    assert set(mom) == pairs == set(ov)
    for u, v in pairs:
        h, _ = world.holdout[u]
        t = {b: s for b, s in world.user_ratings[u].items() if b != h}
        rv = world.user_ratings[v]
        common = [b for b in t if b in rv]
        su, nu, sv, nv = sum(t.values()), len(t), sum(rv.values()), len(rv)
        num = sum((su - nu * t[b]) * (sv - nv * rv[b]) for b in common)
        d1 = sum((su - nu * t[b]) * (sv - nv * t[b]) for b in common)
        d2 = sum((su - nu * rv[b]) * (sv - nv * rv[b]) for b in common)
        pu = sum((su - nu * t[b]) ** 2 for b in common)
        pv = sum((sv - nv * rv[b]) ** 2 for b in common)
        m = mom[(u, v)]
        assert (m["n_common"], m["num"], m["d1"], m["d2"], m["pu"], m["pv"]) == (len(common), num, d1, d2, pu, pv)
        o = ov[(u, v)]
        assert (o["n_u"], o["n_v"], o["n_common"], o["n_union"]) == (nu, nv, len(common), nu + nv - len(common))


def test_similarity_graph_names_and_coverage(spark, sf001):
    world = brute.World(sf001)
    g = jobs.similarity_graph(spark, sf001).collect()
    for r in g:
        assert r["n_common"] >= 1
        assert r["src_name"] == world.records[r["src_id"]]["name"]
        assert r["dst_name"] == world.records[r["dst_id"]]["name"]
    cov = {r["bucket"]: r for r in jobs.prediction_coverage_by_degree(spark, sf001).collect()}
    preds = world.predictions("standard")

    def bucket(n):
        return "0" if n == 0 else "1" if n == 1 else "2-4" if n <= 4 else "5-9" if n <= 9 else "10-49" if n <= 49 else "50+"
    counts = Counter(bucket(p[2]) for p in preds.values())
    assert {b: r["n_users"] for b, r in cov.items()} == dict(counts)

"""Friend graph jobs against plain-Python versions, and structural laws."""

import math
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from tastecircle import jobs

from tests import brute


@pytest.fixture(scope="module")
def world(sf001):
    return brute.World(sf001)


def _rated_pairs(world):
    ur = world.user_ratings
    for u, rec in world.records.items():
        if rec["friends"] is None or u not in ur:
            continue
        for v in set(rec["friends"]):
            if v != u and v in ur:
                yield u, v


def _euclid(t, v):
    common = [b for b in t if b in v]
    if not common:
        return 0.0
    return 1.0 / (1.0 + math.sqrt(sum((t[b] - v[b]) ** 2 for b in common)))


def _jaccard(t, v):
    c = len([b for b in t if b in v])
    return c / (len(t) + len(v) - c) if c else 0.0


MEASURES = {
    "pearson": brute.pearson,
    "cross_mean": brute.cross_mean,
    "jaccard": _jaccard,
    "euclidean": _euclid,
    "blend": lambda t, v: (0.1 * _jaccard(t, v) + 0.9 * brute.cross_mean(t, v)) if _jaccard(t, v) else 0.0,
}


@pytest.mark.parametrize("measure", sorted(MEASURES))
def test_friend_similarity(spark, sf001, world, measure):
    got = {(r["user_id"], r["friend_id"]): r for r in
           getattr(jobs, f"friend_similarity_{measure}")(spark, sf001).collect()}
    ur = world.user_ratings
    expected = {(u, v): MEASURES[measure](ur[u], ur[v]) for u, v in _rated_pairs(world)}
    assert set(got) == set(expected)
    for k, val in expected.items():
        assert math.isclose(got[k]["similarity"], val, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], val)
        assert got[k]["n_common"] == len(set(ur[k[0]]) & set(ur[k[1]]))


def test_round_trips(spark, sf001):
    edges = {(r["user_id"], r["friend_id"]) for r in jobs.friend_edges(spark, sf001).collect()}
    parsed = [(r["user_id"], r["friend_id"]) for r in jobs.parse_friend_list_lines(spark, sf001).collect()]
    assert len(parsed) == len(set(parsed)) and set(parsed) == edges
    ratings = {(r["user_id"], r["business_id"], r["stars"]) for r in jobs.deduped_ratings(spark, sf001).collect()}
    back = [(r["user_id"], r["business_id"], r["stars"]) for r in jobs.parse_rating_vector_lines(spark, sf001).collect()]
    assert len(back) == len(ratings) and set(back) == ratings
    joined = sorted((r["user_id"], r["stars"] or -1, r["business_id"] or "")
                    for r in jobs.joined_reviews(spark, sf001).collect())
    lines = sorted((r["user_id"], r["stars"] or -1, r["business_id"] or "")
                   for r in jobs.parse_joined_review_lines(spark, sf001).collect())
    assert joined == lines


def test_friend_list_text_is_exact(spark, sf001):
    import json
    got = {r["user_id"]: r["line"] for r in jobs.stage_friend_lists(spark, sf001).collect()}
    recs = {r["user_id"]: r["friends"] for r in jobs.current_user_records(spark, sf001).collect()
            if r["friends"] is not None}
    assert set(got) == set(recs)
    for u, line in got.items():
        uid, arr = line.split("\t", 1)
        assert uid == u and json.loads(arr) == recs[u] and " " not in arr.replace("\\u0020", "")


def test_components_match_bfs(spark, sf001, world):
    ids = set(world.records)
    adj = defaultdict(set)
    for u, rec in world.records.items():
        for v in rec["friends"] or []:
            if v != u and v in ids:
                adj[u].add(v)
                adj[v].add(u)
    comp = {}
    for s in sorted(ids):
        if s in comp:
            continue
        seen, q = {s}, deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    q.append(y)
        root = min(seen)
        for x in seen:
            comp[x] = (root, len(seen))
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in
           jobs.friend_components(spark, sf001).collect()}
    assert got == comp


def test_reciprocal_pairs_and_quality(spark, sf001, world):
    ids = set(world.records)
    lists = {u: set(r["friends"] or []) for u, r in world.records.items()}
    pairs = {(min(u, v), max(u, v)) for u in ids for v in lists[u] if v != u and v in ids and u in lists[v]}
    got = {(r["user_a"], r["user_b"]) for r in jobs.reciprocal_friend_pairs(spark, sf001).collect()}
    assert got == pairs
    q = {r["user_id"]: r for r in jobs.friend_list_quality(spark, sf001).collect()}
    for u, rec in world.records.items():
        if rec["friends"] is None:
            assert u not in q
            continue
        d = set(rec["friends"]) - {u}
        row = q[u]
        assert row["n_listed"] == len(rec["friends"]) and row["n_distinct"] == len(set(rec["friends"]))
        assert row["has_self"] == (u in rec["friends"])
        assert row["n_unknown"] == len([v for v in d if v not in ids])
        assert row["n_one_way"] == len([v for v in d if v in ids and u not in lists[v]])


def test_sketch_bounds(spark, sf001, world):
    exact = defaultdict(set)
    for r in world.reviews.itertuples(index=False):
        if r.business_id is not None and r.user_id is not None:
            exact[r.business_id].add(r.user_id)
    for row in jobs.approx_distinct_raters(spark, sf001).collect():
        n = len(exact.get(row["business_id"], ()))
        assert abs(row["raters_estimate"] - n) <= 0.05 * n
    jac = {(r["user_id"], r["friend_id"]): r["similarity"]
           for r in jobs.friend_similarity_jaccard(spark, sf001).collect()}
    est = {(r["user_id"], r["friend_id"]): r["jaccard_estimate"]
           for r in jobs.approx_friend_jaccard(spark, sf001).collect()}
    assert set(est) == set(jac)
    errs = [abs(est[k] - jac[k]) for k in jac]
    assert max(errs) <= 0.3 and sum(e <= 0.1 for e in errs) >= 0.99 * len(errs)
    by_biz = defaultdict(list)
    for (_, b), (s, _) in world.ratings.items():
        by_biz[b].append(s)
    for row in jobs.approx_stars_quantiles(spark, sf001).collect():
        vals = sorted(by_biz[row["business_id"]])
        n = len(vals)
        assert row["n_ratings"] == n
        for q, col in ((0.5, "median_stars"), (0.9, "p90_stars")):
            target = math.ceil(Fraction(str(q)) * n)
            ranks = [k + 1 for k, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_cypher_statements(spark, sf001):
    rows = jobs.friend_graph_cypher(spark, sf001).collect()
    nodes = [r for r in rows if r["kind"] == "node"]
    edges = [r for r in rows if r["kind"] == "edge"]
    ids = sorted(r["src_id"] for r in nodes)
    alias = {}
    for r in nodes:
        k = int(r["statement"].split("(U", 1)[1].split(":", 1)[0])
        alias[r["src_id"]] = k
    assert sorted(alias.values()) == list(range(len(nodes)))
    assert [alias[i] for i in ids] == list(range(len(ids)))
    for r in edges:
        s = r["statement"]
        assert s.startswith(f"CREATE (U{alias[r['src_id']]})-[:FRIEND {{similarity:'")
        assert s.endswith(f"'}}]->(U{alias[r['dst_id']]})")
        num = s.split("similarity:'", 1)[1].split("'", 1)[0]
        assert len(num.split(".")[1]) == 4 and "E" not in num


def test_review_quality_law(spark, sf001):
    rows = {r["reason"]: r["n_rows"] for r in jobs.review_quality_report(spark, sf001).collect()}
    assert sum(rows.values()) == jobs.typed_reviews(spark, sf001).count()
    assert rows["kept"] == jobs.deduped_ratings(spark, sf001).count()


def test_prediction_plan_has_no_python_or_cartesian(spark, sf001):
    for job in (jobs.all_user_predictions_compat, jobs.all_user_predictions_standard, jobs.leave_one_out_evaluation):
        df = job(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
        # Everything funnels into one partition only where Spark merges its fixed-size runtime bloom
        # filters; no window or sort runs unpartitioned.
        lines = plan.split("\n")
        for k, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "partial_bloom_filter_agg" in lines[k + 1], (job.__name__, line)


def _text_in_file_order(path):
    import glob
    import os
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_written_text_order(spark, sf001):
    import os
    import tempfile

    from tastecircle.inputs import Inputs
    from tastecircle.operators import friend_graph
    from tastecircle.plans import graph_export, stages
    run = os.path.join(tempfile.mkdtemp(prefix="tastecircle-order-"), "run")
    stages.start_run(spark, run)
    inputs = Inputs(spark, sf001)
    stages.stage_friend_lists(inputs, run)
    ids = [line.split("\t", 1)[0] for line in _text_in_file_order(os.path.join(run, stages.FRIENDS))]
    assert ids == sorted(ids, key=lambda x: x.encode()) and len(ids) == len(set(ids))
    pearson = friend_graph.friend_similarity(inputs.records, inputs.ratings, inputs.stats, "pearson")
    out = os.path.join(run, "cypher")
    graph_export.write_cypher(graph_export.cypher_statements(pearson, inputs.records), out)
    lines = _text_in_file_order(out)
    kinds = ["edge" if ")-[:FRIEND" in line else "node" for line in lines]
    assert kinds == sorted(kinds, key=lambda k: k != "node") and "edge" in kinds
    nodes = [int(line.split("(U", 1)[1].split(":", 1)[0]) for line, k in zip(lines, kinds) if k == "node"]
    assert nodes == list(range(len(nodes)))

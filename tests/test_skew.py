"""Splitting hot join keys changes where rows are computed, never which rows come out."""

import pytest

from tastecircle import jobs
from tastecircle.operators import comoments, skew

from tests import brute


@pytest.fixture
def tiny_target(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 16)


def test_spread_join_equals_plain_join(spark, tiny_target):
    # A hub key with many rows on both sides, plus ordinary keys; made up for the test.
    left = spark.createDataFrame([("hub", f"l{i}") for i in range(60)] + [("a", "l0"), ("b", "l1")],
                                 "k string, lv string")
    right = spark.createDataFrame([("hub", f"r{i}") for i in range(45)] + [("a", "r0"), ("c", "r1")],
                                  "k string, rv string")
    got = sorted(tuple(r) for r in skew.spread_join(left, right, "k", ["lv"]).select("k", "lv", "rv").collect())
    want = sorted(tuple(r) for r in left.join(right, "k").select("k", "lv", "rv").collect())
    assert got == want and len(got) == 60 * 45 + 1


def test_predictions_unchanged_when_keys_are_split(spark, sf001, tiny_target):
    world = brute.World(sf001)
    got = {r["user_id"]: r["predicted"] for r in jobs.all_user_predictions_standard(spark, sf001).collect()}
    want = {u: p[5] for u, p in world.predictions("standard").items()}
    assert set(got) == set(want)
    for u in want:
        assert (got[u] is None) == (want[u] is None)
        if want[u] is not None:
            assert abs(got[u] - want[u]) < 1e-9
    ego = jobs.ego_ratings(spark, sf001)
    assert ego.count() == ego.distinct().count()


def test_pairs_are_compared_from_the_user_with_fewer_ratings(spark, monkeypatch):
    # A hub with many ratings and many friends who list it too: each friend's one rating is looked up once.
    joined, plain = [], comoments.spread_join

    def counted(*args):
        out = plain(*args)
        joined.append(out.count())
        return out

    monkeypatch.setattr(comoments, "spread_join", counted)
    ratings = spark.createDataFrame([("hub", f"b{i}", 1 + i % 5) for i in range(50)] + [(f"u{i}", f"b{i}", 4) for i in range(20)],
                                    "user_id string, business_id string, stars int")
    pairs = spark.createDataFrame([p for i in range(20) for p in (("hub", f"u{i}"), (f"u{i}", "hub"))], "user_id string, neighbor_id string")
    got = {(r["user_id"], r["neighbor_id"]): (r["n_common"], r["s_u"], r["s_v"], r["s_uu"], r["s_vv"]) for r in comoments.pair_sums(pairs, ratings).collect()}
    want = {}
    for i in range(20):
        s = 1 + i % 5
        want |= {("hub", f"u{i}"): (1, s, 4, s * s, 16), (f"u{i}", "hub"): (1, 4, s, 16, s * s)}
    assert got == want and joined == [20]

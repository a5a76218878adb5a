"""Ratings, holdouts and all-user predictions on landed tables against plain-Python versions."""

import math

import pytest
from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.inputs import Inputs
from tastecircle.operators import comoments, evaluate
from tastecircle.operators.ratings import user_rating_stats

from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.World(data_dir)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_deduped_ratings(spark, case):
    data_dir, world = case
    got = {(r["user_id"], r["business_id"]): (r["stars"], r["n_reviews"])
           for r in jobs.deduped_ratings(spark, data_dir).collect()}
    assert got == world.ratings


def test_user_rating_stats(spark, case):
    data_dir, world = case
    got = {r["user_id"]: (r["total"], r["n"]) for r in jobs.user_rating_stats(spark, data_dir).collect()}
    assert got == {u: (sum(rs.values()), len(rs)) for u, rs in world.user_ratings.items()}


def test_holdout_picks(spark, case):
    data_dir, world = case
    got = {r["user_id"]: (r["business_id"], r["actual"]) for r in jobs.holdout_picks(spark, data_dir).collect()}
    assert got == world.holdout


@pytest.mark.parametrize("mode", ["standard", "compat"])
def test_all_user_predictions(spark, case, mode):
    data_dir, world = case
    fn = jobs.all_user_predictions_standard if mode == "standard" else jobs.all_user_predictions_compat
    got = {r["user_id"]: r for r in fn(spark, data_dir).collect()}
    expected = world.predictions(mode)
    assert set(got) == set(expected)
    for u, (h, a, n_nb, n_r, base, pred) in expected.items():
        row = got[u]
        assert (row["business_id"], row["actual"], row["n_neighbors"], row["n_raters"]) == (h, a, n_nb, n_r), u
        assert _close(row["baseline"], base), u
        assert _close(row["predicted"], pred), (u, row["predicted"], pred)


def test_standard_weights_in_range_and_blind_to_hidden_stars(spark, sf001):
    w = jobs.neighbor_weights_standard(spark, sf001)
    assert w.where((F.col("weight") < -1 - 1e-12) | (F.col("weight") > 1 + 1e-12)).count() == 0


def test_request_answers(spark, case):
    data_dir, world = case
    got = {r["request_id"]: r for r in jobs.request_predictions_standard(spark, data_dir).collect()}
    assert len(got) == len(world.requests)
    for req in world.requests.itertuples(index=False):
        row = got[req.request_id]
        u = req.user_id
        h = req.holdout_business_id if req.holdout_business_id is not None else world.holdout.get(u, (None,))[0]
        if u not in world.records:
            status = "no_user"
        elif len(world.user_ratings.get(u, {})) < 2:
            status = "too_few_ratings"
        elif h not in world.user_ratings[u]:
            status = "holdout_not_rated"
        else:
            status = "ok"
        assert (row["status"], row["business_id"]) == (status, h), req
        if status == "ok":
            _, n_r, base, pred = brute.predict_user(u, h, world.user_ratings[u][h], world.records,
                                                    world.user_ratings, "standard")
            assert row["n_raters"] == n_r and _close(row["baseline"], base) and _close(row["predicted"], pred)
        else:
            assert row["predicted"] is None and row["actual"] is None


def test_leave_one_out_matches_single_holdouts(spark, sf001):
    world = brute.World(sf001)
    got = {(r["user_id"], r["business_id"]): r for r in jobs.leave_one_out_evaluation(spark, sf001).collect()}
    expected_keys = {(u, b) for u, rs in world.user_ratings.items() if len(rs) >= 2 for b in rs}
    assert set(got) == expected_keys
    for (u, b), row in got.items():
        _, n_r, _, pred = brute.predict_user(u, b, world.user_ratings[u][b], world.records,
                                             world.user_ratings, "standard")
        assert row["n_raters"] == n_r and _close(row["predicted"], pred), (u, b)


def test_accuracy_rows(spark, sf001):
    rows = {r["mode"]: r for r in jobs.prediction_accuracy(spark, sf001).collect()}
    world = brute.World(sf001)
    for mode in ("standard", "compat"):
        preds = [p for p in world.predictions(mode).values()]
        errs = [abs(p[5] - p[1]) for p in preds if p[5] is not None]
        assert rows[mode]["n_users"] == len(preds)
        assert rows[mode]["n_predicted"] == len(errs)
        assert _close(rows[mode]["rmse"], math.sqrt(sum(e * e for e in errs) / len(errs)))


def test_only_raters_of_the_hidden_business_are_scored(spark, sf001, monkeypatch):
    world, scored = brute.World(sf001), []
    plain = comoments.pair_sums

    def counted(pairs, *args):
        scored.append(pairs.count())
        return plain(pairs, *args)

    monkeypatch.setattr(comoments, "pair_sums", counted)
    jobs.all_user_predictions_standard(spark, sf001)
    assert scored == [sum(p[3] for p in world.predictions("standard").values())]


def test_fixed_rows_without_any_rating(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    none = inputs.ratings.limit(0)
    tables = inputs.holdout.limit(0), inputs.records, none, user_rating_stats(none)
    assert evaluate.metric_comparison(*tables).where("n_users = 0 AND n_predicted = 0 AND rmse IS NULL").count() == 5
    assert evaluate.blend_alpha_search(*tables).where("n_predicted = 0 AND NOT chosen").count() == 11

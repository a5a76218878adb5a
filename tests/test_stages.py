"""The four file stages and the command line: every value of every row, not only that there are rows."""

import math
import os

import pytest

from tastecircle import jobs
from tastecircle.__main__ import main
from tastecircle.plans import stages
from tastecircle.session import fresh_run_dir

from tests import brute
from tests.test_raw_files import _export


@pytest.fixture(scope="module")
def world(sf001):
    return brute.World(sf001)


def _vector(rated):
    return ",".join(f"{b}:{s}" for b, s in sorted(rated.items()))


def _neighbors(world, user, mode):
    friends = [f for f in brute.friends_of(world.records, user) if f in world.user_ratings]
    return friends if mode == "standard" else sorted({user, *friends})[1:]


def _weight(world, user, neighbor, mode):
    hidden = world.holdout[user][0]
    rest = {b: s for b, s in world.user_ratings[user].items() if b != hidden}
    return (brute.pearson if mode == "standard" else brute.cross_mean)(rest, world.user_ratings[neighbor])


def test_rating_vectors_of_every_requested_user(spark, sf001, world):
    want = set()
    for target in set(world.requests["user_id"]):
        for member in {target, *brute.friends_of(world.records, target)}:
            if member in world.user_ratings:
                want.add((target, member, f"{member}\t{_vector(world.user_ratings[member])}"))
    rows = [tuple(r) for r in jobs.stage_rating_vectors(spark, sf001).select("target_id", "user_id", "line").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and want


@pytest.mark.parametrize("mode", ["standard", "compat"])
def test_neighbor_weights(spark, sf001, world, mode):
    got = {(r["user_id"], r["neighbor_id"]): r for r in getattr(jobs, f"neighbor_weights_{mode}")(spark, sf001).collect()}
    assert got.keys() == {(u, n) for u in world.holdout for n in _neighbors(world, u, mode)}
    for (u, n), r in got.items():
        assert math.isclose(r["weight"], _weight(world, u, n, mode), abs_tol=1e-6), (u, n)
        assert r["n_common"] == len((world.user_ratings[u].keys() - {world.holdout[u][0]}) & world.user_ratings[n].keys())


@pytest.mark.parametrize("mode", ["standard", "compat"])
def test_report_of_one_user(spark, sf001, world, mode):
    predictions = world.predictions(mode)
    target = max((u for u, p in predictions.items() if p[5] is not None), key=lambda u: (len(_neighbors(world, u, mode)), u))
    business, actual, *_, predicted = predictions[target]
    rows = stages.user_run(spark, sf001, fresh_run_dir(spark, "report-test"), target, mode).collect()
    by_kind = {kind: [r for r in rows if r["kind"] == kind] for kind in ("similarity", "prediction", "error")}
    assert sum(map(len, by_kind.values())) == len(rows) and {r["target_id"] for r in rows} == {target}
    assert {r["neighbor_id"] for r in by_kind["similarity"]} == set(_neighbors(world, target, mode))
    for r in by_kind["similarity"]:
        assert math.isclose(r["value"], _weight(world, target, r["neighbor_id"], mode), abs_tol=1e-6)
        printed = r["line"].removeprefix(f"({target},{r['neighbor_id']},").removesuffix(")")
        assert math.isclose(float(printed), r["value"], abs_tol=6e-7)
    (shown,), (error,) = by_kind["prediction"], by_kind["error"]
    assert math.isclose(shown["value"], predicted, abs_tol=1e-6) and math.isclose(error["value"], abs(predicted - actual), abs_tol=1e-6)
    assert shown["line"].startswith(f"{target} -> {business}:{actual}:") and error["line"].startswith("RMSE ------->")


def test_an_existing_run_location_is_refused(spark, sf0001, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(FileExistsError):
        stages.run_all_stages(spark, sf0001, str(tmp_path))
    assert (tmp_path / "kept").read_text() == "kept" and len(list(tmp_path.iterdir())) == 1


def test_command_line_for_one_user_and_exports(spark, sf0001, tmp_path, capsys):
    users, reviews = _export(spark, sf0001)
    small = brute.World(sf0001)
    target = sorted(small.holdout)[0]
    main(["user", target, "--users", users, "--reviews", reviews, "--out", str(tmp_path / "run"), "--mode", "standard"])
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(_neighbors(small, target, "standard")) + 2
    assert any(line.startswith(f"{target} -> {small.holdout[target][0]}:") for line in printed)
    main(["export", "vectors", "--data", sf0001, "--out", str(tmp_path / "vectors")])
    lines = [line for f in sorted(os.listdir(tmp_path / "vectors")) if f.startswith("part-")
             for line in (tmp_path / "vectors" / f).read_text().splitlines()]
    assert lines == [f"{u}\t{_vector(r)}" for u, r in sorted(small.user_ratings.items())]
    main(["refresh", "--data", sf0001, "--out", str(tmp_path / "published")])
    assert "friend_recommendations_top10" in capsys.readouterr().out

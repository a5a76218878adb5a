"""Tables kept by streams: arrival order, repeated batches, restarts and compaction change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.inputs import Inputs
from tastecircle.session import fresh_run_dir
from tastecircle.streaming import jobs as S
from tastecircle.streaming.keyed_table import CHANGES, KeyedTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_table(spark):
    table = KeyedTable(fresh_run_dir(spark, "keyed"), "user_id string, x int", ("user_id",), buckets=4, compact_every=2)
    rows = lambda *r: spark.createDataFrame(r, "user_id string, x int")
    assert _rows(table.current(spark)) == []
    table.upsert(rows(("a", 1), ("b", 1)), 0)
    table.upsert(rows(("b", 2)), 1)
    table.upsert(rows(), 2)
    table.upsert(rows(("c", 3)), 3)
    table.upsert(rows(("a", 4)), 4)
    assert _rows(table.current(spark)) == [("a", 4), ("b", 2), ("c", 3)]
    assert _rows(table.current(spark, before=4)) == [("a", 1), ("b", 2), ("c", 3)]
    assert _rows(table.current(spark, before=1)) == [("a", 1), ("b", 1)]
    assert _rows(table.current(spark, of=rows(("b", 0), ("d", 0)))) == [("b", 2)]
    # A repeated batch replaces its own rows only, and an unfinished folder does not count.
    table.upsert(rows(("a", 5)), 4)
    os.makedirs(os.path.join(table.path, CHANGES, "batch=000000000005"))
    assert _rows(table.current(spark)) == [("a", 5), ("b", 2), ("c", 3)]
    assert len(table.superseded(spark)) == 2


@pytest.mark.parametrize("backwards", [False, True])
def test_similarities_in_any_order_with_restarts_and_compaction(spark, sf0001, monkeypatch, backwards):
    often = S.KeyedTable
    monkeypatch.setattr(S, "KeyedTable", lambda *a, **k: often(*a, **k, buckets=8, compact_every=2))
    i = Inputs(spark, sf0001)
    run = fresh_run_dir(spark, "similarity-test")
    source, out, progress = (os.path.join(run, p) for p in ("source", "out", "progress"))
    part = F.pmod(F.xxhash64("review_id"), F.lit(3))
    for k in sorted(range(3), reverse=backwards):
        i.reviews.where(part == k).write.parquet(os.path.join(source, f"part-{k}"))
        query = S.start_friend_similarity_upserts(spark, source, i.records, out, progress)
        query.processAllAvailable()
        query.stop()
    got = {(r["user_id"], r["friend_id"]): r for r in S.read_friend_similarities(spark, out).collect()}
    want = {(r["user_id"], r["friend_id"]): r for r in jobs.friend_similarity_pearson(spark, sf0001).collect()}
    assert got.keys() == want.keys() and want
    for pair, r in want.items():
        assert got[pair]["n_common"] == r["n_common"] and abs(got[pair]["similarity"] - r["similarity"]) < 1e-9
    assert _rows(S.read_ratings(spark, out)) == _rows(i.ratings)


def test_edge_changes_of_files_that_wait_together(spark):
    # Made-up dump lines: two files at once, then a third, then an old one that comes too late.
    line = lambda user, friends: '{"user_id": "%s", "friends": %s}' % (user, friends)
    schema = "source_file string, line_number long, line string"
    files = [[("f1", 1, line("u", '["a", "b", "a"]')), ("f2", 1, line("u", '["z"]')), ("f2", 2, line("u", '["b", "a", "c"]')), ("f2", 3, "junk")],
             [("f3", 1, line("u", '"none"')), ("f3", 2, line("v", '["v"]'))],
             [("f0", 1, line("u", '["q"]'))]]
    run = fresh_run_dir(spark, "edge-test")
    source, out, progress = (os.path.join(run, p) for p in ("source", "out", "progress"))
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(source, f"part-{k}"))
        query = S.start_friend_edge_changes(spark, source, out, progress)
        query.processAllAvailable()
        query.stop()
    assert _rows(S.read_edge_changes(spark, out)) == [
        ("f1", "u", "a", "added"), ("f1", "u", "b", "added"), ("f2", "u", "c", "added"),
        ("f3", "u", "a", "removed"), ("f3", "u", "b", "removed"), ("f3", "u", "c", "removed"), ("f3", "v", "v", "added")]
    assert [r["user_id"] for r in S.read_user_records(spark, out).where("source_file = 'f3'").orderBy("user_id").collect()] == ["u", "v"]


def test_watched_edges_come_once_and_need_no_distinct(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("c", "d")], "user_id string, friend_id string")
    found = S.watched(edges, spark.createDataFrame([("a",), ("b",)], "user_id string"))
    assert _rows(found) == [("a", "b"), ("b", "a"), ("c", "a")]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_added_and_removed_edges_come_from_one_comparison(spark):
    # Made-up dump lines of one user: friends a and b, then b and c.
    parsed = spark.createDataFrame([("dump-1", 1, "u", ["a", "b"]), ("dump-2", 1, "u", ["b", "c"])],
                                   "source_file string, line_number long, user_id string, friends array<string>")
    changes = S.file_edge_changes(parsed, parsed.limit(0))
    assert sorted(map(tuple, changes.collect())) == [
        ("dump-1", "u", "a", "added"), ("dump-1", "u", "b", "added"), ("dump-2", "u", "a", "removed"), ("dump-2", "u", "c", "added")]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1

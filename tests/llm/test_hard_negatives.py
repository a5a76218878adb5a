"""Mined negatives equal those found by comparing everything."""

from collections import Counter

import numpy as np
import pytest

from tastecircle.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_comparing_all(rows):
    usable = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and len(v) == 6:
            usable[i] = ((label + 1) % 10 if i % 7 == 0 else label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
    out = Counter()
    for a, (label, v) in usable.items():
        if a % 100:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(i, -s) for s, i, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
            for rank, (i, s) in enumerate(window[:10], 1):
                out[a, positive, rank, i, -p, s] += 1
    return out


def rows_with_copies(n, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(x) for x in rng.standard_normal(6).astype(np.float32)], int(rng.integers(4))) for i in range(n)]
    # Made up for the test: a third of all rows hold one vector, and a few are unusable.
    rows = [(i, rows[1][1] if i % 3 == 1 else v, label) for i, v, label in rows]
    return rows + [(n, None, 1), (n + 1, [1.0] * 5 + [None], 1), (n + 2, [float("nan")] * 6, 1), (n + 3, [1.0] * 6, None),
                   (n + 4, [float("inf")] * 6, 2), (n + 5, [1.0] * 7, 2), (n + 6, [], 2)]


@pytest.mark.parametrize("settings", [{}, {"SAMPLE_ROWS": 60, "LEAST_ROWS": 100, "BLOCK_ANCHORS": 3, "PAIRS": 500}, {"SAMPLE_ROWS": 0}])
def test_equals_comparing_all(spark, write_tables, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = rows_with_copies(900, 1)
    folder = write_tables(embeddings=(rows, SCHEMA))
    got = Counter(tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, folder).collect())
    want = by_comparing_all(rows)
    assert got == want and len(want) > 200


def test_blocks_meet_when_partitions_stay_apart(spark, write_tables, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 100)
    rows = rows_with_copies(900, 2)
    folder = write_tables(embeddings=(rows, SCHEMA))
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        got = Counter(tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, folder).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == by_comparing_all(rows)


def test_few_or_no_rows(spark, write_tables):
    for rows in ([], [(100, [1.0, 2.0], 1)], [(100, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)], [(100, [1.0], 1), (1, [-1.0], 1), (2, [-0.5], 2)]):
        folder = write_tables(embeddings=(rows, SCHEMA))
        assert hard_negatives.embedding_hard_negatives(spark, folder).collect() == []


def test_pruned_scores_never_hide_a_match():
    rng = np.random.default_rng(0)
    anchors, rows = np.round(rng.standard_normal((20, 40)) * 50), np.round(rng.standard_normal((300, 40)) * 50 / np.arange(1, 41))
    exact = anchors @ rows.T
    for share in (0.0, 0.5, 0.99):
        least = np.quantile(exact, share, axis=1)
        got = hard_negatives.pair_scores(anchors, rows, least)
        reached = exact >= least[:, None]
        assert np.array_equal(got[reached], exact[reached])
        assert np.array_equal(got[got > -np.inf], exact[got > -np.inf])

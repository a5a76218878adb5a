"""Whitened vectors against numpy's own decomposition."""

import numpy as np
import pytest

from tastecircle.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_equals_direct_decomposition(spark, write_tables):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((400, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    x[::3] = x[0]
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    # Made-up unusable vectors.
    odd = [(900, None, 1), (901, [None] + [1.0] * 11, 1), (902, [float("inf")] * 12, 1), (903, [1.0] * 3, 1), (904, [], 1)]
    got = whitening.whitened_embeddings(spark, write_tables(embeddings=(rows + odd, SCHEMA))).collect()
    y = np.floor(1024 * x.astype(float)).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(y.T, bias=True))
    want = ((y - y.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    out, exact = np.zeros((400, 8)), ((400 * y - y.sum(0)) ** 2).sum(1)
    for r in got:
        out[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 400 and r["deviation"] == exact[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    assert len(got) == 3200
    assert np.allclose(out * np.sign((out * want).sum(0)), want, atol=1e-8)


def test_directions_without_variance_are_left_out(spark, write_tables):
    schema = SCHEMA
    line = [(i, [float(i), 2.0 * i, 5.0], 0) for i in range(9)]
    got = whitening.whitened_embeddings(spark, write_tables(embeddings=(line, schema))).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 9
    for rows in ([], [(1, [1.0, 2.0], 0)], [(1, [1.0], 0), (2, [1.0], 0)], [(1, [], 0)]):
        assert whitening.whitened_embeddings(spark, write_tables(embeddings=(rows, schema))).collect() == []


@pytest.mark.parametrize("values", [[5, 5, 1, 1, 1, 0], [3, 3, 3, 3], [1, 1 - 1e-9, 0.5], [2], [0, 0], [1e-8, 1e8, 1]])
def test_leading_eigenvectors(values):
    rotation, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))
    a = rotation @ np.diag(values) @ rotation.T
    a = (a + a.T) / 2
    for wanted in (1, 2, 4):
        found, vectors = whitening.leading_eigenvectors(a, wanted)
        if any(values):
            assert np.allclose(found, sorted(values, reverse=True)[:wanted], atol=1e-12 * max(values))
        assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)))

"""Whitening of embeddings against a dense eigensolver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from capacity_planner.llm.spectral import components
from capacity_planner.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [1e6, 3, 3, 3, 1e-3], [2, 2, 2], [5, 0, 0], [0, 0], [7], [1, 1, 2, 2, 8, 8]])
def test_components_have_the_eigenvalues_and_are_orthonormal(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, *values))


def test_whitened_components_equal_a_dense_solution(spark):
    rng = np.random.default_rng(8)
    points = (rng.standard_normal((300, 7)) * [5, 3, 2, 1, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, p.tolist(), 1, 0) for i, p in enumerate(points)]
    rows += [(900 + i, points[5].tolist(), 1, 0) for i in range(50)]  # copies must not weigh more
    odd = [None, [], [1.0] * 6 + [None], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    rows += [(2000 + i, v, None, 0) for i, v in enumerate(odd)] + [(None, points[9].tolist(), 1, 0), (7, points[9].tolist(), 1, 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    kept = [(r[0], r[1]) for r in rows if r[1] and len(r[1]) == 7 and None not in r[1] and np.isfinite(r[1]).all()]
    steps = {tuple(np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int).tolist()) for _, v in kept}
    fit = np.array(sorted(steps))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(kept)
    assert set(found.n) == {n} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for component in range(1, 5):
        own = found[found.component == component].sort_values(["vec_id", "whitened"])
        assert np.allclose(own.explained, values[-component] / values.sum(), rtol=1e-12)
        white = {i: [] for i, _ in kept}
        for i, v in kept:
            x = np.floor(256 * np.array(v, dtype=np.float32).astype(float))
            white[i].append(((x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component]), int(((n * x - sums) ** 2).sum())))
        first = own[own.vec_id == 0].whitened.iloc[0]
        sign = np.sign(first * white[0][0][0])
        for i in (0, 3, 7, 905):
            got = own[own.vec_id == i]
            assert np.allclose(sorted(got.whitened), sorted(sign * w for w, _ in white[i]), atol=1e-9)
            assert sorted(got.deviation) == sorted(d for _, d in white[i])


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 1, 0), (2, [], 1, 0)], SCHEMA)).count() == 0
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, 0), (2, [1.0, 2.0], 1, 0)], SCHEMA)).collect()
    assert len(one) == 4 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in one)
    huge = whiten(spark.createDataFrame([(1, [3e9, 1.0], 1, 0), (2, [1.0, 2.0], 1, 0)], SCHEMA)).collect()
    assert {r.deviation for r in huge} == {None} and sum(r.whitened is not None for r in huge) >= 2

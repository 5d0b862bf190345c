"""Whitening against NumPy's eigenvectors, on made-up vectors with copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm import whitening
from batchlens.llm.spectrum import leading_eigenpairs

ODD = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5),
       (904, []), (905, [1.0]), (906, [1e300] * 5)]
SCHEMA = "vec_id long, embedding array<double>"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(200, 5)) * [3, 2, 1, 0.5, 0.1] + 4
    vectors = np.vstack([made, np.repeat(made[:1], 150, axis=0)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, made[1].tolist())] + ODD, SCHEMA)
    rows = whitening.scaled_vectors(table.withColumn("x", table.vec_id))  # a name the result uses
    model = whitening.fit_whitening(rows, 3)
    got = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert len(got) == 351 and None in got

    x = np.floor(64 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert model.n == len(fit) and model.identity_error < 1e-10
    assert model.explained == pytest.approx(values[:3] / values.sum(), rel=1e-9)
    want = (x - fit.mean(axis=0)) @ axes[:, :3] / np.sqrt(values[:3])
    white = np.array([got[i].whitened for i in range(350)])
    assert np.abs(white) == pytest.approx(np.abs(want), abs=1e-8)
    signs = np.sign((white * want).sum(axis=0))
    assert white == pytest.approx(want * signs, abs=1e-8)
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i].deviation) for i in range(350)] == exact.tolist()


def test_large_entries_keep_exact_deviations(spark):
    vectors = [[2.0**30, 1.0], [-(2.0**30), 1.0], [2.0**29, 3.0]]
    rows = whitening.scaled_vectors(spark.createDataFrame(list(enumerate(vectors)), SCHEMA))
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows, whitening.fit_whitening(rows)).collect()}
    x = [[int(64 * v) for v in row] for row in vectors]
    sums = [sum(column) for column in zip(*x)]
    assert got == {i: sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}


@pytest.mark.parametrize("made", [[], ODD[:5], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]], ids=["empty", "odd", "equal"])
def test_nothing_to_project_on_gives_no_rows(spark, made):
    rows = whitening.scaled_vectors(spark.createDataFrame(made, SCHEMA))
    assert whitening.whiten(rows, whitening.fit_whitening(rows)).count() == 0


def _symmetric(eigenvalues):
    turned, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2))
    return turned @ np.diag(eigenvalues) @ turned.T


@pytest.mark.parametrize("matrix", [
    np.eye(20), np.ones((30, 30)), np.zeros((3, 3)), np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]), np.diag([1 + 1e-13, 1, 1 - 1e-13, 1e-6]),
    _symmetric([7.0] * 5 + [3.0] * 5 + list(np.linspace(1, 0.1, 30))), _symmetric([5.0, 4, 0, 0, 0]), np.array([[2.0]]),
])
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-12][:16]
    assert values == pytest.approx(want, rel=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert vectors @ matrix == pytest.approx(values[:, None] * vectors, abs=1e-12)

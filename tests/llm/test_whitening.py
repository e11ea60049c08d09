"""Whitened vectors against a full eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartwheel.llm.whitening import leading_eigenpairs, minres, whiten


def test_minres_solves_each_column():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 12))
    matrix = matrix + matrix.T
    right = np.c_[rng.normal(size=(12, 3)), np.zeros(12)]
    assert np.allclose(matrix @ minres(lambda m: matrix @ m, right, 14), right, atol=1e-7)


@pytest.mark.parametrize("size,count", [(1, 1), (5, 9), (64, 32), (300, 12)])
def test_pairs_are_exact(size, count):
    rng = np.random.default_rng(size)
    factor = rng.normal(size=(size, size)) * np.linspace(3, 0.1, size)
    matrix = factor @ factor.T
    passes = []
    values, vectors = leading_eigenpairs(lambda m: passes.append(1) or matrix @ m, size, count)
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert len(passes) < 150


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(7)
    whole = (rng.normal(size=(300, 10)) * np.linspace(2, 0.3, 10)).tolist()
    whole += [whole[0], whole[0]]
    broken = [None, [], [1.0] * 9, [None, *[1.0] * 9], [math.nan] * 10, [math.inf, *[0.0] * 9]]
    rows = [(k % 290, v, "x") for k, v in enumerate([*whole, *broken])] + [(None, whole[5], "x")]
    whole.append(whole[5])
    keys = [*(k % 290 for k in range(302)), None]
    got = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>, n string").repartition(5), 6).collect()

    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for v in whole]
    n, sums = len(grid), [sum(column) for column in zip(*grid, strict=True)]
    centred = np.array([[n * c - s for c, s in zip(v, sums, strict=True)] for v in grid]) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors[:, :6] / np.sqrt(values[:6])
    by_component = {k: sorted((str(r["vec_id"]), r["deviation"], r["whitened"]) for r in got if r["component"] == k) for k in range(1, 7)}
    assert len(got) == 6 * n
    for k, rows in by_component.items():
        deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in grid]
        options = [sorted(zip(map(str, keys), deviation, (sign * white[:, k - 1]).tolist(), strict=True)) for sign in (1, -1)]
        assert any([r[:2] for r in rows] == [r[:2] for r in own] and np.allclose([r[2] for r in rows], [r[2] for r in own], atol=1e-9) for own in options)
    assert {r["n"] for r in got} == {n} and len({r["identity_error"] for r in got}) == 1
    assert all(r["identity_error"] < 1e-9 and math.isclose(r["explained"], values[r["component"] - 1] / values.sum(), rel_tol=1e-9) for r in got)


def test_without_variance_there_are_no_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema), 2).collect() == []
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema), 2).collect()
    assert [(r["component"], round(abs(r["whitened"]), 12)) for r in line] == [(1, 1.0), (1, 1.0)]

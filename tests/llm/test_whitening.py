"""Whitening against a dense eigendecomposition, on invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from emporium.llm.whitening import leading_eigenvectors, squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("dims", [1, 5, 40, 150])
def test_eigenvectors_of_a_matrix_known_by_products(dims):
    draw = np.random.default_rng(dims)
    sample = draw.standard_normal((300, dims)) * np.linspace(1, 4, dims)
    matrix = sample.T @ sample / 300
    matrix[:, -1] = matrix[-1] = 0  # one direction without variance
    values, vectors = leading_eigenvectors(lambda v: matrix @ v, dims, 12)
    exact = np.linalg.eigvalsh(matrix)[::-1][:12]
    assert np.allclose(values, exact, atol=1e-11 * (1 + exact[0]))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * (1 + exact[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_rows_match_the_dense_form(spark):
    draw = np.random.default_rng(1)
    good = draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))
    rows = [(i, [float(x) for x in np.float32(v)], "clash", None) for i, v in enumerate(good)]
    rows += [rows[0]] * 30  # repeated rows count each time
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [0.0] * 5 + [-math.inf], [1e20] * 6, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v, "", "") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = whiten(frame, components=4).collect()

    grid = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, total = len(grid), grid.sum(axis=0)
    centred = grid - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(values)
    deviation = ((n * grid - total) ** 2).sum(axis=1)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    first = {(r.vec_id, r.component): r for r in got}
    sign = [np.sign(first[0, c + 1].whitened * want[0, c]) for c in range(4)]
    for (i, c), r in first.items():
        assert r.whitened * sign[c - 1] == pytest.approx(want[i, c - 1], abs=1e-8)
        assert int(r.deviation) == deviation[i]
        assert r.explained == pytest.approx(values[c - 1] / values.sum())
        assert r.identity_error < 1e-10


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[1 << 44, -(1 << 44)], [3, 4]], np.int64)
    got = squared_deviations(x.tobytes(), 2, x.sum(axis=0))
    sums = x.sum(axis=0).tolist()
    assert [int(v.as_py()) for v in got] == [sum((2 * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]

"""Whitening against a plain eigendecomposition, on invented vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def vectors_of(spark, rows):
    # The last two columns have names of the result.
    frame = spark.createDataFrame([(i, v, "c", "n") for i, v in rows], SCHEMA).repartition(4)
    return whitening.usable(frame.withColumn("vector", whitening.fixed_point("embedding", 64, 1_000_000)), "vector")


def test_whitened_values(spark):
    draw = np.random.default_rng(2)
    values = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 3).astype("float32")
    values[:, 4] = 2.5  # does not vary
    values[:, 5] = values[:, 0]  # no direction of its own
    good = [(i, v.tolist()) for i, v in enumerate(values)] + [(7, values[7].tolist()), (None, values[8].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0] * 3)]
    rows = vectors_of(spark, good + odd)
    model = whitening.fit(rows, "vector", 32)
    got = whitening.whiten(rows, "vec_id", "vector", model).toPandas()

    whole = np.floor(64 * np.array([v for _, v in good], dtype="float32").astype(float)).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    variances, components = np.linalg.eigh(np.cov(whole.T, bias=True))
    variances, components = variances[::-1][:4], components[:, ::-1][:, :4]
    assert len(got) == 4 * n and model.n == n and np.allclose(model.variances, variances, rtol=1e-10)
    assert whitening.identity_error(rows, "vector", model) < 1e-10
    want = (whole - sums / n) @ components / np.sqrt(variances)
    mine = model.apply(whole)
    assert np.allclose(np.abs((mine * want).mean(0)), 1) and np.allclose(np.abs(mine), np.abs(want), atol=1e-8)
    first = got[got["id"] == 3].sort_values("component")
    assert np.allclose(first["whitened"], mine[3]) and set(first["deviation"]) == {((n * whole[3] - sums) ** 2).sum()}
    assert np.allclose(first["explained"], variances / np.cov(whole.T, bias=True).trace())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    """No usable vectors give no model, equal ones a model without components."""
    held = vectors_of(spark, rows)
    model = whitening.fit(held, "vector", 32)
    assert (model is None) == (not any(v for _, v in rows))
    if model:
        assert whitening.whiten(held, "vec_id", "vector", model).count() == 0


def test_large_deviation_is_null(spark):
    """Sums of squares beyond 64 bits have no exact integer."""
    rows = spark.createDataFrame([(1, [0, 1]), (2, [4_000_000_000, 2]), (3, [5, 9])], "vec_id long, vector array<long>")
    model = whitening.fit(rows, "vector", 2)
    assert {r.deviation for r in whitening.whiten(rows, "vec_id", "vector", model).collect()} >= {None}


def test_rotations_on_larger_matrices():
    draw = np.random.default_rng(4)
    for size in (1, 2, 7, 65):
        spread = draw.normal(size=(size, size)) * np.logspace(0, -6, size)
        columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(spread @ spread.T))
        products = columns.T @ columns
        norms = np.sqrt(products.diagonal())
        assert np.abs(products / np.outer(norms, norms) - np.eye(len(norms))).max() < 1e-10
        assert np.allclose(columns @ columns.T, spread @ spread.T, atol=1e-12)

"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candor.llm import whitening


def dense(x: np.ndarray, k: int):
    distinct = np.unique(x, axis=0)
    centre = (x * len(distinct) - distinct.sum(0)) / len(distinct)
    c = (distinct * len(distinct) - distinct.sum(0)) / len(distinct)
    values, axes = np.linalg.eigh(c.T @ c / len(distinct))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    return centre @ axes / np.sqrt(values), values / np.trace(c.T @ c / len(distinct))


@pytest.mark.parametrize("dimensions", [3, 40, 150])
def test_equals_a_dense_solution(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    x = np.floor(rng.standard_normal((600, dimensions)) * 300 / np.arange(1, dimensions + 1) ** 0.4).astype(np.int64) + 1_000_000
    x[400:] = x[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [None] * dimensions), (9002, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("component", F.lit("clash")).repartition(5)
    fit = whitening.learn_components(frame)
    out = whitening.whiten(frame, fit).toPandas()
    k = min(16, dimensions)
    assert len(out) == 600 * k and fit.n == 400 and fit.identity_error < 1e-12
    got = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected, explained = dense(x, k)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(out.groupby("component").explained.first(), explained, rtol=1e-12)
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sums, strict=True)) for v in x[:5]]
    assert out[out.component == 1].sort_values("vec_id").deviation[:5].tolist() == exact


def test_components_without_variance_are_left_out(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], "vec_id long, vector array<long>")
    assert {r.component for r in whitening.whiten(line, whitening.learn_components(line)).collect()} == {1}
    for few in (line.limit(1), line.filter("false")):
        assert whitening.whiten(few, whitening.learn_components(few)).collect() == []


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="2 to 3"):
        whitening.learn_components(spark.createDataFrame([([1, 2],), ([1, 2, 3],)], "vector array<long>"))


def test_fixed_point_rejects_what_is_not_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.26],), ([float("nan")],), ([float("-inf")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(whitening.fixed_point(F.col("v"), 4, 10)).collect()] == [[12, 8], None, None, None, None]


def test_corrections_solve_the_projected_equation():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((12, 12))
    a = a + a.T
    locked = np.linalg.qr(rng.standard_normal((12, 2)))[0]
    u = rng.standard_normal((12, 1))
    u -= locked @ (locked.T @ u)
    u /= np.linalg.norm(u)
    theta = (u * (a @ u)).sum(0)
    p = np.eye(12) - locked @ locked.T - u @ u.T
    r = p @ (a @ u - u * theta)
    t = whitening.corrections(lambda b: a @ b, locked, u, theta, r, 12)
    assert np.allclose(p @ (a @ t - t * theta), -r, atol=1e-8) and np.allclose(p @ t, t)

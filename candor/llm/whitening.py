"""Whiten vectors by the leading components of their covariance, found by the Jacobi-Davidson method.

The covariance is never built. All that is asked of it are its products with a few vectors at a time, which
Spark sums over the centred fit list in one pass. A small basis of vectors is kept on the driver. Each round
solves the covariance within the basis (Rayleigh-Ritz), locks the components whose residuals have come down to
double precision, and extends the basis by a correction for each other one. A correction solves the projected
equation ``(I - PP')(V - e)(I - PP') t = -r`` by inner MINRES steps; all of a round's corrections share their
passes over the data.

Vectors are fixed-point numbers (``fixed_point``), so sums of coordinates are exact in any order. Every distinct
vector counts once in the fit, so copies don't pull the components their way. Rows whose vector is null, empty or
holds a null are left out. All vectors must have the same length. Components without variance are left out; a
table without vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.stored import stored

COMPONENTS = 16
INNER_STEPS = 6
EPS = float(np.finfo(np.float64).eps)

Product = Callable[[np.ndarray], np.ndarray]


class Fit(NamedTuple):
    """What the components were found from, and the components: the columns of ``axes``, by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each coordinate as ``floor(scale * c) + offset``; null if any coordinate is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean, times ``n``: whole numbers, so nothing is rounded."""
    if n * max(np.abs(vectors).max(initial=0), 1) >= 2.0 ** 62:
        raise OverflowError("the fit list is too long for coordinates of this size; use a smaller scale")
    return vectors * n - sums


def covariance_product(fit: DataFrame, n: int, sums: np.ndarray) -> Product:
    """A function that multiplies the covariance of ``fit`` (a column ``vector``) by the columns of a matrix."""
    def product(block: np.ndarray) -> np.ndarray:
        names = [f"b{j}" for j in range(block.shape[1])]

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                if batch.num_rows:
                    centred = _centred(_matrix(batch.column(0)), n, sums) / n
                    total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(block), dtype=np.int32)), *map(pa.array, total.T)], ["i", *names])

        parts = fit.mapInArrow(partial, ", ".join(["i int", *[f"{b} double" for b in names]]))
        rows = parts.groupBy("i").agg(*[F.sum(b).alias(b) for b in names]).orderBy("i").toArrow()
        return np.stack([rows[b].to_numpy() for b in names], axis=1) / n

    return product


def _outside(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``block`` at right angles to the basis (twice, as the first pass leaves rounding errors)."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def corrections(product: Product, locked: np.ndarray, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve each column's projected correction equation by MINRES, all columns in step."""
    def projected(block: np.ndarray) -> np.ndarray:
        block = _outside(block, locked)
        return block - ritz * (ritz * block).sum(0)

    previous, current = np.zeros_like(residuals), projected(-residuals)
    beta = np.linalg.norm(current, axis=0)
    left = beta.copy()
    current = current / np.where(beta > 0, beta, 1)
    solution, way, way_before = np.zeros_like(residuals), np.zeros_like(residuals), np.zeros_like(residuals)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # One Lanczos step gives the next column of a tridiagonal matrix ...
        image = projected(product(current) - current * values) - previous * beta
        alpha = (current * image).sum(0)
        image -= current * alpha
        following = np.linalg.norm(image, axis=0)
        # ... which two earlier rotations and a new one make triangular.
        upper, middle = sin_before * beta, cos_before * beta
        corner, middle = cos * alpha - sin * middle, sin * alpha + cos * middle
        length = np.hypot(corner, following)
        safe = np.where(length > 0, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, corner / safe, following / safe
        way_before, way = way, (current - way_before * upper - way * middle) / safe
        solution += way * np.where(length > 0, left * cos, 0)
        left = -left * sin
        previous, current, beta = current, image / np.where(following > 0, following, 1), following
    return solution


def leading_components(product: Product, dimensions: int, wanted: int, seed: int = 0, steps: int = INNER_STEPS,
                       max_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit eigenvectors (columns), to double precision."""
    wanted = min(wanted, dimensions)
    most = min(dimensions, 6 * wanted)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, 2 * wanted))))[0]
    image = product(basis)
    locked, found, scale = np.zeros((dimensions, 0)), [], 0.0
    for _ in range(max_rounds):
        inner = basis.T @ image
        values, mixes = np.linalg.eigh((inner + inner.T) / 2)
        values, mixes = values[::-1], mixes[:, ::-1]
        scale = max(scale, float(np.abs(values[:1]).max(initial=0)), *found, 0.0)
        open_ones = wanted - len(found)
        ritz, theta = basis @ mixes[:, :open_ones], values[:open_ones]
        residuals = _outside(image @ mixes[:, :open_ones] - ritz * theta, locked)
        # Rounding in a product leaves about this much, whatever the vector.
        done = np.linalg.norm(residuals, axis=0) <= 4 * EPS * np.sqrt(dimensions) * scale
        whole = basis.shape[1] + locked.shape[1] >= dimensions
        ready = open_ones if whole else int(np.argmin(done)) if not done.all() else open_ones
        if ready:
            locked = np.concatenate([locked, ritz[:, :ready]], axis=1)
            found.extend(theta[:ready].tolist())
            basis, image = basis @ mixes[:, ready:], image @ mixes[:, ready:]
            if len(found) == wanted:
                order = np.argsort(found)[::-1]
                return np.array(found)[order], np.linalg.qr(locked[:, order])[0]
            ritz, theta, residuals = ritz[:, ready:], theta[ready:], residuals[:, ready:]
        else:
            basis, image = basis @ mixes, image @ mixes
        if basis.shape[1] + ritz.shape[1] > most:  # start anew from the best vectors
            keep = max(wanted, ritz.shape[1])
            basis, image = basis[:, :keep], image[:, :keep]
        fresh = corrections(product, locked, ritz, theta, residuals, steps)
        fresh = _outside(fresh / np.maximum(np.linalg.norm(fresh, axis=0), 1e-300), np.concatenate([locked, basis], axis=1))
        left, sizes, _ = np.linalg.svd(fresh, full_matrices=False)
        fresh = _outside(left[:, sizes > 1e-10], np.concatenate([locked, basis], axis=1))
        if not fresh.shape[1]:  # every correction lies in the basis already: go on from a random direction
            fresh = _outside(np.random.default_rng(len(found)).standard_normal((dimensions, 1)), np.concatenate([locked, basis], axis=1))
        fresh = np.linalg.qr(fresh)[0]
        basis, image = np.concatenate([basis, fresh], axis=1), np.concatenate([image, _outside(product(fresh), locked)], axis=1)
    raise ArithmeticError(f"only {len(found)} of {wanted} components reached double precision")


def learn_components(vectors: DataFrame, vector: str = "vector", wanted: int = COMPONENTS) -> Fit | None:
    """The leading components of the distinct vectors in an ``array<long>`` column; None without any vector.

    Needs ``spark.checkpoint.dir``, where the distinct vectors are written once for all passes.
    """
    fit = stored(_usable(vectors, vector).select(F.col(vector).alias("vector")).distinct(), "vectors")
    sizes = fit.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if not sizes["n"]:
        return None
    if sizes["least"] != sizes["most"]:
        raise ValueError(f"vectors have {sizes['least']} to {sizes['most']} coordinates; all must have the same number")
    n = sizes["n"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sizes["most"], np.int64)
        for batch in batches:
            if batch.num_rows:
                total += _matrix(batch.column(0)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "total"])

    sums = fit.mapInArrow(add_up, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").toArrow()["total"].to_numpy()
    product = covariance_product(fit, n, sums)
    variances, axes = leading_components(product, len(sums), wanted)
    kept = variances > len(sums) * EPS * variances[0]
    variances, axes = variances[kept], axes[:, kept]
    total = _total_variance(fit, n, sums)
    whitener = axes / np.sqrt(variances)
    error = np.abs(whitener.T @ product(whitener) - np.eye(len(variances))).max(initial=0) if len(variances) else 0.0
    return Fit(n, sums, variances, axes, total, float(error))


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.filter(F.forall(vector, lambda c: c.isNotNull()) & (F.size(vector) > 0))


def _total_variance(fit: DataFrame, n: int, sums: np.ndarray) -> float:
    """The trace of the covariance."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(_centred(_matrix(b.column(0)), n, sums) / n).sum()) for b in batches if b.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], ["total"])

    return fit.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / n


def whiten(vectors: DataFrame, fit: Fit | None, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row for each row of ``vectors`` and component.

    ``component`` counts from 1 by falling variance. ``whitened`` is the centred vector along the component, over
    the component's standard deviation, and ``explained`` the component's share of all variance. ``deviation`` is
    the squared distance of ``n`` times the vector from the fit list's sums, exactly; it is null beyond 64 bits.
    """
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = _usable(vectors, vector).select(F.col(key), F.col(vector).alias("vector"))
    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, {schema}"
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    whitener, explained, k = fit.axes / np.sqrt(fit.variances), fit.variances / fit.total_variance, len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _centred(_matrix(batch.column(1)), fit.n, fit.sums)
            too_long = np.square(centred.astype(np.float64)).sum(1) >= 2.0 ** 62
            whitened = (centred / fit.n) @ whitener
            m = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, fit.n)), pa.array(np.repeat(np.square(centred).sum(1), k), mask=np.repeat(too_long, k)), pa.array(whitened.ravel()),
                pa.array(np.tile(explained, m)), pa.array(np.full(m * k, fit.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)

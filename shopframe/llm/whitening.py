"""Whitening of embedding vectors.

Components are scaled to whole numbers, so that their sums are exact. The covariance is taken over each distinct
vector once. Its eigenvectors come from spectral divide and conquer: the polar factor of the covariance less a shift,
by dynamically weighted Halley steps with QR factorisations, has eigenvalue 1 above the shift and -1 below it. That
gives the projectors on two invariant subspaces, which are split further in the same way. The few eigenvectors are
broadcast, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import map_batches, read
from shopframe.llm.vectors import matrix, usable_vectors
from shopframe.sources.sinks import stage

#: Steps of a component, and eigenvectors that vectors are projected on.
SCALE, COMPONENTS = 256, 4
EPS = np.finfo(float).eps


def polar_factor(h: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that is not singular: its eigenvalues become 1 and -1."""
    size = len(h)
    x, low = h / np.linalg.norm(h), EPS
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS):  # the steps converge cubically
            return x


def leading_eigenvectors(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` highest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    if spread <= EPS * size * abs(mean) or spread == 0:  # all eigenvalues are equal, so any basis will do
        return np.diag(a)[:wanted], np.eye(size)[:, :wanted]
    # Shifts this near to the mean of the eigenvalues have some on either side. One that hits an eigenvalue gives no projector.
    for share in (0, 0.3, -0.3, 0.17, -0.17, 0.41, -0.41, 0.07, -0.07):
        factor = polar_factor(a - (mean + share * spread / size) * np.eye(size))
        projector = (factor + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-12 * size:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    basis = np.random.default_rng(3).standard_normal((size, above))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
    values, vectors = [], []
    for part, most in ((basis[:, :above], min(wanted, above)), (basis[:, above:], wanted - above)):
        if most > 0:
            inner = part.T @ a @ part
            e, v = leading_eigenvectors((inner + inner.T) / 2, most)
            values.append(e)
            vectors.append(part @ v)
    return np.concatenate(values), np.hstack(vectors)


def _totals(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], dim: int, kind: str) -> np.ndarray:
    """The sum over all ``rows`` of the array that ``terms`` gives for their matrix; each task adds up its own rows first."""
    kinds = {"bigint": np.int64, "double": np.float64}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = terms(matrix(batch.column("x"), dim)).ravel()
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kinds[kind]))], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(cells, key=lambda r: r["cell"])], kinds[kind])


def _squared_distance(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row of ``x`` the sum of squares of ``n * x - sums``, exactly."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    exact = most**2 * x.shape[1] < 2**63
    apart = x * n - sums if exact else x.astype(object) * n - sums.astype(object)
    return (apart * apart).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance: vec_id, component, n, deviation, whitened, explained, identity_error.

    A vector's entries c become ``x = floor(256 * c)``. ``n`` is the number of distinct vectors x, over which means and
    covariance are taken. ``deviation`` is the squared distance of x from the mean, times n squared. ``whitened`` is x less
    the mean, along the component, in units of its standard deviation. ``explained`` is the component's share of the
    variance. ``identity_error`` is how far the covariance of the whitened vectors is from the identity at most.

    Rows without an id, and vectors that are null, empty, have a null or non-finite entry or another length than most
    take no part. Components without variance are left out, so vectors that are all equal give no rows.
    """
    usable = usable_vectors(embeddings)
    common = usable.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    dim = common["dim"]
    scaled = usable.filter(F.col("dim") == dim).select("vec_id", F.transform("embedding", lambda c: F.floor(c * SCALE)).alias("x"))
    distinct = stage(scaled.select("x").distinct(), "distinct_vectors")
    n = distinct.count()
    sums = _totals(distinct, lambda x: x.sum(axis=0), dim, "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        apart = x - mean
        return apart.T @ apart

    covariance = _totals(distinct, products, dim, "double").reshape(dim, dim) / n
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, min(components, dim))
    some = values > EPS * dim * max(values.max(), 0)
    explained = values[some] / np.trace(covariance) if some.any() else values[some]
    directions = vectors[:, some] / np.sqrt(values[some])
    count = int(some.sum())
    if not count:
        return embeddings.sparkSession.createDataFrame([], schema)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ directions
        return white.T @ white

    error = float(np.abs(_totals(distinct, whitened_products, dim, "double").reshape(count, count) / n - np.eye(count)).max())

    def project(batch: pa.RecordBatch) -> dict:
        x = matrix(batch.column("x"), dim)
        rows = len(x)
        return {
            "vec_id": np.repeat(batch.column("vec_id").to_numpy(), count), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
            "n": np.full(rows * count, n), "deviation": pa.array([str(d) for d in _squared_distance(x, n, sums) for _ in range(count)], pa.string()),
            "whitened": ((x - mean) @ directions).ravel(), "explained": np.tile(explained, rows), "identity_error": np.full(rows * count, error)}

    projected = map_batches(scaled, project, schema.replace("decimal(38,0)", "string"))
    return projected.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along the four components of highest variance; ``deviation`` is null where it exceeds a long."""
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))

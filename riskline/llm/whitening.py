"""Whitening of embedding vectors along their leading principal components.

Tasks add up the sums and the centred products of their vectors; only one
matrix, as wide as a vector, reaches the driver.  There it is brought to
tridiagonal form by Householder reflections, its largest eigenvalues are
enclosed by counting sign changes (Sturm), and inverse iteration gives their
vectors.  Tasks then project all vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.topk import as_integers, usable

FACTOR, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Eigenvalues below this share of the largest are rounding errors of zero.
RANK = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        size = np.linalg.norm(x)
        if not np.abs(x[1:]).max():
            continue
        x[0] += np.copysign(size, x[0])
        x /= np.linalg.norm(x)
        a[k + 1 :] -= 2 * np.outer(x, x @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _above(diagonal: np.ndarray, squares: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each of ``at``: the positive terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny * 1e10 + np.finfo(float).eps * 1e-3 * np.abs(diagonal).max()
    last, count = np.ones(len(at)), np.zeros(len(at), int)
    for d, e in zip(diagonal, np.append(0.0, squares)):
        last = d - at - e / last
        last = np.where(np.abs(last) < tiny, -tiny, last)
        count += last > 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a symmetric tridiagonal matrix, in falling order, by bisection."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    wanted = np.arange(1, min(k, len(diagonal)) + 1)
    low, high = np.full(len(wanted), (diagonal - reach).min()), np.full(len(wanted), (diagonal + reach).max())
    for _ in range(120):
        middle = (low + high) / 2
        enough = _above(diagonal, off**2, middle) >= wanted
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above zero and their unit eigenvectors, as columns."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, k)
    values = values[values > RANK * max(values[0], 0)]
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    width = np.abs(values).max() if len(values) else 0
    draw, vectors = np.random.default_rng(0), np.zeros((len(matrix), 0))
    for i, value in enumerate(values):
        near = vectors[:, np.abs(values[:i] - value) < 1e-3 * width]  # vectors of close eigenvalues must be kept apart
        shifted = whole - (value + (i + 1) * 4 * np.finfo(float).eps * width) * np.eye(len(whole))
        x = draw.standard_normal(len(matrix))
        for _ in range(6):
            x -= near @ (near.T @ x)
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors = np.column_stack((vectors, x))
    return values * scale, q @ vectors


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as a matrix; what a shorter vector lacks counts as the number for zero."""
    ends = column.value_lengths().to_numpy()
    out = np.full((len(column), width), SHIFT, np.int64)
    out[np.arange(width) < ends[:, None]] = column.flatten().to_numpy() + SHIFT
    return out


def _summed(vectors: DataFrame, products: Callable[[pa.RecordBatch], np.ndarray], kind: type = float) -> np.ndarray:
    """Sum of ``products`` of all batches.  Tasks send one row for each cell, and cells are added on the cluster."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = products(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "value"])

    cells = vectors.mapInArrow(scan, "cell long, value " + ("double" if kind is float else "long"))
    exact = F.col("value") if kind is float else F.col("value").cast("decimal(38,0)")
    found = {row.cell: kind(row.total) for row in cells.groupBy("cell").agg(F.sum(exact).alias("total")).collect()}
    return np.array([found[i] for i in range(len(found))], float if kind is float else object)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of all vectors along the leading components, each with mean 0 and variance 1.

    ``embeddings`` has ``vec_id`` and ``embedding``; each entry ``c`` counts as
    ``floor(1024 * c) + 100000``.  Vectors that are null or hold null or
    non-finite entries are left out.  Shorter vectors count as filled up with
    zeros.  Repeated rows count as often as they are there, and rows without an
    id like any other.

    Returns a row for each vector and component, by falling variance:
    ``vec_id``, ``component`` (from 1), ``n`` (vectors used), ``deviation``
    (squared distance from the mean, times the square of ``n``; null where a
    long can't hold it), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of the result
    is from the identity).  There are only as many components as the vectors
    span, so none where all are equal.
    """
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", as_integers(F.col("embedding"), FACTOR).alias("vector"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    sums = _summed(vectors, lambda batch: np.append(_rows(batch["vector"], width).sum(0), len(batch)), int)
    n = int(sums[-1])
    whole, rest = (np.array([int(part) for part in parts]) for parts in zip(*(divmod(int(s), n) for s in sums[:-1])))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_rows(batch["vector"], width) - whole) - rest / n

    def product(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    covariance = _summed(vectors, lambda batch: product(centred(batch))).reshape(width, width) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    k, explained = len(values), values / max(np.trace(covariance), np.finfo(float).tiny)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    axes = axes / np.sqrt(values)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = centred(batch) @ axes
        return np.append(product(rows), rows.sum(0))

    checked = _summed(vectors, moments)
    mean = checked[k * k :] / n
    error = float(np.abs(checked[: k * k].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(batch)
            away = (_rows(batch["vector"], width) - whole) * n - rest
            fits = ((rows * n) ** 2).sum(1) < 2.0**62
            deviation = np.where(fits[:, None], away, 0)
            deviation = (deviation * deviation).sum(1)
            parts = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * k, n)), pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                pa.array((rows @ axes).reshape(-1)), pa.array(np.tile(explained, len(rows))),
            ]
            yield pa.RecordBatch.from_arrays(parts, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, schema).withColumn("identity_error", F.lit(error))

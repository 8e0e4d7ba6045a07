"""Whitening against dense linear algebra."""

import random

import numpy as np
import pytest

from riskline.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 5, 1, 0.1], [4, 4, 4, 4, 4, 4], [7, 6.9999999, 3, 0, 0, 0], [1, 1e-3, 1e-6, 1e-9, 0, 0]])
def test_components_are_eigenvectors(spectrum):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    for basis in (q, np.eye(6)):
        matrix = basis @ np.diag(spectrum) @ basis.T * 1000
        values, vectors = leading_components(matrix, 4)
        assert len(values) == min(4, np.count_nonzero(spectrum))
        assert np.allclose(values, sorted(spectrum, reverse=True)[: len(values)] @ (np.eye(len(values)) * 1000), atol=1e-9)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-9


def test_whitened_rows(spark):
    draw = random.Random(2)
    mix = np.random.default_rng(2).standard_normal((12, 12))
    rows = [(i, [float(x) for x in mix @ [draw.gauss(0, 1) for _ in range(12)]], "x") for i in range(300)]
    good = rows + [rows[5], (None, [0.25] * 12, "y"), (900, [0.5] * 11, "short")]
    bad = [(901, None, "x"), (902, [None] + [1.0] * 11, "x"), (903, [float("nan")] * 12, "x"), (904, [float("-inf")] * 12, "x")]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, n string")
    found = whiten(table).toPandas()
    x = np.floor(np.array([(v + [0.0])[:12] for _, v, _ in good], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    away = n * x - total
    assert len(found) == 8 * n and set(found["n"]) == {n}
    first = found[found["component"] == 1]
    assert sorted(first["deviation"]) == sorted((away**2).sum(1))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - total / n) @ vectors[:, :8] / np.sqrt(values[:8])
    for component in range(1, 9):
        some = found[(found["component"] == component) & (found["vec_id"] < 5)].sort_values("vec_id")["whitened"].to_numpy()
        wanted = expected[:5, component - 1]
        assert min(np.abs(some - wanted).max(), np.abs(some + wanted).max()) < 1e-8
        assert np.allclose(found.loc[found["component"] == component, "explained"], values[component - 1] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None)], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [2.0, 1.0])], schema)).orderBy("vec_id").collect()
    assert [r.component for r in line] == [1, 1, 1] and abs(abs(line[0].whitened) - 1.5**0.5) < 1e-12
    far = whiten(spark.createDataFrame([(1, [0.0]), (2, [1e9])], schema)).collect()
    assert len(far) == 2 and {r.deviation for r in far} == {None}

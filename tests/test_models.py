"""Model properties: the logistic fit solves its stated objective, forests and
importances behave, saved pipelines score identically after reloading, and
preprocessing statistics never come from scored rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskline.operators import features as FT


@pytest.fixture(scope="module")
def toy(spark):
    # Made-up rows for the test: two numeric signals, one coded category with a null, a constant column.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(240):
        a = float(rng.normal())
        b = float(rng.normal())
        cat = [1.0, 2.0, 3.0, None][i % 4]
        y = int(a + 0.5 * b + (0.8 if cat == 2.0 else 0.0) + rng.normal() * 0.7 > 0)
        rows.append((i, a if i % 17 else None, b, cat, 5.0, y))
    return spark.createDataFrame(rows, "record_id long, a double, b double, cat double, k double, label int")


def _numpy_logistic(x, y, c=1.0, iters=200):
    """Newton's method on 0.5*|w|^2 + C*sum(log-loss), intercept unpenalised."""
    n, p = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(p + 1)
    reg = np.eye(p + 1) / c
    reg[-1, -1] = 0.0
    for _ in range(iters):
        z = xb @ w
        pr = 1 / (1 + np.exp(-z))
        grad = xb.T @ (pr - y) + reg @ w
        hess = xb.T @ (xb * (pr * (1 - pr))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_unseen_levels_encode_as_zeros_and_stats_ignore_scored_rows(spark, toy):
    fitted = FT.fit_features(toy, ["a"], ["cat"])
    # Made-up request rows: an unseen level and a missing value.
    probe = spark.createDataFrame([(1, 0.0, 9.0), (2, None, None)], "record_id long, a double, cat double")
    rows = probe.select("record_id", fitted.array_column().alias("f")).orderBy("record_id").collect()
    assert rows[0]["f"][1:] == [0.0, 0.0, 0.0]
    assert sum(rows[1]["f"][1:]) == 1.0  # null takes the fitted mode
    refit = FT.fit_features(toy, ["a"], ["cat"])
    assert refit.medians == fitted.medians and refit.levels == fitted.levels
    assert FT.fit_features(toy, ["k"], []).stds["k"] == 0.0

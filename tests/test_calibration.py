"""Calibration, thresholds and tests between models, against direct versions and SQL."""

import math

import numpy as np
import pytest

from oracle import assert_same, data_dir
from riskline.operators import calibration as C
from riskline.operators.comparison import compare_pairs
from riskline.plans import evaluation, evaluation_sql
from riskline.plans.common import read_table
from riskline.session import fresh_path

SCORED = "pred_id long, model_name string, split string, label int, score double"


def closest_curve(scores, labels):
    """Largest mean label of a stretch that ends at a score, least over all its ends: the min-max form of the curve."""
    points = np.unique(scores)
    total = np.array([labels[scores == s].sum() for s in points])
    rows = np.array([(scores == s).sum() for s in points])
    mean = lambda i, j: total[i:j].sum() / rows[i:j].sum()
    n = len(points)
    return points, [max(min(mean(i, j) for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)]


def test_curve_is_the_closest_one(spark):
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 30, 200) / 30
    labels = (rng.random(200) < scores).astype(int)
    asked = [-0.0, 1.0, *((np.arange(60) + 0.5) / 61)]
    rows = [(i, "m", "cv", int(y), float(s)) for i, (s, y) in enumerate(zip(scores, labels))]
    rows += [(1000 + i, "m", "test", 0, float(s)) for i, s in enumerate(asked)]
    rows += [(1, "m", "cv", 1, math.nan), (2, "m", "test", 1, None), (3, "margin", "cv", 1, 0.5), (4, "margin", "test", 1, 1.5), (5, "new", "test", 1, 0.5)]
    table = spark.createDataFrame(rows, SCORED)
    path = fresh_path(spark, "curves")
    C.save_curves(spark, C.fit_curves(table), path)
    got = {r["score"]: r["calibrated"] for r in C.calibrate(table.where("split = 'test'"), C.load_curves(spark, path)).collect()}
    assert list(got) and len(got) == len(asked)
    points, values = closest_curve(scores, labels)
    assert [got[s] for s in asked] == pytest.approx(np.interp(asked, points, values))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thresholds_and_differences_match_sql(spark, scale):
    tables = data_dir(scale)
    assert_same(evaluation.choose_threshold(spark, tables), evaluation_sql.CHOOSE_THRESHOLD_SQL, tables)
    assert_same(evaluation.model_difference_test(spark, tables), evaluation_sql.MODEL_DIFFERENCE_SQL, tables)


def test_differences_over_many_small_tasks(spark, sf0001):
    scored = read_table(spark, sf0001, "scored_rows").where("split = 'test' and score is not null and not isnan(score)")
    assert_same(compare_pairs(scored, rows_per_task=20), evaluation_sql.MODEL_DIFFERENCE_SQL, sf0001)


def test_models_without_common_records(spark):
    rows = [(1, "a", 1, 0.9), (2, "b", 0, 0.1), (3, "a", 1, 0.5), (3, "b", 0, 0.5), (4, "a", 1, 0.2), (4, "a", 1, 0.2), (4, "b", 1, 0.2)]
    got = compare_pairs(spark.createDataFrame(rows, "record_id long, model_name string, label int, score double"))
    assert [tuple(r) for r in got.collect()] == [("a", "b", 0, 0, None, None, None, None, None)]


def test_threshold_of_models_without_test_rows(spark):
    rows = [(i, "a", "cv", int(i > 2), i / 10) for i in range(1, 7)] + [(9, "b", "cv", 0, 0.5), (10, "b", "test", 1, 0.5)]
    table = spark.createDataFrame(rows, SCORED)
    assert [tuple(r) for r in C.choose_thresholds(table, 0.5).collect()] == [("a", 0.5, 0.5, 0, 0, None, None, None)]

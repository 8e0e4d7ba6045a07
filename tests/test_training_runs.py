"""A whole training run with a small grid, and statistics whose values are known."""

import pytest
from pyspark.sql import functions as F

from riskline.operators.evaluation import roc_auc
from riskline.plans import modelling
from riskline.plans.common import read_table
from riskline.session import fresh_path

GRID = {"n_estimators": [3], "max_depth": [2, 4], "min_samples_split": [2, 4], "min_samples_leaf": [1]}


def test_logged_runs_have_parameters(spark, sf0001):
    table = fresh_path(spark, "runs")
    ids = modelling.log_scored_runs(spark, read_table(spark, sf0001, "scored_rows"), table, {"random_forest": {"n_estimators": "7"}})
    rows = spark.read.parquet(table).where(F.col("kind") == "param").collect()
    assert len(ids) == 3 and ("random_forest", "n_estimators", "7") in {(r.run_name, r.key, r.text) for r in rows}


def test_auc_of_billions_of_rows(spark, monkeypatch):
    from riskline.operators import evaluation

    counts = spark.createDataFrame([("m", 0.2, 1 << 32, 3 << 32), ("m", 0.8, 3 << 32, 1 << 32)], "model string, score double, pos long, neg long")
    monkeypatch.setattr(evaluation, "_score_counts", lambda *_: counts)
    scored = spark.createDataFrame([("m", 1, 0.8), ("m", 0, 0.2)], "model string, label int, score double")
    assert roc_auc(scored, ["model"]).first()["roc_auc"] == pytest.approx(0.75 * 16 * 2.0**64)  # one row of each class, 2**34 counted

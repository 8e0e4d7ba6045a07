"""Evaluation jobs against their reference SQL on the shipped tables and on the odd copy."""

import pytest

from oracle import assert_same
from riskline.plans import evaluation as P
from riskline.plans import evaluation_sql as Q

CASES = [
    ("confusion_matrix", P.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    ("binary_metrics", P.binary_metrics, Q.BINARY_METRICS_SQL),
    ("roc_auc", P.roc_auc, Q.ROC_AUC_SQL),
    ("classification_report", P.classification_report, Q.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", P.roc_curve, Q.ROC_CURVE_SQL),
    ("precision_recall_curve", P.precision_recall_curve, Q.PRECISION_RECALL_CURVE_SQL),
    ("evaluate_on_test", P.evaluate_on_test, Q.EVALUATE_ON_TEST_SQL),
    ("cv_fold_metrics", P.cv_fold_metrics, Q.CV_FOLD_METRICS_SQL),
    ("cv_summary", P.cv_summary, Q.CV_SUMMARY_SQL),
    ("compare_models", P.compare_models, Q.COMPARE_MODELS_SQL),
    ("select_best_model", P.select_best_model, Q.SELECT_BEST_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_evaluation_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_evaluation_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

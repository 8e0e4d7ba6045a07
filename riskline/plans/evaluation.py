"""Evaluation jobs over stored scores (``scored_rows``): one job covers every
model, split and fold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import calibration as CAL
from riskline.operators import evaluation as E
from riskline.operators.comparison import compare_pairs
from riskline.plans.common import read_table
from riskline.session import fresh_path, shared_dir

log = logging.getLogger(__name__)


def _split_is(name: str):
    return F.col("split") == name


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_rows").select("model_name", "split", "fold", "label", "score", "prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = E.confusion_counts(_scored(spark, tables_dir), ["model_name", "split"])
    return E.confusion_matrix(counts, ["model_name", "split"])


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = E.with_binary_metrics(E.confusion_counts(_scored(spark, tables_dir), ["model_name", "split"]))
    return counts.select("model_name", "split", "rows", "accuracy", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(_scored(spark, tables_dir), ["model_name", "split"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = E.confusion_counts(_scored(spark, tables_dir).where(_split_is("test")), ["model_name"])
    return E.classification_report(counts, ["model_name"])


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(_scored(spark, tables_dir).where(_split_is("test")), ["model_name"])


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.precision_recall_curve(_scored(spark, tables_dir).where(_split_is("test")), ["model_name"])


def evaluate_on_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and the five headline metrics per model on held-out rows."""
    ev = E.evaluate(_scored(spark, tables_dir).where(_split_is("test")), ["model_name"])
    return ev.select("model_name", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc")


def cv_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = E.evaluate(_scored(spark, tables_dir).where(_split_is("cv")), ["model_name", "fold"])
    return ev.select("model_name", "fold", "rows", "accuracy", "precision", "recall", "f1", "roc_auc")


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.metric_summary(cv_fold_metrics(spark, tables_dir), ["model_name"])


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = evaluate_on_test(spark, tables_dir)
    return E.with_positions(ev).select("model_name", "position", "accuracy", "precision", "recall", "f1", "roc_auc")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.select_best(compare_models(spark, tables_dir)).select("model_name", "position", "roc_auc")


def site_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics per clinic site and model; rows without a known site form one group."""
    site = F.nullif(F.lower(F.trim("site_code")), F.lit(""))
    sites = read_table(spark, tables_dir, "exam_records").select("record_id", site.alias("site_code")).dropDuplicates(["record_id"])
    held_out = read_table(spark, tables_dir, "scored_rows").where(_split_is("test"))
    ev = E.evaluate(held_out.join(sites, "record_id", "left"), ["site_code", "model_name"])
    return ev.select(
        "site_code", "model_name", F.col("rows").alias("test_rows"), (F.col("tp") + F.col("fn")).alias("positives"),
        "accuracy", "precision", "recall", "f1", "roc_auc",
    )


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and observed risk per model and tenth of the score range, for models whose scores are probabilities."""
    scored = _scored(spark, tables_dir).where(_split_is("test") & F.col("score").isNotNull() & ~F.isnan("score"))
    edges = [F.when(F.col("score") >= i / 10, 1).otherwise(0) for i in range(1, 10)]
    bins = scored.groupBy("model_name", sum(edges[1:], edges[0]).alias("bin")).agg(
        F.count("*").alias("scored"), F.avg("score").alias("mean_score"), F.avg((F.col("label") == 1).cast("int")).alias("positive_share"),
    )
    other = scored.where((F.col("score") < 0) | (F.col("score") > 1)).select("model_name").distinct()
    return bins.join(other, "model_name", "left_anti")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores corrected by each model's curve of observed risk, which is learned from cross-validation scores and saved."""
    path = fresh_path(spark, "calibration")
    scored = read_table(spark, tables_dir, "scored_rows").select("pred_id", "model_name", "split", "label", "score")
    CAL.save_curves(spark, CAL.fit_curves(scored), path)
    out = CAL.calibrate(scored.where(_split_is("test")), CAL.load_curves(spark, path)).drop("split").checkpoint()
    for r in CAL.calibration_gain(out).collect():
        log.info("%s: mean squared error %.6f, calibrated %.6f", r["model_name"], r["error_before"], r["error_after"])
    return out


def choose_threshold(spark: SparkSession, tables_dir: str, min_recall: float = 0.95) -> DataFrame:
    """Each model's decision threshold that misses few patients at risk, checked on held-out rows."""
    shared_dir(spark)
    return CAL.choose_thresholds(_scored(spark, tables_dir), min_recall)


def model_difference_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether held-out ROC-AUCs of two models differ by more than chance, for every two models."""
    shared_dir(spark)
    scored = read_table(spark, tables_dir, "scored_rows").where(_split_is("test") & CAL.has_score())
    return compare_pairs(scored.select("record_id", "model_name", "label", "score"))

"""Probabilities that match the observed risk, and decision thresholds, both learned from cross-validation scores.

Scored tables have ``model_name``, ``split``, ``label`` and ``score``; rows
without a score (null or NaN) take no part.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import evaluation as E
from riskline.operators.training import run_parallel
from riskline.sources.published import current_output, replace_output


def has_score() -> Column:
    return F.col("score").isNotNull() & ~F.isnan("score")


def fit_curves(scored: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """For each model, the non-decreasing curve of score that is closest to the labels of its ``cv`` rows.

    Models with a score outside [0, 1], whose scores are no probabilities, and
    models without ``cv`` rows get none.  Rows are first added up per score.
    Steps of a curve reach the driver; n labels of 0 and 1 give at most about
    n^(2/3) different steps."""
    cv = F.col("split") == "cv"
    ranges = scored.where(has_score()).groupBy("model_name").agg(F.min("score").alias("low"), F.max("score").alias("high"), F.count_if(cv).alias("cv_rows"))
    models = [r["model_name"] for r in ranges.where("low >= 0 and high <= 1 and cv_rows > 0").select("model_name").collect()]
    points = scored.where(cv & has_score() & F.col("model_name").isin(models)).groupBy("model_name", "score").agg(
        F.avg(F.col("label").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"),
    ).checkpoint()
    isotonic = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="calibrated")
    fits = [partial(isotonic.fit, points.where(F.col("model_name") == m)) for m in models]
    return dict(zip(models, run_parallel(fits)))


def save_curves(spark: SparkSession, curves: dict[str, IsotonicRegressionModel], path: str) -> None:
    """Write all curves, in place of earlier ones at ``path``."""

    def write(folder: str) -> None:
        for i, model in enumerate(curves.values()):
            model.save(f"{folder}/curve-{i}")
        spark.createDataFrame([(m, f"curve-{i}") for i, m in enumerate(curves)], "model_name string, curve string").coalesce(1).write.json(f"{folder}/models")

    replace_output(spark, path, write)


def load_curves(spark: SparkSession, path: str) -> dict[str, IsotonicRegressionModel]:
    folder = current_output(spark, path)
    rows = spark.read.schema("model_name string, curve string").json(f"{folder}/models").collect()
    return {r["model_name"]: IsotonicRegressionModel.load(f"{folder}/{r['curve']}") for r in rows}


def calibrate(scored: DataFrame, curves: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``scored`` with ``calibrated``: the curve's value at the score, on a straight line between two known scores.
    Rows without a score and rows of models without a curve are left out."""
    out = scored.limit(0).withColumn("calibrated", F.lit(None).cast("double"))
    for name, curve in curves.items():
        out = out.unionByName(curve.transform(scored.where(has_score() & (F.col("model_name") == name))))
    return out


def calibration_gain(calibrated: DataFrame) -> DataFrame:
    """Per model, the mean squared error against the label before and after calibration."""
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("label"), 2))
    return calibrated.groupBy("model_name").agg(F.count("*").alias("rows"), error("score").alias("error_before"), error("calibrated").alias("error_after"))


def choose_thresholds(scored: DataFrame, min_recall: float = 0.95) -> DataFrame:
    """Per model, the highest ``cv`` score at which at least ``min_recall`` of its positive ``cv`` rows are flagged.

    A row is flagged when its score is at or above the threshold.  The other
    columns tell how the threshold does on the model's ``test`` rows, and are
    null where it has none.  Models without positive ``cv`` rows are left out."""
    rows = scored.where(has_score())
    cv = rows.where(F.col("split") == "cv")
    positive = cv.where(F.col("label") == 1).select("model_name").distinct()
    reached = E.precision_recall_curve(cv, ["model_name"]).where(F.col("threshold").isNotNull() & (F.col("recall") >= min_recall))
    chosen = reached.groupBy("model_name").agg(F.max("threshold").alias("threshold"), F.min("recall").alias("cv_recall")).join(positive, "model_name").checkpoint()
    test = rows.where(F.col("split") == "test").join(chosen, "model_name").withColumn("flag", (F.col("score") >= F.col("threshold")).cast("int"))
    held_out = E.with_binary_metrics(E.confusion_counts(test, ["model_name"], prediction="flag"))
    return chosen.join(held_out, "model_name", "left").select(
        "model_name", "threshold", "cv_recall", F.coalesce("rows", F.lit(0)).alias("test_rows"),
        F.coalesce(F.col("tp") + F.col("fp"), F.lit(0)).alias("flagged"), "accuracy", "precision", "recall",
    )

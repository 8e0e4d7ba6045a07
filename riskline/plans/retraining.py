"""Retraining with what became of earlier requests: a candidate to replace the deployed model, and the choice between the two."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.ranking import ROWS_PER_TASK, range_bucket, running_totals
from riskline.operators import evaluation as E
from riskline.operators import features as FT
from riskline.operators import training as TR
from riskline.operators.scoring import TermModel, score_records
from riskline.plans.common import read_table
from riskline.plans.modelling import labelled_exams
from riskline.plans.scoring import DEFAULT_VERSION, accepted_records, stored_model
from riskline.schema import MEASUREMENTS, METRICS
from riskline.session import fresh_path
from riskline.sources import models as MD
from riskline.sources import runs as RN
from riskline.sources.published import replace_output
from riskline.streaming.outcomes import RECORD, diagnoses

TEST_PERCENT = 20


def newest_apart(records: DataFrame, order: list[str], percent: int = TEST_PERCENT, rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """``records`` without the last ``percent`` (rounded up) in ``order``, and those."""
    rows = records.count()
    kept = rows - -(-rows * percent // 100)
    placed = running_totals(range_bucket(records, order, "bucket", rows_per_task), [], "bucket", order).drop("bucket").checkpoint()
    return placed.where(F.col("seq") < kept).drop("seq"), placed.where(F.col("seq") >= kept).drop("seq")


def retrain(exams: DataFrame, diagnosed: DataFrame, deployed: TermModel, out_dir: str) -> DataFrame:
    """Fit a logistic model on ``exams`` and all but the newest ``diagnosed`` requests, and compare it with ``deployed`` on those.

    The higher ROC-AUC is selected; the deployed model stays on ties and where
    either has none.  ``out_dir`` receives the new model (``model``), a run
    record for each candidate (``runs``) and the choice (``deploy``).  Without
    both classes in the training rows nothing is fitted or saved."""
    spark = exams.sparkSession
    older, newest = newest_apart(diagnosed, ["sent_ts", *RECORD])
    columns = [*MEASUREMENTS, "label"]
    train = exams.select("record_id", *columns).unionByName(older.select(F.xxhash64(*RECORD).alias("record_id"), *columns)).checkpoint()
    size = train.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).first()
    scored = score_records(newest, deployed, ["label"]).select(F.lit("deployed").alias("candidate"), "label", "score", "prediction")
    fitted = None
    if 0 < size["positives"] < size["rows"]:
        roles = FT.infer_roles(train, MEASUREMENTS)
        fitted = TR.fit_candidate("logistic_regression", train, roles.numeric, roles.categorical, TR.logistic, {"C": "1.0"})
        scored = scored.unionByName(TR.score(fitted.pipeline, newest, ["label"]).select(F.lit("retrained").alias("candidate"), "label", "score", "prediction"))
    found = {r["candidate"]: {m: r[m] for m in METRICS} for r in E.evaluate(scored.checkpoint(), ["candidate"]).collect()}
    metrics = {c: found.get(c, dict.fromkeys(METRICS)) for c in ("deployed", "retrained")}
    old, new = (metrics[c]["roc_auc"] for c in metrics)
    selected = "retrained" if old is not None and new is not None and new > old else "deployed"

    model_path = f"{out_dir}/model"
    if fitted:
        MD.save_model(spark, fitted.pipeline, model_path, fitted.name, fitted.params, metrics["retrained"], roles.order, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    params = {"deployed": {"model_version": deployed.version}, "retrained": {"train_rows": str(size["rows"]), **(fitted.params if fitted else {})}}
    for name, values in metrics.items():
        RN.append_run(spark, f"{out_dir}/runs", name, spark.createDataFrame(list(values.items()), "metric string, value double"), {**params[name], "selected": str(name == selected)})
    choice = (selected, deployed.version, None) if selected == "deployed" else (selected, None, model_path)
    deploy = spark.createDataFrame([choice], "candidate string, model_version string, model_path string")
    replace_output(spark, f"{out_dir}/deploy", lambda path: deploy.coalesce(1).write.json(path))

    tests = newest.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).first()
    return spark.createDataFrame(
        [(c, size["rows"] if c == "retrained" else None, *tests, *values.values(), c == selected) for c, values in metrics.items()],
        "candidate string, train_rows long, test_rows long, positives long, " + ", ".join(f"{m} double" for m in METRICS) + ", selected boolean",
    )


def retrain_with_outcomes(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Retrain on exams and diagnosed requests, and keep the better of the new and the deployed model."""
    out = fresh_path(spark, "retraining")
    records = accepted_records(read_table(spark, tables_dir, "score_requests"), ["sent_ts"])
    diagnosed = records.join(diagnoses(read_table(spark, tables_dir, "outcomes")), RECORD).checkpoint()
    return retrain(labelled_exams(spark, tables_dir), diagnosed, stored_model(spark, tables_dir, version), out)

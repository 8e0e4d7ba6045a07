"""Live performance and retraining with reported diagnoses, and held-out records that occur in training."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskline.plans import modelling, retraining
from riskline.schema import MEASUREMENTS

VALUES = ", ".join(f"{m} double" for m in MEASUREMENTS)


def with_timestamps(result):
    return result.withColumn("day", F.col("day").cast("timestamp"))


def exam(age, **more):
    return [float(age), *[more.get(m, 1.0) for m in MEASUREMENTS[1:]]]


def test_twins(spark):
    train = spark.createDataFrame([[1, 0, *exam(50)], [2, 1, *exam(50)], [3, 1, *exam(50)], [4, 0, *exam(60, thal=None)]], f"record_id long, label int, {VALUES}")
    test = spark.createDataFrame(
        [[5, 1, 0.9, 1, *exam(50)], [6, 1, 0.4, 0, *exam(60, thal=None)], [7, 0, 0.3, 0, *exam(60)], [8, 1, 0.2, 0, *exam(70)]],
        f"record_id long, label int, score double, prediction int, {VALUES}",
    )
    got = modelling.count_twins(test, train)
    assert sorted((r["record_id"], r["twins"], r["same_label_twins"]) for r in got.collect()) == [(5, 3, 2), (6, 1, 0), (7, 0, 0), (8, 0, 0)]
    report = {r["records"]: (r["rows"], r["accuracy"], r["roc_auc"]) for r in modelling.leakage_report(got).collect()}
    assert report == {"all": (4, 0.5, pytest.approx(2 / 3)), "without twins": (2, 0.5, 0.0)}


def test_split_leakage_counts_training_records(spark, sf0001):
    got = modelling.split_leakage(spark, sf0001).toPandas()
    exams = modelling.labelled_exams(spark, sf0001).toPandas().set_index("record_id").fillna(-1)
    held_out = exams.index.isin(got["record_id"])
    sizes = exams[~held_out].groupby(MEASUREMENTS).size().to_dict()
    wanted = [sizes.get(tuple(exams.loc[r, MEASUREMENTS]), 0) for r in got["record_id"]]
    assert list(got["twins"]) == wanted and sum(wanted) > 0
    assert len(got) == pytest.approx(len(exams) / 5, abs=2)


def diagnosed_rows(spark, labels):
    start = dt.datetime(2026, 1, 1)
    rows = [[i, 0, start + dt.timedelta(hours=i), label, *exam(40 + 30 * label + i % 7)] for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, f"request_id long, item int, sent_ts timestamp, label int, {VALUES}")


def test_newest_rows_over_many_tasks(spark):
    rows = diagnosed_rows(spark, [0] * 33)
    older, newest = retraining.newest_apart(rows, ["sent_ts", "request_id", "item"], rows_per_task=4)
    assert sorted(r["request_id"] for r in newest.collect()) == list(range(26, 33)) and older.count() == 26

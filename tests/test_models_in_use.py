"""Drift, explanations and backtests on small tables whose results can be worked out by hand."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import drift
from riskline.plans import modelling
from riskline.plans.common import read_table
from riskline.schema import MEASUREMENTS, SCORE_REQUEST_SCHEMA
from riskline.session import fresh_path

DAY = dt.date(2026, 1, 5)


def index(expected, actual):
    p, q = (np.maximum(np.array(x) / sum(x), 0.0001) for x in (expected, actual))
    return float(((q - p) * np.log(q / p)).sum())


def test_score_drift(spark):
    held_out = spark.createDataFrame([(0.05,), (0.3,), (0.95,), (None,), (math.nan,)], "score double")
    scored = spark.createDataFrame([(DAY, 0.3), (DAY, 0.35)], "day date, score double")
    row = drift.score_drift(scored, held_out).first()
    assert (row.scored, row.mean_score, row.drifted) == (2, pytest.approx(0.325), True)
    assert row.psi == pytest.approx(index([1, 0, 0, 1, 0, 0, 0, 0, 0, 1], [0, 0, 0, 2, 0, 0, 0, 0, 0, 0]))
    assert drift.score_drift(scored, held_out.limit(0)).first()[3:] == (None, None)


def test_input_drift(spark):
    baseline = spark.createDataFrame([(float(i), float(i % 2)) for i in range(21)], "n double, c double")
    records = spark.createDataFrame([(DAY, 2.0, 1.0), (DAY, None, 7.0), (DAY, 99.0, None), (DAY, 1.9, 0.0)], "day date, n double, c double")
    n, c = sorted(drift.input_drift(baseline, records, ["n", "c"]).collect(), key=lambda r: r.column_name, reverse=True)
    assert n[1:5] == ("n", 4, 0.25, None) and c[1:5] == ("c", 4, 0.25, 0.25)
    assert n.psi == pytest.approx(index([0] + [2] * 9 + [3], [1, 1, 1] + [0] * 7 + [1]))  # 2.0 is a cut and lies above it
    assert c.psi == pytest.approx(index([0, 0, 11, 10], [1, 1, 1, 1]))


def test_train_on_lines_and_score_requests(spark, sf0001):
    lines, model = fresh_path(spark, "lines"), fresh_path(spark, "model")
    raw = read_table(spark, sf0001, "exam_records")
    raw.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in [*MEASUREMENTS, "target"]])).write.text(lines)
    modelling.train_on_lines(spark, lines, model)
    # Made-up requests: a level that training never saw, nulls, and a missing field.
    body = dict.fromkeys(MEASUREMENTS, 1) | {"age": 60, "cp": 77, "thal": None}
    short = {k: v for k, v in body.items() if k != "age"}
    now = dt.datetime(2026, 1, 5)
    requests = spark.createDataFrame([(1, now, now, "c", json.dumps([body, short, dict(reversed(body.items())) | {"more": 1}]))], SCORE_REQUEST_SCHEMA)
    found = modelling.score_with_saved_model(requests, model).orderBy("item").collect()
    assert [r.item for r in found] == [0, 2] and found[0].score == found[1].score and 0 < found[0].score < 1
    assert found[0].confidence == pytest.approx(max(found[0].score, 1 - found[0].score), abs=1e-4)

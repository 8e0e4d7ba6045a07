"""Streams over tables that are folders of several files."""

import pytest
from pandas.testing import assert_frame_equal

from riskline.plans import streams
from riskline.plans.common import read_table
from riskline.streaming.batches import write_batch


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("request_log", "score_requests", "outcomes", "scored_rows", "model_terms"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def assert_alike(job, spark, folder, single_files, keys):
    found, wanted = (job(spark, d).toPandas().sort_values(keys, ignore_index=True) for d in (folder, single_files))
    assert len(wanted)
    assert_frame_equal(found, wanted)


def test_request_counts(spark, in_parts, sf0001):
    assert_alike(streams.request_count_stream, spark, in_parts, sf0001, ["method", "endpoint", "http_status"])


def test_hours_are_written_by_few_tasks(spark, tmp_path):
    rows = spark.range(4_000).selectExpr("id", "id % 20 AS hour").repartition(8)
    write_batch(rows, 0, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 4_000
    assert len(list(tmp_path.glob("batch=0/hour=*/*.parquet"))) <= 40


def test_request_monitor(spark, in_parts, sf0001):
    assert_alike(streams.request_monitor_stream, spark, in_parts, sf0001, ["endpoint", "window_start"])


def test_scored_requests(spark, in_parts, sf0001):
    assert_alike(streams.score_request_stream, spark, in_parts, sf0001, ["request_id", "item"])

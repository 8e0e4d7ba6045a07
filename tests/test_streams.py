"""Streaming jobs: the final result equals the batch result, also after a
stop and restart from the checkpoint with more data landing in between."""

import tempfile

from pyspark.sql import functions as F

from oracle import assert_same
from riskline.plans import streams
from riskline.plans import scoring_sql
from riskline.plans import telemetry_sql
from riskline.plans.common import read_table
from riskline.streaming import telemetry as ST


def test_request_count_stream_equals_batch(spark, sf0001):
    assert_same(streams.request_count_stream(spark, sf0001), telemetry_sql.REQUEST_COUNT_SQL, sf0001)


def test_monitor_stream_equals_batch(spark, sf0001):
    assert_same(streams.request_monitor_stream(spark, sf0001), telemetry_sql.REQUEST_MONITOR_SQL, sf0001)


def test_score_stream_equals_batch(spark, sf0001):
    assert_same(streams.score_request_stream(spark, sf0001), scoring_sql.SCORE_REQUEST_STREAM_SQL, sf0001)


def land(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_late_events_count_after_a_restart(spark, sf0001):
    """The later part of the log lands first; the earlier part, days late and with repeated lines, lands after a restart."""
    log = read_table(spark, sf0001, "request_log")
    cut = log.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    late, early = log.where(F.unix_micros("ts") <= cut), log.where(F.unix_micros("ts") > cut)
    work = tempfile.mkdtemp(prefix="riskline-stream-")
    for part in (early, late.unionByName(early.limit(50))):
        land(part, f"{work}/in")
        ST.start_request_counts(spark, f"{work}/in", f"{work}/counts", f"{work}/c1").awaitTermination()
        ST.start_request_monitor(spark, f"{work}/in", f"{work}/monitor", f"{work}/c2").awaitTermination()
    assert_same(ST.request_counts(spark, f"{work}/counts").select("method", "endpoint", "http_status", "requests"), telemetry_sql.REQUEST_COUNT_SQL, sf0001)
    assert_same(ST.monitor_panel(spark, f"{work}/monitor"), telemetry_sql.REQUEST_MONITOR_SQL, sf0001)
    assert_same(ST.series_rates(spark, f"{work}/monitor"), telemetry_sql.REQUEST_RATE_SQL, sf0001)
    stored = spark.read.parquet(f"{work}/monitor/events")
    assert stored.count() == log.select("event_id").distinct().count()

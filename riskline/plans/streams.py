"""Streaming jobs run over a folder of tables until every landed row is processed.

Each job starts its query with an ``availableNow`` trigger, waits for it, and
returns the current result read from its sink tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.plans.scoring import DEFAULT_VERSION, stored_model
from riskline.session import fresh_path, stream_source
from riskline.streaming import scoring as SS
from riskline.streaming import telemetry as ST


def request_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = fresh_path(spark, "request_counts"), fresh_path(spark, "request_counts_ckpt")
    ST.start_request_counts(spark, stream_source(tables_dir, "request_log"), out, ckpt).awaitTermination()
    return ST.request_counts(spark, out)


def request_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = fresh_path(spark, "monitor"), fresh_path(spark, "monitor_ckpt")
    ST.start_request_monitor(spark, stream_source(tables_dir, "request_log"), out, ckpt).awaitTermination()
    return ST.monitor_panel(spark, out)


def score_request_stream(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    model = stored_model(spark, tables_dir, version)
    out, ckpt = fresh_path(spark, "scored_requests"), fresh_path(spark, "scoring_ckpt")
    SS.start_scoring(spark, stream_source(tables_dir, "score_requests"), model, out, ckpt).awaitTermination()
    return SS.scoring_results(spark, out)

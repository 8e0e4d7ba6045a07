"""Jobs over the request log: clean events, counters, histograms, windowed
rates and latency quantiles, and a lateness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import telemetry as T
from riskline.plans.common import read_table
from riskline.session import fresh_path, shuffle_partitions


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log with repeated lines merged and failures given status 500."""
    return T.clean_request_log(read_table(spark, tables_dir, "request_log"))


def write_clean_request_log(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Read the raw log with its schema, merge repeated lines by event_id and
    write the clean event table to ``out_path`` (replacing an earlier one)."""
    from riskline.schema import REQUEST_LOG_SCHEMA

    raw = spark.read.schema(REQUEST_LOG_SCHEMA).parquet(log_path)
    T.clean_request_log(raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def load_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskline.session import table_path

    return write_clean_request_log(spark, table_path(tables_dir, "request_log"), fresh_path(spark, "request_events"))


def request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.request_counts(events(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.latency_histogram(events(spark, tables_dir))


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.request_rate(events(spark, tables_dir))


def request_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed requests per endpoint over each trailing minute."""
    return T.error_rates(events(spark, tables_dir))


def latency_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.latency_quantile(events(spark, tables_dir), 0.95)


def latency_quantile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.latency_quantiles_approx(events(spark, tables_dir))


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events(spark, tables_dir)
    return T.late_event_audit(ev, 120.0, buckets=max(64, 2 * shuffle_partitions(spark)))

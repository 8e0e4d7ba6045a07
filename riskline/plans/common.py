"""Reading the service's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline import schema as S
from riskline.session import table_path
from riskline.sources.exams import exam_records

SCHEMAS = {
    "exam_records": S.RAW_EXAM_SCHEMA,
    "request_log": S.REQUEST_LOG_SCHEMA,
    "score_requests": S.SCORE_REQUEST_SCHEMA,
    "outcomes": S.OUTCOME_SCHEMA,
    "scored_rows": S.SCORED_ROWS_SCHEMA,
    "model_terms": S.MODEL_TERMS_SCHEMA,
    "model_runs": S.MODEL_RUNS_SCHEMA,
    "run_metrics": S.RUN_METRICS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def typed_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam records typed and reduced to one row per record_id."""
    return exam_records(spark, table_path(tables_dir, "exam_records"))

"""Jobs that load, type and clean the exam table.

Every function named after a job takes the session and a folder of tables and
returns a DataFrame.  ``run_clean_exam_table`` is the end-to-end cleaning
command (``python -m riskline clean``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.parsing import binary_label
from riskline.operators import cleaning as C
from riskline.plans.common import read_table, typed_exams
from riskline.schema import CONTINUOUS, DUMMY_CODED, MEASUREMENTS
from riskline.session import fresh_path, table_path
from riskline.sources import csv as csv_io
from riskline.sources.exams import load_exam_records as load_exams_job

log = logging.getLogger(__name__)


def load_exam_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw exam table and write one row per record to a new table."""
    table, report = load_exams_job(spark, table_path(tables_dir, "exam_records"), fresh_path(spark, "exam_records_typed"))
    log.info("exam records: %d rows read, %d records written to %s", report.rows_read, report.records_written, report.path)
    return table


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measurement: how many cells parse, are missing marks, or fail to parse."""
    raw = read_table(spark, tables_dir, "exam_records").dropDuplicates(["record_id"])
    return C.coercion_report(raw, MEASUREMENTS)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.median_fill_values(typed_exams(spark, tables_dir), MEASUREMENTS)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mode_fill_values(typed_exams(spark, tables_dir), MEASUREMENTS)


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir)
    return C.drop_duplicate_records(exams, [*MEASUREMENTS, "target"])


def binarize_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir)
    return exams.select("record_id", "target", binary_label("target").alias("label"))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir)
    return exams.select("record_id", *MEASUREMENTS, binary_label("target").alias("label"))


def iqr_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir).select("record_id", *CONTINUOUS).checkpoint()
    fences = C.fit_fences(exams, CONTINUOUS)
    return C.fence_report(exams, fences)


def dummy_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir).select("record_id", *DUMMY_CODED)
    levels = C.fit_levels(exams, DUMMY_CODED)
    return C.dummy_encode(exams, levels, drop_first=True)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir).select("record_id", *CONTINUOUS)
    return C.standardize(exams, C.fit_moments(exams, CONTINUOUS))


# ------------------------------------------------------------------ cleaning

@dataclass
class CleanReport:
    records: int
    duplicates_removed: int
    missing_cells_left: int
    path: str | None = None


def clean_exam_records(typed: DataFrame) -> tuple[DataFrame, CleanReport]:
    """The cleaning recipe, in order: impute ``ca`` by median and ``thal`` by
    mode; drop records repeating another's 13 measurements and target (smallest
    id kept); binarise the target; cap the continuous columns at the IQR
    fences; dummy-encode the coded categories (first level dropped); scale the
    capped columns to zero mean and unit population std.

    Statistics of each step come from the rows the earlier steps kept.  The
    de-duplicated table is checkpointed so the later fits read it once each
    instead of recomputing the chain.
    """
    fills = C.fit_fill_values(typed, median_cols=["ca"], mode_cols=["thal"])
    imputed = C.fill_missing(typed.select("record_id", *MEASUREMENTS, "target"), fills)
    kept = C.keep_first_duplicates(imputed, [*MEASUREMENTS, "target"]).checkpoint()
    records = typed.count()
    kept_count = kept.count()
    binary = kept.withColumn("target", binary_label("target"))
    fences = C.fit_fences(binary, CONTINUOUS)
    capped = C.cap_to_fences(binary, fences)
    levels = C.fit_levels(capped, DUMMY_CODED)
    moments = C.fit_moments(capped, CONTINUOUS)
    scaled = C.standardize(capped, moments)
    encoded = C.dummy_encode(scaled, levels, drop_first=True)
    order = ["record_id", "age", "sex", "trestbps", "chol", "fbs", "thalach", "exang", "oldpeak", "ca", "target"]
    out = encoded.select(*order, *[c for c in encoded.columns if c not in order])
    return out, CleanReport(records=records, duplicates_removed=records - kept_count, missing_cells_left=-1)


def run_clean_exam_table(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> tuple[DataFrame, CleanReport]:
    """Read raw exams with the fixed schema, clean them, write the result as CSV
    with a header (replacing earlier output) and report what changed.

    Returns the written table read back with its schema, and the report.
    """
    from riskline.sources.exams import exam_records

    cleaned, report = clean_exam_records(exam_records(spark, raw_path, fmt))
    written = csv_io.write_csv(cleaned, out_path)
    table = csv_io.read_csv_with_schema(spark, out_path, cleaned.schema)
    report.missing_cells_left = table.agg(F.sum(C.missing_cells(table, table.columns))).first()[0] or 0
    report.path = written
    log.info(
        "cleaned %d records: %d duplicates removed, %d missing cells left, written to %s",
        report.records, report.duplicates_removed, report.missing_cells_left, written,
    )
    return table, report


def clean_exam_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = run_clean_exam_table(spark, table_path(tables_dir, "exam_records"), fresh_path(spark, "exam_clean_csv"))
    return table


def completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and missing cells of the exam table before and after cleaning."""
    raw = read_table(spark, tables_dir, "exam_records")
    typed = typed_exams(spark, tables_dir)
    cols = [*MEASUREMENTS, "target"]
    cleaned = clean_exam_table(spark, tables_dir)
    cleaned_missing = cleaned.agg(F.sum(C.missing_cells(cleaned, cleaned.columns)).cast("long").alias("cleaned_missing_cells"))
    before = typed.agg(
        F.sum(C.missing_cells(typed, cols)).cast("long").alias("missing_cells"),
        F.count_if(C.missing_cells(typed, cols) == 0).alias("complete_records"),
    )
    shape = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("record_id").alias("records"))
    # Three one-row aggregates stacked, then folded into one row.
    stacked = shape.unionByName(before, allowMissingColumns=True).unionByName(cleaned_missing, allowMissingColumns=True)
    return stacked.agg(
        F.max("raw_rows").alias("raw_rows"),
        F.max("records").alias("records"),
        F.lit(len(cols)).cast("int").alias("columns"),
        F.coalesce(F.max("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        F.max("complete_records").alias("complete_records"),
        F.coalesce(F.max("cleaned_missing_cells"), F.lit(0)).cast("long").alias("cleaned_missing_cells"),
    )


def csv_scan_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table written as headed CSV, read back with names from the
    header and types inferred from the values."""
    path = fresh_path(spark, "exam_clean_csv")
    run_clean_exam_table(spark, table_path(tables_dir, "exam_records"), path)
    return csv_io.read_csv_header(spark, path)

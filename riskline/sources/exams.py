"""Raw exam records: read with the fixed schema and type every measurement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.parsing import parse_decimal, parse_failed, trimmed
from riskline.schema import MEASUREMENTS, RAW_EXAM_SCHEMA


def read_raw_exams(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw exam rows with the fixed 17-column schema.

    ``fmt='csv'`` reads headerless comma-separated files whose fields are in
    schema order; ``fmt='parquet'`` reads a landed table by column name.
    """
    reader = spark.read.schema(RAW_EXAM_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "false").option("quote", "").option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def type_exam_records(raw: DataFrame, *more: Column) -> DataFrame:
    """One typed row per ``record_id``.

    Every measurement cell becomes a double (see ``parse_decimal``); the site
    code is trimmed and lower-cased; ``bad_cells`` counts cells that held text
    that is neither a missing mark nor a number.  Parsing happens before the
    shuffle, so only doubles cross the network; repeated rows are copies and
    collapse in a map-side partial aggregate.  ``more`` columns are computed from
    the raw cells.
    """
    bad = sum((parse_failed(c).cast("int") for c in MEASUREMENTS), F.lit(0))
    typed = raw.select(
        F.col("record_id"),
        F.lower(trimmed("site_code")).alias("site_code"),
        F.col("visit_ts"),
        *[parse_decimal(c).alias(c) for c in MEASUREMENTS],
        F.col("target").cast("int").alias("target"),
        bad.cast("int").alias("bad_cells"),
        *more,
    )
    return typed.dropDuplicates(["record_id"])


def unreadable_columns() -> Column:
    """Names of the measurements whose raw cell holds text that is no number."""
    return F.array_compact(F.array(*[F.when(parse_failed(c), F.lit(c)) for c in MEASUREMENTS])).alias("unreadable")


def exam_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed exam records, without ``bad_cells``, from a landed raw table."""
    return type_exam_records(read_raw_exams(spark, path, fmt)).drop("bad_cells")


@dataclass
class LoadReport:
    rows_read: int
    records_written: int
    path: str


def load_exam_records(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> tuple[DataFrame, LoadReport]:
    """Read raw exams, type them and write one row per record to ``out_path``
    (replacing an earlier table there).  Returns the written table, read back,
    and the row counts."""
    raw = read_raw_exams(spark, raw_path, fmt)
    rows_read = raw.count()
    type_exam_records(raw).write.mode("overwrite").parquet(out_path)
    table = spark.read.parquet(out_path)
    report = LoadReport(rows_read=rows_read, records_written=table.count(), path=out_path)
    return table, report

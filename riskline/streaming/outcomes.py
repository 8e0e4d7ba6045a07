"""How models do on real requests, once diagnoses are reported.

Requests and reports of diagnoses are two streams, each stored once per key.
Neither waits for the other: a report counts however late it comes, and no
state is held between batches.  Results join what both have stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.parsing import binary_label
from riskline.operators import evaluation as E
from riskline.operators.scoring import TermModel, prediction
from riskline.plans.scoring import accepted_records
from riskline.schema import METRICS, OUTCOME_SCHEMA, SCORE_REQUEST_SCHEMA
from riskline.streaming.batches import hour_of, not_yet_stored, write_batch

RECORD = ["request_id", "item"]
SCORED_SCHEMA = "request_id long, item int, sent_ts timestamp, scores array<struct<model_version string, score double>>"


def _start(spark: SparkSession, schema, source: str, pattern: str | None, checkpoint: str, write) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def start_scoring_versions(
    spark: SparkSession, source: str, models: Mapping[str, TermModel], out_path: str, checkpoint: str, pattern: str | None = None
) -> StreamingQuery:
    """Store the accepted records of each request with the score that every model version gives them."""
    scores = F.array(*[F.struct(F.lit(v).alias("model_version"), m.score().alias("score")) for v, m in sorted(models.items())])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = not_yet_stored(batch, batch_id, ["request_id"], "sent_ts", out_path).drop("hour")
        scored = accepted_records(new, ["sent_ts"]).select(*RECORD, "sent_ts", scores.alias("scores"))
        write_batch(scored.withColumn("hour", hour_of("sent_ts")), batch_id, out_path)

    return _start(spark, SCORE_REQUEST_SCHEMA, source, pattern, checkpoint, write)


def start_diagnoses(spark: SparkSession, source: str, out_path: str, checkpoint: str, pattern: str | None = None) -> StreamingQuery:
    """Store each report of a diagnosis once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(not_yet_stored(batch, batch_id, ["outcome_id"], "reported_ts", out_path), batch_id, out_path)

    return _start(spark, OUTCOME_SCHEMA, source, pattern, checkpoint, write)


def stored_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(path)


def stored_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)


def diagnoses(reports: DataFrame) -> DataFrame:
    """request_id, item and label by the latest report of each record; none where that report has no target."""
    latest = reports.groupBy(*RECORD).agg(F.max_by("target", F.struct("reported_ts", "outcome_id")).alias("target"))
    return latest.where(F.col("target").isNotNull()).select(*RECORD, binary_label("target").alias("label"))


def live_performance(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Per day of sending and model version: records scored, records diagnosed, and metrics over the latter.

    ``scored`` and ``reports`` are what the two streams have stored.  Metrics
    are null where nothing has been diagnosed yet."""
    known = scored.join(diagnoses(reports), RECORD, "left").select(F.to_date("sent_ts").alias("day"), "label", F.inline("scores"))
    rows = known.withColumn("prediction", prediction(F.col("score"))).checkpoint()
    by = ["day", "model_version"]
    counts = rows.groupBy(*by).agg(F.count("*").alias("scored"), F.count("label").alias("confirmed"))
    metrics = E.evaluate(rows.where(F.col("label").isNotNull()), by).select(*by, *METRICS)
    return counts.join(metrics, by, "left").select(*by, "scored", "confirmed", *METRICS)

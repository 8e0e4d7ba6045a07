"""Streaming scoring of JSON requests with a stored model.

The model's terms are read once when the query starts and compiled into one
column expression.  A request that is delivered again, in the same batch or in a later
one, is neither scored nor stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.scoring import TermModel
from riskline.plans.scoring import score_requests
from riskline.schema import SCORE_REQUEST_SCHEMA
from riskline.streaming.batches import hour_of, not_yet_stored, write_batch


def start_scoring(spark: SparkSession, source: str, model: TermModel, out_path: str, checkpoint: str, pattern: str | None = None) -> StreamingQuery:
    """Score request bodies landing as parquet files in ``source``; rejected records are filed apart from accepted ones."""
    reader = spark.readStream.schema(SCORE_REQUEST_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = not_yet_stored(batch, batch_id, ["request_id"], "sent_ts", out_path)
        write_batch(score_requests(new.drop("hour"), model).withColumn("hour", hour_of("sent_ts")), batch_id, out_path, "accepted")

    return reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def scored_records(spark: SparkSession, out_path: str) -> DataFrame:
    """Everything written so far, one row per (request_id, item), with the time at which it was sent."""
    return spark.read.parquet(out_path).withColumn("accepted", F.col("accepted").cast("boolean"))


def scoring_results(spark: SparkSession, out_path: str) -> DataFrame:
    """Current result: one row per (request_id, item), accepted or rejected."""
    return scored_records(spark, out_path).select("request_id", "item", "client_id", "accepted", "reason", "score", "prediction", "confidence")

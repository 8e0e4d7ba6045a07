"""Structured Streaming jobs over the request log.

Each event is stored once, when it first lands.  Results are sums over slices of
15 seconds: a batch counts its own events into slices of its own, and what is
shown adds the slices of all batches.  So an event counts however late it lands,
a batch costs what its own events cost, and a stream keeps no state but its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators import telemetry as T
from riskline.schema import REQUEST_LOG_SCHEMA
from riskline.streaming.batches import hour_of, hours_in, not_yet_stored, stored, write_batch

SERIES = ["method", "endpoint", "http_status"]


def read_log_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching
    ``pattern``), read as a stream with the log's schema."""
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_events(stream: DataFrame, out_path: str, checkpoint: str, add: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Store each event once below ``out_path`` and hand every batch's new events to ``add``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/events"
        new = not_yet_stored(batch, batch_id, ["event_id"], "ts", path)
        write_batch(new.withColumn("http_status", T.status()), batch_id, path)
        add(stored(batch, batch.schema, path).where(F.col("batch") == batch_id).drop("batch"), batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def start_request_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str, pattern: str | None = None) -> StreamingQuery:
    """Running request counts by method, endpoint and status."""

    def add(events: DataFrame, batch_id: int) -> None:
        T.request_counts(events, SERIES).write.mode("overwrite").parquet(f"{out_path}/counts/batch={batch_id}")

    return start_events(read_log_stream(spark, source, pattern), out_path, checkpoint, add)


def request_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Requests so far by method, endpoint and status."""
    return spark.read.parquet(f"{out_path}/counts").groupBy(*SERIES).agg(F.sum("requests").alias("requests"))


def start_request_monitor(spark: SparkSession, source: str, out_path: str, checkpoint: str, pattern: str | None = None) -> StreamingQuery:
    """The dashboard's tables over a trailing minute: ``panel`` with request rate and interpolated p95 latency per
    endpoint, and ``rates`` with the request rate per method, endpoint and status."""

    def add(events: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/slices"
        slices = T.latency_slices(events, SERIES).withColumn("hour", hour_of("slice"))
        write_batch(slices, batch_id, path)
        every = stored(events, slices.schema, path).where(F.col("batch") <= batch_id)
        landed = hours_in(every.where(F.col("batch") == batch_id))
        shown = sorted({h - back for h in landed for back in (0, 1)})  # a window may start in the hour before
        read = every.where(F.col("hour").isin(sorted({h + on for h in shown for on in (0, 1)})))
        series = T.trailing_windows(read.drop("batch", "hour"), SERIES).withColumn("hour", hour_of("window_start")).where(F.col("hour").isin(shown)).persist()
        write_batch(T.with_rate(series).select("hour", "window_start", *SERIES, "requests", "rate"), batch_id, f"{out_path}/rates")
        sums = [F.sum(c).alias(c) for c in series.columns if c not in ("hour", "window_start", *SERIES)]
        panel = T.with_quantile(T.with_rate(series.groupBy("hour", "window_start", "endpoint").agg(*sums)))
        write_batch(panel.select("hour", "window_start", "endpoint", "requests", "rate", "p95_latency_s"), batch_id, f"{out_path}/panel")
        series.unpersist()

    return start_events(read_log_stream(spark, source, pattern), out_path, checkpoint, add)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """Each hour's rows from the last batch that wrote the hour."""
    rows = spark.read.parquet(path)
    latest = rows.groupBy("hour").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["hour", "batch"]).drop("hour", "batch")


def monitor_panel(spark: SparkSession, out_path: str) -> DataFrame:
    """Request rate and p95 latency per endpoint and trailing minute."""
    return current_table(spark, f"{out_path}/panel")


def series_rates(spark: SparkSession, out_path: str) -> DataFrame:
    """Request rate per method, endpoint, status and trailing minute."""
    return current_table(spark, f"{out_path}/rates")

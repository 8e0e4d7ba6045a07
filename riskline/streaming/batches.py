"""Micro-batches that store each key once.

Every batch writes to folders of its own and replaces them when it is replayed,
so a restart neither loses nor doubles rows.  Stored rows are filed by the hour
of their own time.  A repeated delivery carries the same time as the first one,
so a batch looks for its keys only among those hours, however much is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_S = 3600


def hour_of(ts: str) -> Column:
    """Hours since the epoch."""
    return F.floor(F.unix_seconds(F.col(ts)) / HOUR_S).cast("long")


def hours_in(rows: DataFrame) -> list[int]:
    return [r["hour"] for r in rows.select("hour").distinct().collect()]


def stored(batch: DataFrame, schema, path: str) -> DataFrame:
    """Rows that all batches have written to ``path``, with their ``batch`` and ``hour``."""
    fields = [f for f in schema.fields if f.name not in ("batch", "hour")]
    return batch.sparkSession.read.schema(type(schema)(fields).add("batch", "long").add("hour", "long")).parquet(path)


def not_yet_stored(batch: DataFrame, batch_id: int, keys: list[str], ts: str, path: str) -> DataFrame:
    """One row for each key of the batch that no earlier batch has stored in ``path``, with its ``hour``."""
    rows = batch.dropDuplicates(keys).withColumn("hour", hour_of(ts))
    if not batch_id:
        return rows
    earlier = stored(batch, batch.select(*keys).schema, path).where((F.col("batch") < batch_id) & F.col("hour").isin(hours_in(rows)))
    return rows.join(earlier.select(*keys), keys, "left_anti")


def write_batch(rows: DataFrame, batch_id: int, path: str, *by: str) -> None:
    """File rows by hour (and ``by``) as this batch's part of ``path``.

    Rows of an hour are brought together first: otherwise every task would write a file for every hour."""
    rows.hint("rebalance", F.col("hour")).write.mode("overwrite").partitionBy("hour", *by).parquet(f"{path}/batch={batch_id}")

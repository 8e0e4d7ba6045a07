"""Seeded hashing and exact running totals that never funnel a group into one task.

A window ordered over a whole group (``Window.partitionBy(label).orderBy(score)``)
sends every row of the group to a single task.  Here rows carry a *bucket*
column that is non-decreasing in the sort order.  Each bucket is totalled, the
small table of bucket totals is prefix-summed, and the exact running value of a
row is its bucket's offset plus a window inside its own bucket only.  The work
per task is one bucket, whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.session import shared_dir

# Rows that a task of a running total sorts, about.
ROWS_PER_TASK = 1_000_000
# Hex digits of the md5 hash used as a bucket: 16^5 = 1,048,576 buckets.
HASH_BUCKET_DIGITS = 5


def seeded_hash(id_col: Column | str, seed: int) -> Column:
    """md5 of ``'<seed>:<id>'`` as 32 hex characters; a reproducible random order."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", F.lit(str(seed)), col.cast("string")))


def hash_bucket(hash_col: Column | str) -> Column:
    """Leading hex digits of a seeded hash as an integer bucket; ordered like the hash."""
    col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(col, 1, HASH_BUCKET_DIGITS), 16, 10).cast("int")


def _count_below(c: Column, bounds: Sequence[float], lo: int, hi: int) -> Column:
    """Number of bounds strictly below ``c`` as a balanced comparison tree."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(c > F.lit(bounds[mid]), _count_below(c, bounds, mid + 1, hi)).otherwise(
        _count_below(c, bounds, lo, mid)
    )


def quantile_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """A bucket column for ``col``: approximate quantiles of ``col`` split it into
    about ``buckets`` ranges of similar size.  Equal values share a bucket, and
    the bucket never decreases as ``col`` grows.  Only the bucket bounds reach
    the driver (at most ``buckets`` numbers)."""
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.where(F.col(col).isNotNull()).approxQuantile(col, probs, 1.0 / (4 * buckets))))
    if not bounds:
        return F.lit(0)
    return _count_below(F.col(col), bounds, 0, len(bounds))


def range_bucket(df: DataFrame, order: Sequence[str], bucket: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with a column ``bucket`` that never decreases in ``order``.

    Rows are sorted by range into as many parts as it takes for about
    ``rows_per_task`` in each, and a part is a bucket; rows equal in ``order``
    share one.  The parts are written to the checkpoint folder, so that they
    stay the same when a task is run again."""
    parts = -(-df.count() // rows_per_task)
    if parts <= 1:
        return df.withColumn(bucket, F.lit(0))
    shared_dir(df.sparkSession)
    return df.repartitionByRange(parts, *order).withColumn(bucket, F.spark_partition_id()).checkpoint()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__k{i}")
    cond = None
    for i, k in enumerate(keys):
        part = left[k].eqNullSafe(renamed[f"__k{i}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__k{i}" for i in range(len(keys))])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    measures: Sequence[str] = (),
    ascending: bool = True,
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``cum_<m>`` (sum of ``m`` over rows of the same ``keys`` at or before the
    row in ``order``) and ``seq_col`` (0-based position in that order).

    ``bucket`` names a column that is non-decreasing in ``order`` (or
    non-increasing when ``ascending`` is false) within every key group.
    Rows tied on ``order`` get consecutive positions in an arbitrary order, so
    pass a unique ordering when positions matter.
    """
    keys = list(keys)
    ordering = [F.col(c).asc() if ascending else F.col(c).desc() for c in order]
    bucket_order = F.col(bucket).asc() if ascending else F.col(bucket).desc()

    totals = df.groupBy(*keys, bucket).agg(
        *[F.sum(m).alias(f"__t_{m}") for m in measures], F.count(F.lit(1)).alias("__t_rows")
    )
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"__t_{m}").over(before), F.lit(0)).alias(f"__o_{m}") for m in measures],
        F.coalesce(F.sum("__t_rows").over(before), F.lit(0)).alias("__o_rows"),
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*ordering)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = _null_safe_join(df, offsets, [*keys, bucket])
    out = joined.select(
        *df.columns,
        *[(F.col(f"__o_{m}") + F.sum(m).over(upto)).alias(f"cum_{m}") for m in measures],
        (F.col("__o_rows") + F.row_number().over(within) - F.lit(1)).cast("long").alias(seq_col),
    )
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's key columns are dropped."""
    return _null_safe_join(left, right, keys, how)

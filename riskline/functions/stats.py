"""Helpers for one-pass wide aggregates and turning their single row into long tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Most distinct levels a column may have to be one-hot or dummy encoded.
MAX_LEVELS = 1000


def one_row(df: DataFrame, exprs: Sequence[Column]) -> Row:
    """Run one global aggregate and return its single row (fitted statistics only)."""
    return df.agg(*exprs).first()


def unpivot_row(df: DataFrame, names: Sequence[str], fields: dict[str, callable], name_col: str = "column_name") -> DataFrame:
    """Turn a one-row wide result into one row per name.

    ``fields`` maps an output column to a function of the name that returns the
    wide column holding that field for the name.
    """
    structs = [
        F.struct(F.lit(n).alias(name_col), *[fn(n).alias(field) for field, fn in fields.items()])
        for n in names
    ]
    return df.select(F.inline(F.array(*structs)))


def safe_div(num: Column, den: Column, default: Column | None = None) -> Column:
    """num / den, or ``default`` (null when not given) when den is 0 or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, default)


def stability_index(expected: Column, actual: Column, least: float = 0.0001) -> Column:
    """Population stability index of two arrays of bin counts; shares count as ``least`` at least."""
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)
    share = lambda n, counts: F.greatest(F.try_divide(n, total(counts)), F.lit(least))
    terms = F.zip_with(expected, actual, lambda p, q: (share(q, actual) - share(p, expected)) * F.log(share(q, actual) / share(p, expected)))
    return F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)


def distinct_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list]:
    """Sorted distinct non-null values of each column.

    The columns are unpivoted and de-duplicated on the cluster; only the
    distinct levels reach the driver, and a column with more than
    ``max_levels`` of them is refused rather than truncated.
    """
    if not cols:
        return {}
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    counts = {r["c"]: r["n"] for r in pairs.groupBy("c").count().withColumnRenamed("count", "n").collect()}
    too_many = [c for c, n in counts.items() if n > max_levels]
    if too_many:
        raise ValueError(f"columns with more than {max_levels} distinct levels cannot be encoded: {too_many}")
    levels: dict[str, list] = {c: [] for c in cols}
    for r in pairs.collect():
        levels[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}

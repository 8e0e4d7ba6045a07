"""How far new data has moved from the data that models were trained and judged on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.quantiles import exact_quantiles
from riskline.functions.stats import distinct_levels, stability_index
from riskline.operators.features import CATEGORICAL_MAX_DISTINCT, infer_roles

#: Edges of the ten bins that scores are compared in.
SCORE_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
DRIFT_LIMIT = 0.2

#: Bins of a measurement: missing, not seen in the baseline, then its levels or the ten parts between deciles.
MISSING, UNSEEN, FIRST = 0, 1, 2


def _bin_counts(number: Column, bins: int) -> Column:
    return F.array(*[F.count_if(number == i) for i in range(bins)])


def _edges_at_or_below(value: Column, edges: list[float]) -> Column:
    return sum(((value >= F.lit(e)).cast("int") for e in edges), F.lit(0))


def score_drift(scored: DataFrame, held_out: DataFrame, limit: float = DRIFT_LIMIT) -> DataFrame:
    """Stability of each day's scores against held-out ones.

    ``scored`` has ``day`` and ``score``, ``held_out`` has ``score``; null and
    NaN scores are left out.  Returns ``day``, ``scored``, ``mean_score``,
    ``psi`` and ``drifted``, the last two null without held-out scores.
    """
    counts = _bin_counts(_edges_at_or_below(F.col("score"), SCORE_EDGES), len(SCORE_EDGES) + 1)
    known = lambda df: df.where(F.col("score").isNotNull() & ~F.isnan("score"))
    expected = known(held_out).agg(counts.alias("counts")).first()["counts"]
    days = known(scored).groupBy("day").agg(F.count("*").alias("scored"), F.avg("score").alias("mean_score"), counts.alias("counts"))
    psi = stability_index(F.array(*map(F.lit, expected)), F.col("counts")) if sum(expected) else F.lit(None).cast("double")
    return days.select("day", "scored", "mean_score", psi.alias("psi")).withColumn("drifted", F.col("psi") > limit)


def measurement_bins(baseline: DataFrame, columns: list[str]) -> tuple[dict[str, Column], set[str]]:
    """The bin of each measurement as a column expression, and which measurements are numeric."""
    roles = infer_roles(baseline, columns)
    levels = distinct_levels(baseline, roles.categorical)
    tenths = [i / 10 for i in range(1, 10)]
    cuts = exact_quantiles(baseline, {c: F.col(c) for c in roles.numeric}, tenths)
    bins = {}
    for c in columns:
        if c in roles.numeric:
            found = _edges_at_or_below(F.col(c), cuts[c] or []) + FIRST
        else:
            place = F.array_position(F.array(*map(F.lit, levels[c])).cast("array<double>"), F.col(c))
            found = F.when(place > 0, place.cast("int") - 1 + FIRST).otherwise(UNSEEN)
        bins[c] = F.when(F.col(c).isNull(), MISSING).otherwise(found)
    return bins, set(roles.numeric)


def input_drift(baseline: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """Stability of each day's measurements against the baseline's.

    ``records`` has a ``day``.  Returns a row for each day and measurement:
    ``records``, ``missing_share``, ``unseen_share`` (null if numeric) and ``psi``.
    """
    bins, numeric = measurement_bins(baseline, columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), b.alias("bin")) for c, b in bins.items()])
    counts = _bin_counts(F.col("bin"), FIRST + CATEGORICAL_MAX_DISTINCT)
    expected = baseline.select(F.inline(cells)).groupBy("column_name").agg(counts.alias("expected"))
    days = records.select("day", F.inline(cells)).groupBy("day", "column_name").agg(F.count("*").alias("records"), counts.alias("counts"))
    share = lambda i: F.col("counts")[i] / F.col("records")
    return days.join(F.broadcast(expected), "column_name", "left").select(  # one row for each measurement
        "day", "column_name", "records", share(MISSING).alias("missing_share"),
        F.when(~F.col("column_name").isin(*numeric), share(UNSEEN)).alias("unseen_share"),
        stability_index(F.col("expected"), F.col("counts")).alias("psi"),
    )

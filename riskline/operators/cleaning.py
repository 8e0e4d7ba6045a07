"""Cleaning operators: coerce, impute, de-duplicate, binarise, cap, encode, scale.

Each statistic is taken in one wide aggregate over all requested columns, and
only the fitted values (a handful per column) come back to the driver, where
they become literals in a single projection.  Nothing here runs one job per
column, and no operator drops a row except ``drop_duplicate_records``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.parsing import binary_label, is_missing_mark, level_suffix, parse_decimal, parse_failed
from riskline.functions.quantiles import exact_quantiles
from riskline.functions.stats import distinct_levels, one_row, unpivot_row


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its decimal reading (unparseable text -> null)."""
    return df.select(*[parse_decimal(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coercion_report(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: cells, parsed, missing_marks (null, blank, '?') and failed."""
    exprs = []
    for c in cols:
        exprs += [
            F.count(F.lit(1)).alias(f"{c}__cells"),
            F.count_if(parse_decimal(c).isNotNull()).alias(f"{c}__parsed"),
            F.count_if(is_missing_mark(c)).alias(f"{c}__missing"),
            F.count_if(parse_failed(c)).alias(f"{c}__failed"),
        ]
    wide = raw.agg(*exprs)
    return unpivot_row(
        wide,
        cols,
        {
            "cells": lambda c: F.col(f"{c}__cells"),
            "parsed": lambda c: F.col(f"{c}__parsed"),
            "missing_marks": lambda c: F.col(f"{c}__missing"),
            "failed": lambda c: F.col(f"{c}__failed"),
        },
    )


# ---------------------------------------------------------------- imputation

def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """The interpolated median of each column's non-null values."""
    found = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.5])
    return {c: q and q[0] for c, q in found.items()}


def median_fill_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the interpolated median of non-null values and the null count."""
    medians = fit_medians(df, cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__filled") for c in cols])
    return unpivot_row(
        wide, cols, {"fill_value": lambda c: F.lit(medians[c]).cast("double"), "filled": lambda c: F.col(f"{c}__filled")}
    )


def mode_fill_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the most frequent non-null value (smallest on ties) and the null count."""
    wide = df.agg(
        *[F.mode(F.col(c), True).alias(f"{c}__fill") for c in cols],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__filled") for c in cols],
    )
    return unpivot_row(
        wide, cols, {"fill_value": lambda c: F.col(f"{c}__fill").cast("double"), "filled": lambda c: F.col(f"{c}__filled")}
    )


def fit_fill_values(df: DataFrame, median_cols: Sequence[str] = (), mode_cols: Sequence[str] = ()) -> dict[str, float | None]:
    """Fitted fill values for the given columns."""
    fills = fit_medians(df, median_cols)
    if mode_cols:
        row = one_row(df, [F.mode(F.col(c), True).alias(c) for c in mode_cols])
        fills |= {c: None if row[c] is None else float(row[c]) for c in mode_cols}
    return fills


def fill_missing(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    return df.select(
        *[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if fills.get(c) is not None else F.col(c) for c in df.columns]
    )


# ----------------------------------------------------------- de-duplication

def drop_duplicate_records(df: DataFrame, cols: Sequence[str], id_col: str = "record_id") -> DataFrame:
    """One row per group of records equal in ``cols`` (null equal to null).

    The group keeps its smallest ``id_col``; ``copies`` counts its records.
    The aggregate is partial on the map side, so a group holding a large
    share of the rows is combined before the shuffle.
    """
    kept = df.groupBy(*cols).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies"))
    return kept.select(id_col, "copies", *cols)


def keep_first_duplicates(df: DataFrame, cols: Sequence[str], id_col: str = "record_id") -> DataFrame:
    """``df`` without the records that repeat an earlier (smaller id) record in ``cols``."""
    return drop_duplicate_records(df, cols, id_col).drop("copies")


def binarize_target(df: DataFrame, target: str = "target", label: str = "label") -> DataFrame:
    return df.withColumn(label, binary_label(target))


# -------------------------------------------------------------- IQR capping

@dataclass
class Fence:
    q1: float | None
    q3: float | None

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - 1.5 * (self.q3 - self.q1)

    @property
    def upper(self):
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)


def fit_fences(df: DataFrame, cols: Sequence[str]) -> dict[str, Fence]:
    """Interpolated first and third quartiles of each column."""
    found = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.75])
    return {c: Fence(*(found[c] or (None, None))) for c in cols}


def cap_to_fences(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Clip each column to its fences; nulls stay null, no row is dropped."""
    def capped(c):
        f = fences[c]
        if f.q1 is None:
            return F.col(c)
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
            F.least(F.greatest(F.col(c), F.lit(f.lower)), F.lit(f.upper))
        )
    return df.select(*[capped(c).alias(c) if c in fences else F.col(c) for c in df.columns])


def fence_report(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Per column: quartiles, fences and how many values each fence moves."""
    cols = list(fences)
    exprs = []
    for c in cols:
        f = fences[c]
        lo = F.lit(f.lower).cast("double")
        hi = F.lit(f.upper).cast("double")
        exprs += [F.count_if(F.col(c) < lo).alias(f"{c}__low"), F.count_if(F.col(c) > hi).alias(f"{c}__high")]
    wide = df.agg(*exprs)
    return unpivot_row(
        wide,
        cols,
        {
            "q1": lambda c: F.lit(fences[c].q1).cast("double"),
            "q3": lambda c: F.lit(fences[c].q3).cast("double"),
            "lower": lambda c: F.lit(fences[c].lower).cast("double"),
            "upper": lambda c: F.lit(fences[c].upper).cast("double"),
            "clipped_low": lambda c: F.col(f"{c}__low"),
            "clipped_high": lambda c: F.col(f"{c}__high"),
        },
    )


# ------------------------------------------------------------- dummy coding

def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[float]]:
    return distinct_levels(df, cols)


def dummy_columns(levels: dict[str, list[float]], drop_first: bool = True) -> list[tuple[str, str, float]]:
    """(output name, source column, level) for each indicator, in column then level order."""
    out = []
    for c, lv in levels.items():
        for v in (lv[1:] if drop_first else lv):
            out.append((f"{c}_{level_suffix(v)}", c, v))
    return out


def indicator(col: str, level: float):
    """1 when the column equals the level, 0 otherwise (null included)."""
    return F.coalesce((F.col(col) == F.lit(level)).cast("int"), F.lit(0))


def dummy_encode(df: DataFrame, levels: dict[str, list[float]], drop_first: bool = True) -> DataFrame:
    """Replace each encoded column by int indicators of its levels (first one
    dropped); the indicators go after the untouched columns."""
    keep = [c for c in df.columns if c not in levels]
    dummies = [indicator(c, v).alias(name) for name, c, v in dummy_columns(levels, drop_first)]
    return df.select(*keep, *dummies)


# ------------------------------------------------------------------ scaling

def fit_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    row = one_row(df, [e for c in cols for e in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))])
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def standardize(df: DataFrame, moments: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / population std; a constant column becomes 0; nulls stay null."""
    def scaled(c):
        mean, std = moments[c]
        if mean is None:
            return F.col(c)
        if not std:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(mean)) / F.lit(std)
    return df.select(*[scaled(c).alias(c) if c in moments else F.col(c) for c in df.columns])


# ------------------------------------------------------------ completeness

def missing_cells(df: DataFrame, cols: Sequence[str]):
    """Column expression counting null cells among ``cols`` in a row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))

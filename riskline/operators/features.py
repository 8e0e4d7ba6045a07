"""Feature preparation: roles, a fitted preprocessing stage, and slot names.

The preprocessing is fitted on training rows only: medians, means and
population standard deviations of numeric columns (moments taken after
imputation), and the most frequent value and sorted levels of categorical
columns.  The fitted statistics become literals in one SQL projection, emitted
as a ``PipelineModel`` (``SQLTransformer`` + ``VectorAssembler``) that saves,
reloads and scores batch tables and streams alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.parsing import level_suffix
from riskline.functions.quantiles import exact_quantiles
from riskline.functions.stats import distinct_levels, one_row

CATEGORICAL_MAX_DISTINCT = 10
#: Estimated distinct values, in thresholds, from which a column needs no exact count: estimates are off by a few per cent.
CLEARLY_ABOVE = 10


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Distinct values per column, a null counting as one value.

    The columns are unpivoted and de-duplicated with a shuffle whose size is
    the number of distinct (column, value) pairs; only the counts come back.
    0 and -0 are one value."""
    types = dict(df.dtypes)
    text = lambda c: (F.col(c) + F.lit(0).cast(types[c]) if types[c] in ("double", "float") else F.col(c)).cast("string")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), text(c).alias("v")) for c in cols])).alias("p")
    ).select("p.c", "p.v").distinct()
    got = {r["c"]: r["n"] for r in pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: int(got.get(c, 0)) for c in cols}


@dataclass
class Roles:
    numeric: list[str]
    categorical: list[str]
    n_distinct: dict[str, int] = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def infer_roles(df: DataFrame, cols: Sequence[str], threshold: int = CATEGORICAL_MAX_DISTINCT, count_all: bool = False) -> Roles:
    """Text and boolean columns are categorical; a numeric column is
    categorical when it has at most ``threshold`` distinct values (null counted
    as one).  Numerics keep table order; categoricals are sorted by name.

    Sketches first rule out columns with far more values, so that only the
    values of the others are shuffled and counted.  ``n_distinct`` holds the
    counted columns; with ``count_all`` that is every column."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    counted = list(cols)
    if cols and not count_all:
        sketched = one_row(df, [F.approx_count_distinct(c).alias(c) for c in cols])
        counted = [c for c in cols if sketched[c] <= CLEARLY_ABOVE * threshold]
    counts = distinct_counts(df, counted) if counted else {}
    categorical = [c for c in cols if types[c] in ("string", "boolean") or (c in counts and counts[c] <= threshold)]
    numeric = [c for c in cols if c not in categorical]
    return Roles(numeric=numeric, categorical=sorted(categorical), n_distinct=counts)


def roles_table(spark, roles: Roles) -> DataFrame:
    rows = [(c, "numeric", roles.n_distinct.get(c), i) for i, c in enumerate(roles.numeric)]
    rows += [(c, "categorical", roles.n_distinct.get(c), len(roles.numeric) + i) for i, c in enumerate(roles.categorical)]
    return spark.createDataFrame(rows, "column_name string, role string, n_distinct bigint, position int")


def _dbl(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


@dataclass
class FittedFeatures:
    """Statistics of a fitted preprocessing stage."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    modes: dict[str, float | None]
    levels: dict[str, list[float]]

    def slots(self) -> list[tuple[str, str]]:
        """(feature name, source column) for each slot of the design vector."""
        out = [(c, c) for c in self.numeric]
        for c in self.categorical:
            out += [(f"{c}_{level_suffix(v)}", c) for v in self.levels[c]]
        return out

    def slot_sql(self) -> list[str]:
        exprs = []
        for c in self.numeric:
            x = f"`{c}`" if self.medians[c] is None else f"coalesce(`{c}`, {_dbl(self.medians[c])})"
            mean, std = self.means[c], self.stds[c]
            if mean is None or not std:
                exprs.append(f"CAST(0.0 AS DOUBLE)")
            else:
                exprs.append(f"coalesce(({x} - {_dbl(mean)}) / {_dbl(std)}, CAST(0.0 AS DOUBLE))")
        for c in self.categorical:
            x = f"`{c}`" if self.modes[c] is None else f"coalesce(`{c}`, {_dbl(self.modes[c])})"
            for v in self.levels[c]:
                exprs.append(f"CASE WHEN {x} = {_dbl(v)} THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END")
        return exprs

    def pipeline_model(self, output: str = "features") -> PipelineModel:
        """The fitted stage as Spark ML stages: one SQL projection adding a
        column per slot, then a ``VectorAssembler``."""
        names = [f"__slot{i}" for i in range(len(self.slots()))]
        select = ", ".join(f"{e} AS `{n}`" for e, n in zip(self.slot_sql(), names))
        sql = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
        assembler = VectorAssembler(inputCols=names, outputCol=output, handleInvalid="keep")
        return PipelineModel(stages=[sql, assembler])

    def array_column(self):
        """The design vector as an ``array<double>`` column expression."""
        return F.array(*[F.expr(e) for e in self.slot_sql()])


def fit_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FittedFeatures:
    """Fit imputation, scaling and one-hot levels on ``df`` (training rows)."""
    numeric, categorical = list(numeric), list(categorical)
    medians = {c: q and q[0] for c, q in exact_quantiles(df, {c: F.col(c) for c in numeric}, [0.5]).items()}
    row = one_row(df, [F.mode(F.col(c), True).alias(f"{c}__mode") for c in categorical]) if categorical else None
    modes = {c: (None if row[f"{c}__mode"] is None else float(row[f"{c}__mode"])) for c in categorical}
    filled = df.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) if medians[c] is not None else F.col(c) for c in numeric])
    moments = one_row(filled, [e for c in numeric for e in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))]) if numeric else None
    means = {c: moments[f"{c}__m"] for c in numeric}
    stds = {c: moments[f"{c}__s"] for c in numeric}
    levels = distinct_levels(df, categorical)
    return FittedFeatures(numeric, categorical, medians, means, stds, modes, levels)


def one_hot_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[float]]:
    return distinct_levels(df, cols)


def one_hot_array(levels: dict[str, list[float]], cols: Sequence[str]):
    """One int per fitted level, in column then level order; null or unseen gives zeros."""
    cells = [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for c in cols for v in levels[c]]
    return F.array(*cells)

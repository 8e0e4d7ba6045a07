"""Exact quantiles with bounded memory.

Spark's ``percentile`` keeps every distinct value of a column in one task.  Here
a sketch names two values close to the wanted rank on either side, counting says
how many values lie below and between them, and the search goes on between the
two.  Each round leaves about a thousandth of the values, for all columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

#: Columns of up to so many values fit the memory of a task and are sorted there.
SORTED_VALUES = 1_000_000
#: Size of the sketches: a value is out of place by one in so many at most.
ACCURACY = 5_000


@dataclass
class _Search:
    """The value at one rank: it lies between ``low`` and ``high``, which hold ``inside`` values with ``below`` before them."""

    name: str
    rank: int
    below: int
    inside: int
    low: float | None = None
    high: float | None = None
    found: float | None = None


def _narrow(df: DataFrame, columns: Mapping[str, Column], open_: list[_Search], accuracy: int) -> None:
    """One round: put a sketch's two values in place and keep the part that holds the rank."""

    def near(s: _Search) -> Column:
        x = columns[s.name]
        part = x if s.low is None else F.when(x.between(F.lit(s.low), F.lit(s.high)), x)
        at = (s.rank - s.below + 0.5) / s.inside
        return F.percentile_approx(part, [max(0.0, at - 2 / accuracy), min(1.0, at + 2 / accuracy)], accuracy)

    marks = df.agg(*[near(s).alias(str(i)) for i, s in enumerate(open_)]).first()
    exprs = []
    for (a, b), s in zip(marks, open_):
        x = columns[s.name]
        exprs += [
            F.count_if(x < a), F.count_if(x <= a), F.count_if(x < b), F.count_if(x <= b),
            F.min(x), F.max(F.when(x < a, x)), F.min(F.when(x > a, x)), F.max(F.when(x < b, x)), F.min(F.when(x > b, x)), F.max(x),
        ]
    counts = df.agg(*[e.alias(str(i)) for i, e in enumerate(exprs)]).first()
    for i, s in enumerate(open_):
        (a, b), own = marks[i], counts[10 * i : 10 * i + 10]
        ends = (0, *own[:4], s.inside + s.below)
        ranges = [(own[4], own[5]), (a, a), (own[6], own[7]), (b, b), (own[8], own[9])]
        part = next(p for p in range(5) if p == 4 or s.rank < ends[p + 1])
        low, high = ranges[part]
        last = ends[part + 1] if part < 4 else None
        if s.low is not None:
            low, high = max(low, s.low), min(high, s.high)
        if low == high:
            s.found = float(low)
            continue
        s.low, s.high = low, high
        below = ends[part] if part else 0
        s.below = max(below, s.below)
        s.inside = (s.below + s.inside if last is None else last) - s.below


def exact_quantiles(
    df: DataFrame, columns: Mapping[str, Column], shares: Sequence[float], sorted_values: int = SORTED_VALUES, accuracy: int = ACCURACY
) -> dict[str, list[float] | None]:
    """The quantiles ``shares`` of each column, interpolated between neighbours as ``percentile`` does.

    Nulls don't count; a column without values has ``None``.  The result does not
    depend on ``sorted_values`` and ``accuracy``, which bound a task's memory.
    """
    columns = {name: column.cast("double") for name, column in columns.items()}
    if not columns:
        return {}
    sizes = dict(zip(columns, df.agg(*[F.count(c).alias(str(i)) for i, c in enumerate(columns.values())]).first()))
    small = [name for name, n in sizes.items() if n <= sorted_values]
    found: dict[str, list[float] | None] = {}
    if small:
        wanted = F.array(*map(F.lit, shares))
        row = df.agg(*[F.percentile(columns[name], wanted).alias(str(i)) for i, name in enumerate(small)]).first()
        found = {name: None if values is None else [float(v) for v in values] for name, values in zip(small, row)}
    places = {name: [share * (n - 1) for share in shares] for name, n in sizes.items() if name not in found}
    searches = {(name, rank): _Search(name, rank, 0, sizes[name]) for name, at in places.items() for p in at for rank in (math.floor(p), math.ceil(p))}
    while open_ := [s for s in searches.values() if s.found is None]:
        _narrow(df, columns, open_, accuracy)
    for name, at in places.items():
        found[name] = []
        for p in at:
            low, high = searches[name, math.floor(p)].found, searches[name, math.ceil(p)].found
            found[name].append(low if low == high else (math.ceil(p) - p) * low + (p - math.floor(p)) * high)
    return found


def quantile_table(df: DataFrame, cols: Sequence[str], shares: Sequence[float], by: Sequence[str] = (), **options) -> DataFrame:
    """Quantiles ``q`` of each column with values, as rows ``column_name``, ``by`` and ``q``; ``by`` are columns of few values, such as a class."""
    groups = [tuple(r) for r in df.select(*by).distinct().collect()] if by else [()]
    columns, keys = {}, {}
    for group in groups:
        own = F.lit(True)
        for name, value in zip(by, group):
            own &= F.col(name).eqNullSafe(F.lit(value))
        for c in cols:
            columns[str(len(keys))] = F.when(own, F.col(c))
            keys[str(len(keys))] = (c, *group)
    found = exact_quantiles(df, columns, shares, **options)
    schema = StructType([StructField("column_name", StringType()), *(df.schema[b] for b in by), StructField("q", ArrayType(DoubleType()))])
    return df.sparkSession.createDataFrame([(*keys[name], q) for name, q in found.items() if q is not None], schema)

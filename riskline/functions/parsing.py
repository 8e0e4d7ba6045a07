"""Column expressions for reading raw text cells as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal: optional sign, digits, optional point with fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# White space trimmed around a cell before it is read.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """The cell as a double when it is an ASCII decimal after trimming, else null.

    Unlike ``try_cast``, this rejects ``NaN``, ``Infinity``, type suffixes such
    as ``1d``, non-ASCII digits and numbers too large for a double, so every
    parsed value is a finite number.
    """
    t = trimmed(c)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def is_missing_mark(c: Column | str) -> Column:
    """Null, blank after trimming, or the ``?`` placeholder."""
    col = F.col(c) if isinstance(c, str) else c
    t = trimmed(col)
    return col.isNull() | (t == F.lit("")) | (t == F.lit("?"))


def parse_failed(c: Column | str) -> Column:
    """Non-empty text that is not a missing mark and does not read as a decimal."""
    return ~is_missing_mark(c) & parse_decimal(c).isNull()


def binary_label(target: Column | str) -> Column:
    """1 when the severity is above 0, else 0 (a missing severity gives 0)."""
    col = F.col(target) if isinstance(target, str) else target
    return F.when(col > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def level_suffix(value: float) -> str:
    """Render a category level for a column name: 4.0 -> '4', 2.5 -> '2.5'."""
    v = float(value)
    return str(int(v)) if v.is_integer() else repr(v)

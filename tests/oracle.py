"""Compare a Spark job's result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "exam_records", "score_requests", "outcomes", "request_log", "scored_rows",
    "model_terms", "model_runs", "run_metrics",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            out.append(_norm(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = normalized_rows(got, list(got.columns))
    w = normalized_rows(want, list(want.columns))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            elif isinstance(y, float) and isinstance(x, int):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                    x = x.replace(tzinfo=None)
                if hasattr(y, "tzinfo") and getattr(y, "tzinfo", None) is not None:
                    y = y.replace(tzinfo=None)
                assert x == y, (a, b)

"""Quantiles found by rank, compared with sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.functions.quantiles import exact_quantiles, quantile_table

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    draw = np.random.default_rng(8)
    n = 3001
    columns = {
        "different": draw.standard_normal(n) * 1e6, "ties": draw.integers(0, 4, n).astype(float), "halves": np.repeat([1.0, 2.0], [n // 2, n - n // 2]),
        "wide": np.exp(draw.standard_normal(n) * 50), "hot": np.where(draw.random(n) < 0.9, 7.0, draw.standard_normal(n)), "even": np.append(draw.random(n - 1), np.nan),
    }
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) + (i % 3 == 0, None) for i, row in enumerate(zip(*columns.values()))]
    schema = ", ".join(f"{c} double" for c in columns) + ", third boolean, nothing double"
    return columns, spark.createDataFrame(rows, schema).repartition(5).checkpoint()


@pytest.mark.parametrize("accuracy", [20, 1000])
def test_search_by_rank_equals_sorting(values, accuracy):
    columns, table = values
    found = exact_quantiles(table, {c: F.col(c) for c in [*columns, "nothing"]}, SHARES, sorted_values=0, accuracy=accuracy)
    for name, own in columns.items():
        assert np.allclose(found[name], np.quantile(own[~np.isnan(own)], SHARES), rtol=1e-12, atol=0), name
    assert found["nothing"] is None
    assert found == exact_quantiles(table, {c: F.col(c) for c in [*columns, "nothing"]}, SHARES)


def test_quantiles_by_class(values):
    columns, table = values
    for options in ({"sorted_values": 0}, {}):
        rows = quantile_table(table, ["different", "nothing"], [0.25, 0.5], ["third"], **options).collect()
        assert {(r.column_name, r.third) for r in rows} == {("different", True), ("different", False)}
        every_third = next(r.q for r in rows if r.third)
        assert np.allclose(every_third, np.quantile(columns["different"][::3], [0.25, 0.5]))

"""Types of text columns and roles of features, with results worked out by hand."""

from riskline.functions.parsing import parse_decimal
from riskline.operators.features import infer_roles
from riskline.plans.cleaning import csv_scan_header


def test_cleaned_table_keeps_its_types(spark, sf0001):
    types = dict(csv_scan_header(spark, sf0001).dtypes)
    assert types["record_id"] == "bigint" and types["target"] == types["cp_2"] == "int"
    assert {types[c] for c in ("age", "sex", "fbs", "exang", "ca", "chol")} == {"double"}


def test_signed_zeros_are_one_value(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (1.0, None)], "x double, t string")
    assert infer_roles(rows, ["x", "t"]).n_distinct == {"x": 2, "t": 2}


def test_columns_of_many_values_are_not_counted(spark):
    rows = spark.range(5000).selectExpr("double(id) AS continuous", "double(id % 11) AS above", "double(id % 10) AS at", "if(id = 7, null, double(id % 10)) AS with_null", "string(id) AS name")
    quick, full = (infer_roles(rows, rows.columns, count_all=every) for every in (False, True))
    assert quick.numeric == full.numeric == ["continuous", "above", "with_null"]
    assert quick.categorical == full.categorical == ["at", "name"]
    assert quick.n_distinct == {"above": 11, "at": 10, "with_null": 11}
    assert full.n_distinct == quick.n_distinct | {"continuous": 5000, "name": 5000}


def test_numbers_too_large_are_missing(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string")
    assert [r[0] for r in rows.select(parse_decimal("t")).collect()] == [None, None, 1000.0]

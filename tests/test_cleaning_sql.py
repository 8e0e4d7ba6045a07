"""Cleaning jobs against their reference SQL on the shipped tables and on the odd copy."""

import pytest

from oracle import assert_same
from riskline.plans import cleaning as P
from riskline.plans import exam_sql as Q

CASES = [
    ("load_exam_records", P.load_exam_records, Q.LOAD_EXAM_RECORDS_SQL),
    ("coerce_numeric", P.coerce_numeric, Q.COERCE_NUMERIC_SQL),
    ("impute_median", P.impute_median, Q.IMPUTE_MEDIAN_SQL),
    ("impute_mode", P.impute_mode, Q.IMPUTE_MODE_SQL),
    ("drop_duplicates", P.drop_duplicates, Q.DROP_DUPLICATES_SQL),
    ("binarize_target", P.binarize_target, Q.BINARIZE_TARGET_SQL),
    ("select_features", P.select_features, Q.SELECT_FEATURES_SQL),
    ("iqr_cap", P.iqr_cap, Q.IQR_CAP_SQL),
    ("dummy_encode", P.dummy_encode, Q.DUMMY_ENCODE_SQL),
    ("standard_scale", P.standard_scale, Q.STANDARD_SCALE_SQL),
    ("clean_exam_table", P.clean_exam_table, Q.CLEAN_EXAM_TABLE_SQL),
    ("completeness_audit", P.completeness_audit, Q.COMPLETENESS_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaning_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_cleaning_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_csv_header_scan_matches_sql(spark, sf001):
    assert_same(P.csv_scan_header(spark, sf001), Q.CSV_SCAN_HEADER_SQL, sf001)

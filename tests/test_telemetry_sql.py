"""Request-log jobs against their reference SQL on the shipped tables and on the odd copy."""

import pytest

from oracle import assert_same
from riskline.plans import telemetry as P
from riskline.plans import telemetry_sql as Q

CASES = [
    ("load_request_log", P.load_request_log, Q.LOAD_REQUEST_LOG_SQL),
    ("request_count", P.request_count, Q.REQUEST_COUNT_SQL),
    ("latency_histogram", P.latency_histogram, Q.LATENCY_HISTOGRAM_SQL),
    ("request_rate", P.request_rate, Q.REQUEST_RATE_SQL),
    ("latency_quantile", P.latency_quantile, Q.LATENCY_QUANTILE_SQL),
    ("late_event_audit", P.late_event_audit, Q.LATE_EVENT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_telemetry_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_telemetry_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

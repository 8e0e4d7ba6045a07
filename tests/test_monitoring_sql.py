"""Site, calibration and error-rate jobs against reference SQL, also on the odd copy of the tables."""

import pytest

from oracle import assert_same, data_dir
from riskline.plans import evaluation, evaluation_sql, telemetry, telemetry_sql

JOBS = {
    "site_performance": (evaluation.site_performance, evaluation_sql.SITE_PERFORMANCE_SQL),
    "calibration_curve": (evaluation.calibration_curve, evaluation_sql.CALIBRATION_CURVE_SQL),
    "request_error_rate": (telemetry.request_error_rate, telemetry_sql.REQUEST_ERROR_RATE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, name, scale):
    job, sql = JOBS[name]
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))

"""Reference SQL (DuckDB dialect) for the request-log jobs."""

from riskline.operators.telemetry import LATENCY_BOUNDS, LATENCY_LABELS

_EVENTS = """
SELECT DISTINCT ON (event_id) event_id, ts, logged_ts, pod, client_id, method, endpoint,
       CAST(coalesce(http_status, 500) AS INTEGER) AS http_status, http_status IS NULL AS failed, latency_s
FROM request_log"""

LOAD_REQUEST_LOG_SQL = _EVENTS

REQUEST_COUNT_SQL = f"""
WITH e AS ({_EVENTS})
SELECT method, endpoint, http_status, count(*) AS requests FROM e GROUP BY method, endpoint, http_status
"""

_BOUNDS_VALUES = ", ".join(f"('{lbl}', CAST({b} AS DOUBLE))" for lbl, b in zip(LATENCY_LABELS, LATENCY_BOUNDS)) + ", ('+Inf', NULL)"

LATENCY_HISTOGRAM_SQL = f"""
WITH e AS ({_EVENTS}),
b(le, bound) AS (VALUES {_BOUNDS_VALUES}),
t AS (SELECT endpoint, sum(latency_s) AS latency_sum, count(*) AS latency_count FROM e GROUP BY endpoint)
SELECT e.endpoint, b.le, count(*) FILTER (WHERE b.bound IS NULL OR e.latency_s <= b.bound) AS bucket_count,
       any_value(t.latency_sum) AS latency_sum, any_value(t.latency_count) AS latency_count
FROM e JOIN t ON e.endpoint = t.endpoint, b
GROUP BY e.endpoint, b.le
"""

# Each request lies in the four windows that start at the 15-second marks in (ts - 60 s, ts].
_WINDOWED = f"""
SELECT make_timestamp((epoch_us(ts) // 15000000 - k) * 15000000) AS window_start, e.*
FROM ({_EVENTS}) e, (VALUES (0), (1), (2), (3)) w(k)"""

REQUEST_RATE_SQL = f"""
WITH w AS ({_WINDOWED})
SELECT window_start, method, endpoint, http_status, count(*) AS requests, count(*) / 60.0 AS rate
FROM w GROUP BY window_start, method, endpoint, http_status
"""


def _p95(q: float = 0.95) -> str:
    parts = []
    for i, b in enumerate(LATENCY_BOUNDS):
        lo = 0.0 if i == 0 else LATENCY_BOUNDS[i - 1]
        c_lo = "0" if i == 0 else f"c{i - 1}"
        r = f"CAST({q} AS DOUBLE) * requests"
        lo_d, b_d = f"CAST({lo} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        parts.append(f"WHEN c{i} >= {r} THEN {lo_d} + ({b_d} - {lo_d}) * ({r} - {c_lo}) / (c{i} - {c_lo})")
    return "CASE " + " ".join(parts) + f" ELSE CAST({LATENCY_BOUNDS[-1]} AS DOUBLE) END"


LATENCY_QUANTILE_SQL = f"""
WITH w AS ({_WINDOWED}),
c AS (
  SELECT window_start, endpoint, count(*) AS requests,
    {", ".join(f"count(*) FILTER (WHERE latency_s <= CAST({b} AS DOUBLE)) AS c{i}" for i, b in enumerate(LATENCY_BOUNDS))}
  FROM w GROUP BY window_start, endpoint)
SELECT window_start, endpoint, requests, {_p95()} AS p95_latency_s FROM c
"""

LATE_EVENT_AUDIT_SQL = f"""
WITH e AS ({_EVENTS}),
m AS (
  SELECT endpoint, epoch_us(ts) AS t,
    max(epoch_us(ts)) OVER (ORDER BY epoch_us(logged_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000 AS wm
  FROM e)
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE t < wm) AS late_requests,
       max(CASE WHEN t < wm THEN (wm - t) / 1e6 END) AS max_lateness_s
FROM m GROUP BY endpoint
"""

# The streaming dashboard panel equals this batch result over the whole log.
REQUEST_MONITOR_SQL = f"""
WITH q AS ({LATENCY_QUANTILE_SQL})
SELECT window_start, endpoint, requests, requests / 60.0 AS rate, p95_latency_s FROM q
"""

REQUEST_ERROR_RATE_SQL = """
WITH once AS (
  SELECT event_id, any_value(ts) AS ts, any_value(endpoint) AS endpoint, coalesce(any_value(http_status), 500) AS status
  FROM request_log GROUP BY event_id
), placed AS (
  SELECT time_bucket(INTERVAL 15 SECONDS, ts, TIMESTAMP '1970-01-01') - back * INTERVAL 15 SECONDS AS window_start, endpoint, status
  FROM once, range(4) AS r(back)
)
SELECT window_start, endpoint, count(*) AS requests, avg((status BETWEEN 400 AND 499)::INT) AS client_error_share,
  avg((status BETWEEN 500 AND 599)::INT) AS server_error_share, avg((status BETWEEN 400 AND 599)::INT) AS error_rate
FROM placed GROUP BY ALL
"""

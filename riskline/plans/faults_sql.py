"""Reference SQL (DuckDB dialect) for the reports on faulty data."""

from riskline.plans.exam_sql import TYPED_EXAMS_SQL
from riskline.plans.scoring_sql import VALIDATE_RECORDS_SQL
from riskline.schema import CODES, MEASUREMENTS

_CELLS = ", ".join(MEASUREMENTS)
_MISSING = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in MEASUREMENTS)
_UNKNOWN = " + ".join(f"CAST(coalesce({c} NOT IN ({', '.join(map(str, codes))}), false) AS INTEGER)" for c, codes in CODES.items())

SITE_DATA_QUALITY_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}),
c AS (
  SELECT site_code, bad_cells, {_MISSING} AS missing, {_UNKNOWN} AS unknown,
    record_id > min(record_id) OVER (PARTITION BY {_CELLS}, target) AS again,
    count(*) OVER (PARTITION BY {_CELLS}) > count(*) OVER (PARTITION BY {_CELLS}, target) AS differs
  FROM typed)
SELECT site_code, count(*) AS records, sum(missing) AS missing_cells, sum(bad_cells) AS unreadable_cells, sum(unknown) AS unknown_codes,
  count(*) FILTER (WHERE again) AS reentered, count(*) FILTER (WHERE differs) AS conflicting,
  count(*) FILTER (WHERE bad_cells > 0 OR unknown > 0 OR again OR differs) AS faulty
FROM c GROUP BY site_code
"""

CLIENT_FAILURES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) client_id, coalesce(http_status, 500) AS status FROM request_log),
checked AS ({VALIDATE_RECORDS_SQL}),
r AS (SELECT client_id, reason FROM checked JOIN (SELECT DISTINCT request_id, client_id FROM score_requests) USING (request_id)),
top AS (
  SELECT DISTINCT ON (client_id) client_id, reason
  FROM (SELECT client_id, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL) ORDER BY client_id, n DESC, reason),
a AS (
  SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors FROM e GROUP BY client_id),
b AS (SELECT client_id, count(*) AS records, count(reason) AS rejected FROM r GROUP BY client_id)
SELECT client_id, coalesce(requests, 0) AS requests, coalesce(client_errors, 0) AS client_errors, coalesce(server_errors, 0) AS server_errors,
  coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected, top.reason AS top_reason
FROM a FULL JOIN b USING (client_id) LEFT JOIN top USING (client_id)
"""

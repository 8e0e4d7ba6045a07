"""Reference SQL (DuckDB dialect) for request parsing and stored-model scoring."""

from riskline.plans.exam_sql import TYPED_EXAMS_SQL, _num
from riskline.schema import MEASUREMENTS

_KEYS = "[" + ", ".join(f"'{c}'" for c in MEASUREMENTS) + "]"

# One row per record of each distinct request: rec is the record's JSON, or null
# with bad = true for bodies that are not an object or an array of objects.
_RECORDS = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, payload FROM score_requests),
b AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS t FROM r),
a AS (SELECT request_id, client_id, json_extract(payload, '$[*]') AS arr FROM b WHERE t = 'ARRAY'),
recs AS (
  SELECT request_id, client_id, 0 AS item, CAST(payload AS JSON) AS rec, false AS bad FROM b WHERE t = 'OBJECT'
  UNION ALL
  SELECT request_id, client_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item, unnest(arr) AS rec, false FROM a
  UNION ALL
  SELECT request_id, client_id, 0, NULL, true FROM b WHERE t IS NULL OR t NOT IN ('OBJECT', 'ARRAY')),
recs2 AS (
  SELECT request_id, client_id, item, CASE WHEN json_type(rec) = 'OBJECT' THEN rec END AS rec,
         bad OR json_type(rec) IS DISTINCT FROM 'OBJECT' AS bad
  FROM recs)"""


def _field(c: str) -> str:
    path = f"'$.\"{c}\"'"
    return (
        f"CASE WHEN json_type(rec, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract_string(rec, {path}) AS DOUBLE) "
        f"WHEN json_type(rec, {path}) = 'VARCHAR' THEN {_num(f'json_extract_string(rec, {path})')} END"
    )


RECORDS_SCAN_SQL = f"""
{_RECORDS}
SELECT request_id, item, {", ".join(f"{_field(c)} AS {c}" for c in MEASUREMENTS)},
       CAST(len(list_distinct(json_keys(rec))) AS INTEGER) AS key_count
FROM recs2 WHERE NOT bad
"""

_MISSING = f"list_filter({_KEYS}, lambda k: NOT list_contains(json_keys(rec), k))[1]"

VALIDATE_RECORDS_SQL = f"""
{_RECORDS}
SELECT request_id, item,
  NOT bad AND {_MISSING} IS NULL AS accepted,
  CASE WHEN bad THEN 422 WHEN {_MISSING} IS NOT NULL THEN 400 ELSE 200 END AS status,
  CASE WHEN bad THEN 'malformed' WHEN {_MISSING} IS NOT NULL THEN 'Missing field: ' || {_MISSING} END AS reason
FROM recs2
"""


def _x(alias: str) -> str:
    return "CASE t.column_name " + " ".join(f"WHEN '{c}' THEN {alias}.{c}" for c in MEASUREMENTS) + " END"


def _eta(alias: str) -> str:
    x = f"coalesce({_x(alias)}, t.fill_value)"
    return (
        "sum(CASE t.kind WHEN 'intercept' THEN t.weight "
        f"WHEN 'numeric' THEN coalesce(t.weight * ({x} - t.center) / nullif(t.spread, 0), 0) "
        f"WHEN 'level' THEN CASE WHEN {x} = t.level THEN t.weight ELSE 0 END END)"
    )


_SCORE = "1.0 / (1.0 + exp(-eta))"

BATCH_SCORE_EXAMS_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}),
t AS (SELECT DISTINCT * FROM model_terms WHERE model_version = 'lr-2026-03'),
e AS (SELECT r.record_id, t.model_version, {_eta("r")} AS eta FROM typed r, t GROUP BY r.record_id, t.model_version)
SELECT record_id, model_version, {_SCORE} AS score,
       CAST(CASE WHEN {_SCORE} > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       round_even(greatest({_SCORE}, 1 - {_SCORE}), 4) AS confidence
FROM e
"""

PREDICT_BATCH_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}),
t AS (SELECT DISTINCT * FROM model_terms),
e AS (SELECT r.record_id, t.model_version, {_eta("r")} AS eta FROM typed r, t GROUP BY r.record_id, t.model_version)
SELECT record_id, model_version, CAST(CASE WHEN {_SCORE} > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM e
"""

PREDICT_CONFIDENCE_SQL = f"""
WITH v AS ({VALIDATE_RECORDS_SQL}),
s AS ({RECORDS_SCAN_SQL}),
acc AS (SELECT s.* FROM s JOIN v USING (request_id, item) WHERE v.accepted),
t AS (SELECT DISTINCT * FROM model_terms WHERE model_version = 'lr-2026-03'),
e AS (SELECT q.request_id, q.item, {_eta("q")} AS eta FROM acc q, t GROUP BY q.request_id, q.item)
SELECT request_id, item, {_SCORE} AS score,
       CAST(CASE WHEN {_SCORE} > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       round_even(greatest({_SCORE}, 1 - {_SCORE}), 4) AS confidence
FROM e
"""

# The streaming scorer's final result equals this rule applied to the whole table.
SCORE_REQUEST_STREAM_SQL = f"""
WITH v AS ({VALIDATE_RECORDS_SQL}),
s AS ({RECORDS_SCAN_SQL}),
c AS (SELECT DISTINCT ON (request_id) request_id, client_id FROM score_requests),
acc AS (SELECT s.* FROM s JOIN v USING (request_id, item) WHERE v.accepted),
t AS (SELECT DISTINCT * FROM model_terms WHERE model_version = 'lr-2026-03'),
e AS (SELECT q.request_id, q.item, {_eta("q")} AS eta FROM acc q, t GROUP BY q.request_id, q.item)
SELECT v.request_id, v.item, c.client_id, v.accepted, v.reason,
       {_SCORE.replace("eta", "e.eta")} AS score,
       CAST(CASE WHEN e.eta IS NULL THEN NULL WHEN {_SCORE.replace("eta", "e.eta")} > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       round_even(greatest({_SCORE.replace("eta", "e.eta")}, 1 - {_SCORE.replace("eta", "e.eta")}), 4) AS confidence
FROM v JOIN c USING (request_id) LEFT JOIN e ON v.request_id = e.request_id AND v.item = e.item
"""

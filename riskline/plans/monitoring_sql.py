"""Reference SQL (DuckDB dialect) for the jobs that follow models in use."""

from riskline.plans.evaluation_sql import _auc, _counts, _metrics
from riskline.plans.scoring_sql import _SCORE, RECORDS_SCAN_SQL, VALIDATE_RECORDS_SQL, _eta

_BY = "day, model_version"

LIVE_PERFORMANCE_SQL = f"""
WITH v AS ({VALIDATE_RECORDS_SQL}),
s AS ({RECORDS_SCAN_SQL}),
acc AS (SELECT s.* FROM s JOIN v USING (request_id, item) WHERE v.accepted),
t AS (SELECT DISTINCT * FROM model_terms),
e AS (SELECT q.request_id, q.item, t.model_version, {_eta("q")} AS eta FROM acc q, t GROUP BY ALL),
sent AS (SELECT DISTINCT request_id, CAST(sent_ts AS DATE) AS day FROM score_requests),
d AS (SELECT DISTINCT ON (request_id, item) request_id, item, target FROM outcomes ORDER BY request_id, item, reported_ts DESC, outcome_id DESC),
every AS (
  SELECT day, model_version, CASE WHEN target > 0 THEN 1 WHEN target IS NOT NULL THEN 0 END AS label, {_SCORE} AS score,
    CASE WHEN {_SCORE} > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM e JOIN sent USING (request_id) LEFT JOIN d USING (request_id, item)),
scored_rows AS (SELECT * FROM every WHERE label IS NOT NULL),
n AS (SELECT {_BY}, count(*) AS scored, count(label) AS confirmed FROM every GROUP BY {_BY}),
c AS ({_counts("true", _BY)}),
m AS (SELECT {_BY}, {_metrics()} FROM c),
a AS ({_auc("true", _BY)})
SELECT {_BY}, scored, confirmed, accuracy, precision, recall, f1, roc_auc FROM n LEFT JOIN m USING ({_BY}) LEFT JOIN a USING ({_BY})
"""

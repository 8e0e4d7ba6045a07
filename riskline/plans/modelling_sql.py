"""Reference SQL (DuckDB dialect) for the seeded stratified split and folds.

Both engines compute the same md5 of ``'<seed>:<record_id>'``, so the exact
membership of every record can be checked."""

from riskline.plans.profiling_sql import _LABELLED

_QUOTAS = """
c AS (SELECT label, count(*) AS n FROM t GROUP BY label),
tot AS (SELECT sum(n) AS total, CAST(ceil(0.2 * sum(n)) AS BIGINT) AS n_test FROM c),
q AS (SELECT label, n, floor(n_test * n / total) AS fl, n_test * n / total - floor(n_test * n / total) AS rem FROM c, tot),
quota AS (
  SELECT label, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                            <= (SELECT n_test FROM tot) - (SELECT sum(fl) FROM q) THEN 1 ELSE 0 END AS quota
  FROM q)"""

STRATIFIED_SPLIT_SQL = f"""
WITH t AS ({_LABELLED}), {_QUOTAS},
r AS (SELECT record_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) - 1 AS rk FROM t)
SELECT record_id, r.label, CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota USING (label)
"""

STRATIFIED_KFOLD_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
tr AS (SELECT record_id, label FROM s WHERE split = 'train'),
c AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
o AS (SELECT label, coalesce(sum(n) OVER (ORDER BY CAST(label AS VARCHAR) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 5 AS off FROM c),
r AS (SELECT record_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:folds:' || CAST(record_id AS VARCHAR)), record_id) - 1 AS rk FROM tr)
SELECT record_id, r.label, CAST((rk + off) % 5 AS INTEGER) AS fold FROM r JOIN o USING (label)
"""

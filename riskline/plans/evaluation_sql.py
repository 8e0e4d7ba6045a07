"""Reference SQL (DuckDB dialect) for the evaluation jobs over ``scored_rows``."""


def _counts(where: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS rows,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM scored_rows WHERE {where} GROUP BY {keys}"""


def _metrics(alias: str = "c") -> str:
    return f"""
  CASE WHEN {alias}.rows = 0 THEN 0 ELSE ({alias}.tp + {alias}.tn) / {alias}.rows END AS accuracy,
  CASE WHEN {alias}.tp + {alias}.fp = 0 THEN 0 ELSE {alias}.tp / ({alias}.tp + {alias}.fp) END AS precision,
  CASE WHEN {alias}.tp + {alias}.fn = 0 THEN 0 ELSE {alias}.tp / ({alias}.tp + {alias}.fn) END AS recall,
  CASE WHEN 2 * {alias}.tp + {alias}.fp + {alias}.fn = 0 THEN 0 ELSE 2 * {alias}.tp / (2 * {alias}.tp + {alias}.fp + {alias}.fn) END AS f1"""


def _auc(where: str, keys: str) -> str:
    """keys, positives, negatives, roc_auc: pairs ordered correctly, ties half."""
    return f"""
WITH s AS (
  SELECT {keys}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored_rows WHERE {where} AND score IS NOT NULL GROUP BY {keys}, score),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s),
a AS (SELECT {keys}, sum(pos * (below + neg / 2.0)) AS credit FROM c GROUP BY {keys}),
g AS (
  SELECT {keys},
    count(*) FILTER (WHERE score IS NOT NULL AND label = 1) AS positives,
    count(*) FILTER (WHERE score IS NOT NULL AND label = 0) AS negatives
  FROM scored_rows WHERE {where} GROUP BY {keys})
SELECT g.*, CASE WHEN positives > 0 AND negatives > 0 THEN a.credit / (positives * negatives) END AS roc_auc
FROM g LEFT JOIN a ON {" AND ".join(f"g.{k.strip()} IS NOT DISTINCT FROM a.{k.strip()}" for k in keys.split(","))}"""


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_counts("true", "model_name, split")})
SELECT model_name, split, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM c
UNION ALL
SELECT model_name, split, 1 AS actual, fn AS predicted_0, tp AS predicted_1 FROM c
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({_counts("true", "model_name, split")})
SELECT model_name, split, rows, {_metrics()} FROM c
"""

ROC_AUC_SQL = _auc("true", "model_name, split")

EVALUATE_ON_TEST_SQL = f"""
WITH c AS ({_counts("split = 'test'", "model_name")}),
a AS ({_auc("split = 'test'", "model_name")})
SELECT c.model_name, tn, fp, fn, tp, {_metrics()}, a.roc_auc
FROM c LEFT JOIN a USING (model_name)
"""

CV_FOLD_METRICS_SQL = f"""
WITH c AS ({_counts("split = 'cv'", "model_name, fold")}),
a AS ({_auc("split = 'cv'", "model_name, fold")})
SELECT c.model_name, c.fold, rows, {_metrics()}, a.roc_auc
FROM c LEFT JOIN a ON c.model_name = a.model_name AND c.fold IS NOT DISTINCT FROM a.fold
"""

CV_SUMMARY_SQL = f"""
WITH f AS ({CV_FOLD_METRICS_SQL}),
l AS (
  SELECT model_name, 'accuracy' AS metric, accuracy AS value FROM f UNION ALL
  SELECT model_name, 'precision', precision FROM f UNION ALL
  SELECT model_name, 'recall', recall FROM f UNION ALL
  SELECT model_name, 'f1', f1 FROM f UNION ALL
  SELECT model_name, 'roc_auc', roc_auc FROM f)
SELECT model_name, metric, avg(value) AS mean, stddev_pop(value) AS std, count(value) AS folds
FROM l GROUP BY model_name, metric
"""

_POSITION = """
  CAST(CASE model_name
    WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2 WHEN 'random_forest_tuned' THEN 3
    WHEN 'linear_margin' THEN 4 WHEN 'constant_baseline' THEN 5
    ELSE 5 + dense_rank() OVER (ORDER BY CASE WHEN model_name NOT IN
      ('logistic_regression', 'random_forest', 'random_forest_tuned', 'linear_margin', 'constant_baseline')
      THEN model_name END NULLS LAST) END AS INTEGER)"""

COMPARE_MODELS_SQL = f"""
WITH e AS ({EVALUATE_ON_TEST_SQL})
SELECT model_name, {_POSITION} AS position, accuracy, precision, recall, f1, roc_auc FROM e
"""

SELECT_BEST_MODEL_SQL = f"""
WITH m AS ({COMPARE_MODELS_SQL})
SELECT model_name, position, roc_auc FROM m WHERE roc_auc IS NOT NULL
ORDER BY roc_auc DESC, position LIMIT 1
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_counts("split = 'test'", "model_name")}),
p AS (
  SELECT model_name, rows, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN rows = 0 THEN 0 ELSE (tp + tn) / rows END AS acc
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM p)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
SELECT model_name, '1', p1, r1, f1, s1 FROM f UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, acc, rows FROM f UNION ALL
SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows FROM f UNION ALL
SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / rows, (r0 * s0 + r1 * s1) / rows, (f0 * s0 + f1 * s1) / rows, rows FROM f
"""

_TEST_SCORES = """
s AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored_rows WHERE split = 'test' AND score IS NOT NULL GROUP BY model_name, score),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY model_name)"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_TEST_SCORES}
SELECT c.model_name, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P ELSE 1.0 END AS recall
FROM c JOIN t USING (model_name)
UNION ALL
SELECT model_name, NULL, 1.0, 0.0 FROM t
"""

ROC_CURVE_SQL = f"""
WITH {_TEST_SCORES},
l AS (
  SELECT *, lag(tp) OVER o AS tp_p, lead(tp) OVER o AS tp_n, lag(fp) OVER o AS fp_p, lead(fp) OVER o AS fp_n
  FROM c WINDOW o AS (PARTITION BY model_name ORDER BY score DESC)),
k AS (
  SELECT * FROM l
  WHERE NOT (tp_p IS NOT NULL AND tp_n IS NOT NULL AND tp_n - 2 * tp + tp_p = 0 AND fp_n - 2 * fp + fp_p = 0))
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT k.model_name, CAST(row_number() OVER (PARTITION BY k.model_name ORDER BY score DESC) AS INTEGER),
       score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM k JOIN t USING (model_name)
"""

CALIBRATION_CURVE_SQL = """
WITH held AS (SELECT model_name, label, score FROM scored_rows WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score))
SELECT model_name, len(list_filter([0.1::DOUBLE, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e <= score))::INT AS bin,
  count(*) AS scored, avg(score) AS mean_score, avg((label = 1)::INT) AS positive_share
FROM held WHERE model_name NOT IN (SELECT model_name FROM held WHERE score < 0 OR score > 1)
GROUP BY ALL
"""

SITE_PERFORMANCE_SQL = """
WITH sites AS (SELECT record_id, any_value(nullif(lower(trim(site_code)), '')) AS site_code FROM exam_records GROUP BY record_id),
held AS (
  SELECT site_code, model_name, label, prediction, score FROM scored_rows LEFT JOIN sites USING (record_id) WHERE split = 'test'
), counts AS (
  SELECT site_code, model_name, count(*) AS test_rows, sum(label) AS positives,
    sum((label = 1 AND prediction = 1)::INT) AS tp, sum((label = 0 AND prediction = 1)::INT) AS fp, avg((label = prediction)::INT) AS accuracy
  FROM held GROUP BY ALL
), auc AS (
  SELECT a.site_code, a.model_name, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS roc_auc
  FROM held a JOIN held b ON a.model_name = b.model_name AND a.site_code IS NOT DISTINCT FROM b.site_code
  WHERE a.label = 1 AND b.label = 0 AND a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY ALL
)
SELECT c.site_code, c.model_name, test_rows, positives, accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(2 * tp / nullif(tp + fp + positives, 0), 0) AS f1, roc_auc
FROM counts c LEFT JOIN auc a ON a.model_name = c.model_name AND a.site_code IS NOT DISTINCT FROM c.site_code
"""

_SCORED = "score IS NOT NULL AND NOT isnan(score)"

CHOOSE_THRESHOLD_SQL = f"""
WITH cv AS (SELECT model_name, label, score FROM scored_rows WHERE split = 'cv' AND {_SCORED}),
p AS (
  SELECT model_name, score, count(*) OVER (PARTITION BY model_name ORDER BY score DESC) / count(*) OVER (PARTITION BY model_name) AS recall
  FROM cv WHERE label = 1),
t AS (SELECT model_name, max(score) AS threshold, min(recall) AS cv_recall FROM p WHERE recall >= 0.95 GROUP BY model_name),
c AS (
  SELECT model_name, count(*) AS rows,
    count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn, count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn, count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp
  FROM scored_rows JOIN t USING (model_name) WHERE split = 'test' AND {_SCORED} GROUP BY model_name),
m AS (SELECT c.*, {_metrics()} FROM c)
SELECT model_name, threshold, cv_recall, coalesce(rows, 0) AS test_rows, coalesce(tp + fp, 0) AS flagged, accuracy, precision, recall
FROM t LEFT JOIN m USING (model_name)
"""

# Compares every positive with every negative.
MODEL_DIFFERENCE_SQL = f"""
WITH s AS (
  SELECT model_name, record_id, min(label) AS label, min(score) AS score FROM scored_rows
  WHERE split = 'test' AND {_SCORED} GROUP BY model_name, record_id HAVING count(*) = 1),
names AS (SELECT DISTINCT model_name FROM scored_rows WHERE split = 'test' AND {_SCORED}),
r AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.record_id, a.label, a.score AS x, b.score AS y
  FROM s a JOIN s b ON a.record_id = b.record_id AND a.label = b.label AND a.model_name < b.model_name),
won AS (
  SELECT model_a, model_b, p.record_id AS pos, n.record_id AS neg,
    CASE WHEN p.x > n.x THEN 1 WHEN p.x = n.x THEN 0.5 ELSE 0 END::DOUBLE AS a, CASE WHEN p.y > n.y THEN 1 WHEN p.y = n.y THEN 0.5 ELSE 0 END::DOUBLE AS b
  FROM r p JOIN r n USING (model_a, model_b) WHERE p.label = 1 AND n.label = 0),
pos AS (SELECT model_a, model_b, avg(a) AS a, avg(b) AS b FROM won GROUP BY model_a, model_b, pos),
neg AS (SELECT model_a, model_b, avg(a) AS a, avg(b) AS b FROM won GROUP BY model_a, model_b, neg),
p AS (SELECT model_a, model_b, count(*) AS positives, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(a - b) AS v FROM pos GROUP BY ALL),
n AS (SELECT model_a, model_b, count(*) AS negatives, var_samp(a - b) AS v FROM neg GROUP BY ALL),
c AS (SELECT model_a, model_b, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM r GROUP BY ALL),
t AS (SELECT model_a, model_b, auc_a, auc_b, sqrt(p.v / positives + n.v / negatives) AS std_error FROM p JOIN n USING (model_a, model_b) WHERE positives > 1 AND negatives > 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
  auc_a, auc_b, auc_a - auc_b AS difference, std_error, abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM names a JOIN names b ON a.model_name < b.model_name
LEFT JOIN c ON c.model_a = a.model_name AND c.model_b = b.model_name LEFT JOIN t ON t.model_a = a.model_name AND t.model_b = b.model_name
"""

"""Reference SQL (DuckDB dialect) for the exam-table profile."""

from riskline.plans.exam_sql import TYPED_EXAMS_SQL
from riskline.schema import CONTINUOUS, MEASUREMENTS, PAIR_COLUMNS

_MEAS = ", ".join(MEASUREMENTS)
_LABELLED = f"SELECT *, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label FROM ({TYPED_EXAMS_SQL})"


def _long(cols, keep=""):
    k = f"{keep}, " if keep else ""
    return " UNION ALL ".join(f"SELECT {k}'{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM t WHERE {c} IS NOT NULL" for c in cols)


PREVIEW_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL})
SELECT record_id, {_MEAS}, target FROM t ORDER BY record_id LIMIT 5
"""

_INFO_COLS = [("record_id", "bigint"), ("site_code", "string"), ("visit_ts", "timestamp")] + [(c, "double") for c in MEASUREMENTS] + [("target", "int")]

TABLE_INFO_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{ty}' AS data_type, count({c}) AS non_null, count(*) AS records, 17 AS columns FROM t"
    for c, ty in _INFO_COLS)}
"""

MISSING_REPORT_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL}),
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_percent FROM t"
    for c in ["site_code", *MEASUREMENTS, "target"])})
SELECT column_name, missing, missing_percent, CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank FROM m
"""

DESCRIBE_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM t"
    for c in [*MEASUREMENTS, "target"])}
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL})
SELECT target, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label, count(*) AS records,
       count(*) / sum(count(*)) OVER () AS share
FROM t GROUP BY target
"""

SITE_CLASS_BALANCE_SQL = f"""
WITH t AS ({_LABELLED})
SELECT site_code, count(*) AS records, sum(label) AS positives, sum(label) / count(*) AS positive_share
FROM t GROUP BY site_code
"""

HISTOGRAM_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL}),
l AS ({_long(CONTINUOUS)}),
s AS (
  SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY column_name),
w AS (
  SELECT *, CASE WHEN hi > lo THEN CAST(ceil((hi - lo) / CASE WHEN q3 - q1 > 0
              THEN least(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / (log2(n) + 1))
              ELSE (hi - lo) / (log2(n) + 1) END) AS INTEGER) ELSE 1 END AS bins
  FROM s),
g AS (SELECT column_name, lo, hi, bins, CAST(b AS INTEGER) AS bin FROM w, range(0, bins) r(b)),
c AS (
  SELECT l.column_name,
         CAST(CASE WHEN w.hi > w.lo THEN least(floor((l.value - w.lo) / ((w.hi - w.lo) / w.bins)), w.bins - 1) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS cnt
  FROM l JOIN w USING (column_name) GROUP BY 1, 2)
SELECT g.column_name, g.bin,
       CASE WHEN hi > lo THEN lo + bin * (hi - lo) / bins ELSE lo - 0.5 END AS lower,
       CASE WHEN hi = lo THEN hi + 0.5 WHEN bin = bins - 1 THEN hi ELSE lo + (bin + 1) * (hi - lo) / bins END AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)
"""

_CORR_COLS = [*MEASUREMENTS, "label"]

CORRELATION_MATRIX_SQL = f"""
WITH t AS ({_LABELLED})
{" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS rows, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM t"
    for a in _CORR_COLS for b in _CORR_COLS)}
"""

TARGET_CORRELATION_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a) AS INTEGER) AS rank
FROM m WHERE col_b = 'label'
"""


def _box(keep: str) -> str:
    k = f"{keep}, " if keep else ""
    return f"""
q AS (
  SELECT column_name, {k}quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY column_name{", " + keep if keep else ""}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.column_name, {"f." + keep + ", " if keep else ""}any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= lo_f) AS low_whisker, max(value) FILTER (WHERE value <= hi_f) AS high_whisker,
       count(*) FILTER (WHERE value < lo_f OR value > hi_f) AS outliers
FROM l JOIN f ON l.column_name = f.column_name {"AND l." + keep + " = f." + keep if keep else ""}
GROUP BY f.column_name{", f." + keep if keep else ""}"""


BOX_STATS_SQL = f"""
WITH t AS ({TYPED_EXAMS_SQL}), l AS ({_long(CONTINUOUS)}), {_box("")}
"""

BOX_STATS_BY_CLASS_SQL = f"""
WITH t AS ({_LABELLED}), l AS ({_long(CONTINUOUS, "label")}), {_box("label")}
"""

_PAIRS = [(PAIR_COLUMNS[j], PAIR_COLUMNS[i]) for j in range(len(PAIR_COLUMNS)) for i in range(j)]


def _bin(c: str) -> str:
    return (
        f"CAST(CASE WHEN {c}_hi > {c}_lo THEN least(floor(({c} - {c}_lo) / (({c}_hi - {c}_lo) / 20)), 19) "
        f"ELSE 0 END AS INTEGER)"
    )


PAIR_DENSITY_SQL = f"""
WITH t AS ({_LABELLED}),
s AS (SELECT {", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in PAIR_COLUMNS)} FROM t),
b AS (SELECT label, {", ".join(f"{_bin(c)} AS {c}" for c in PAIR_COLUMNS)} FROM t, s)
{" UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, label, {x} AS x_bin, {y} AS y_bin, count(*) AS count "
    f"FROM b WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY label, {x}, {y}"
    for x, y in _PAIRS)}
"""

KDE_SQL = f"""
WITH t AS ({_LABELLED}),
l AS ({_long(CONTINUOUS, "label")}),
vc AS (
  SELECT column_name, 'all' AS label_group, value, count(*) AS cnt FROM l GROUP BY column_name, value
  UNION ALL
  SELECT column_name, CAST(label AS VARCHAR), value, count(*) FROM l GROUP BY column_name, label, value),
st AS (
  SELECT column_name, 'all' AS label_group, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name
  UNION ALL
  SELECT column_name, CAST(label AS VARCHAR), count(*), stddev_samp(value), min(value), max(value) FROM l GROUP BY column_name, label),
p AS (
  SELECT st.*, s * pow(n, -0.2) AS bw, n / (SELECT count(*) FROM l l2 WHERE l2.column_name = st.column_name) AS frac FROM st),
g AS (
  SELECT column_name, label_group, n, bw, CASE WHEN label_group = 'all' THEN 1.0 ELSE frac END AS share,
         CASE WHEN label_group = 'all' THEN lo ELSE lo - 3 * bw END AS g0,
         CASE WHEN label_group = 'all' THEN hi ELSE hi + 3 * bw END AS g1
  FROM p),
pts AS (SELECT g.*, CAST(k AS INTEGER) AS point, g0 + k * (g1 - g0) / 199.0 AS x FROM g, range(0, 200) r(k))
SELECT pts.column_name, pts.label_group, point, x,
       CASE WHEN bw > 0 THEN sum(cnt * exp(-0.5 * ((x - value) / bw) * ((x - value) / bw))) / (n * bw * sqrt(2 * pi())) * share END AS density
FROM pts JOIN vc USING (column_name, label_group)
GROUP BY pts.column_name, pts.label_group, point, x, n, bw, share
"""

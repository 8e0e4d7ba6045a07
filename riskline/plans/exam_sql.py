"""Reference SQL (DuckDB dialect) for the exam-table jobs.

Each constant states, over the raw ``exam_records`` table, what one job
returns; the tests run it in DuckDB and compare it with the Spark job.
"""

from riskline.schema import CONTINUOUS, MEASUREMENTS

# White space trimmed from raw cells: space, tab, newline, vertical tab, form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DECIMAL_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, {_WS}), {_DECIMAL_RE}) THEN CAST(trim({c}, {_WS}) AS DOUBLE) END"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, {_WS}) = '' OR trim({c}, {_WS}) = '?')"


_MEAS = ", ".join(MEASUREMENTS)

# One typed row per record_id.
TYPED_EXAMS_SQL = f"""
SELECT DISTINCT ON (record_id)
  record_id, lower(trim(site_code, {_WS})) AS site_code, visit_ts,
  {", ".join(f"{_num(c)} AS {c}" for c in MEASUREMENTS)},
  CAST(target AS INTEGER) AS target,
  CAST({" + ".join(f"CASE WHEN NOT {_missing(c)} AND {_num(c)} IS NULL THEN 1 ELSE 0 END" for c in MEASUREMENTS)} AS INTEGER) AS bad_cells
FROM exam_records
"""

LOAD_EXAM_RECORDS_SQL = f"SELECT * FROM ({TYPED_EXAMS_SQL})"

COERCE_NUMERIC_SQL = f"""
WITH raw AS (SELECT DISTINCT ON (record_id) * FROM exam_records)
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS cells, count({_num(c)}) AS parsed, "
    f"count(*) FILTER (WHERE {_missing(c)}) AS missing_marks, "
    f"count(*) FILTER (WHERE NOT {_missing(c)} AND {_num(c)} IS NULL) AS failed FROM raw"
    for c in MEASUREMENTS)}
"""

IMPUTE_MEDIAN_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.5) AS fill_value, count(*) FILTER (WHERE {c} IS NULL) AS filled FROM typed"
    for c in MEASUREMENTS)}
"""

IMPUTE_MODE_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT {c} FROM typed WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_value, "
    f"(SELECT count(*) FROM typed WHERE {c} IS NULL) AS filled"
    for c in MEASUREMENTS)}
"""

DROP_DUPLICATES_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
SELECT min(record_id) AS record_id, count(*) AS copies, {_MEAS}, target
FROM typed GROUP BY {_MEAS}, target
"""

BINARIZE_TARGET_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
SELECT record_id, target, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label FROM typed
"""

SELECT_FEATURES_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
SELECT record_id, {_MEAS}, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label FROM typed
"""

IQR_CAP_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM typed WHERE {c} < q1 - 1.5 * (q3 - q1)) AS clipped_low, "
    f"(SELECT count(*) FROM typed WHERE {c} > q3 + 1.5 * (q3 - q1)) AS clipped_high "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM typed)"
    for c in CONTINUOUS)}
"""

# Dummy columns as present in the shipped tables: each level but the smallest.
_DUMMY_LEVELS = {"cp": [1, 2, 3, 4], "restecg": [1, 2], "slope": [1, 2, 3], "thal": [3, 6, 7]}
_DUMMIES = ", ".join(
    f"CASE WHEN {c} = {v} THEN 1 ELSE 0 END AS {c}_{v}" for c, lv in _DUMMY_LEVELS.items() for v in lv
)

DUMMY_ENCODE_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL})
SELECT record_id, {_DUMMIES} FROM typed
"""

STANDARD_SCALE_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}),
m AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in CONTINUOUS)} FROM typed)
SELECT record_id, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_s = 0 THEN 0 ELSE ({c} - {c}_m) / {c}_s END AS {c}" for c in CONTINUOUS)}
FROM typed, m
"""

_CLEAN_KEEP = ["age", "sex", "trestbps", "chol", "fbs", "thalach", "exang", "oldpeak", "ca"]

CLEAN_EXAM_TABLE_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}),
fills AS (
  SELECT quantile_cont(ca, 0.5) AS ca_fill,
         (SELECT thal FROM typed WHERE thal IS NOT NULL GROUP BY thal ORDER BY count(*) DESC, thal LIMIT 1) AS thal_fill
  FROM typed),
imputed AS (
  SELECT record_id, {", ".join(c for c in MEASUREMENTS if c not in ("ca", "thal"))},
         coalesce(ca, ca_fill) AS ca, coalesce(thal, thal_fill) AS thal, target
  FROM typed, fills),
kept AS (
  SELECT min(record_id) AS record_id, {_MEAS}, CASE WHEN target > 0 THEN 1 ELSE 0 END AS target
  FROM imputed GROUP BY {_MEAS}, target),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in CONTINUOUS)} FROM kept),
capped AS (
  SELECT record_id, sex, fbs, exang, ca, cp, restecg, slope, thal, target,
         {", ".join(
            f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, {c}_1 - 1.5 * ({c}_3 - {c}_1)), {c}_3 + 1.5 * ({c}_3 - {c}_1)) END AS {c}"
            for c in CONTINUOUS)}
  FROM kept, q),
m AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in CONTINUOUS)} FROM capped)
SELECT record_id,
  {", ".join(
      f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_s = 0 THEN 0 ELSE ({c} - {c}_m) / {c}_s END AS {c}" if c in CONTINUOUS else c
      for c in _CLEAN_KEEP)},
  target, {_DUMMIES}
FROM capped, m
"""

COMPLETENESS_AUDIT_SQL = f"""
WITH typed AS ({TYPED_EXAMS_SQL}), cleaned AS ({CLEAN_EXAM_TABLE_SQL})
SELECT (SELECT count(*) FROM exam_records) AS raw_rows,
       (SELECT count(DISTINCT record_id) FROM exam_records) AS records,
       14 AS columns,
       (SELECT sum({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in [*MEASUREMENTS, "target"])}) FROM typed) AS missing_cells,
       (SELECT count(*) FROM typed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*MEASUREMENTS, "target"])}) AS complete_records,
       (SELECT sum({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in [*_CLEAN_KEEP, "target"])}) FROM cleaned) AS cleaned_missing_cells
"""


# The cleaned table read back from headed CSV: the same rows and types.
CSV_SCAN_HEADER_SQL = f"""
WITH c AS ({CLEAN_EXAM_TABLE_SQL})
SELECT record_id, {", ".join(_CLEAN_KEEP)},
       target, {", ".join(f"{c}_{v}" for c, lv in _DUMMY_LEVELS.items() for v in lv)}
FROM c
"""

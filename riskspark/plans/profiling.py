"""Data-quality jobs over the encounter (cohort) table.

The cohort is read as stored, repeated rows included: profiling describes the
table that arrived, not a cleaned copy.  The SQL constants state the same
results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions import clinical
from riskspark.operators import profile
from riskspark.session import run_folder
from riskspark.sources.tables import read_table


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and rates of every cohort column."""
    return profile.missing_summary(_cohort(spark, data_dir))


def variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage type, distinct count and inferred kind of every cohort column."""
    return profile.variable_types(_cohort(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric cohort column."""
    return profile.numeric_summary(_cohort(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category frequencies of string and low-cardinality cohort columns."""
    return profile.categorical_summary(_cohort(spark, data_dir))


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of the outcome."""
    return profile.outcome_summary(_cohort(spark, data_dir))


def missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with more than 15% missing values."""
    return profile.missing_alerts(profile.missing_summary(_cohort(spark, data_dir)))


def outcome_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and warnings about the outcome column."""
    return profile.outcome_alerts(_cohort(spark, data_dir))


def range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with values outside plausible clinical ranges."""
    return profile.range_alerts(_cohort(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline facts of the cohort."""
    return profile.cohort_summary(_cohort(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of every numeric cohort column."""
    return profile.approx_quantiles(_cohort(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row counts of the patient store, the cohort and the prediction log."""
    return profile.table_row_counts({
        "patients": read_table(spark, data_dir, "patients"),
        "cohort": _cohort(spark, data_dir),
        "prediction_log": read_table(spark, data_dir, "prediction_log"),
    })


def cohort_quality_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the cohort and return its alerts; writes the five profile tables,
    the alerts and the warning/error counts under ``out_dir``."""
    df = _cohort(spark, data_dir)
    out = out_dir or run_folder(spark, "quality_check")
    summary = profile.missing_summary(df)
    summary.write.mode("overwrite").parquet(f"{out}/missing_summary")
    summary = spark.read.parquet(f"{out}/missing_summary")
    types = profile.variable_types(df)
    types.write.mode("overwrite").parquet(f"{out}/variable_types")
    types = spark.read.parquet(f"{out}/variable_types")
    profile.numeric_summary(df).write.mode("overwrite").parquet(f"{out}/numeric_summary")
    profile.categorical_summary(df, profile.categorical_columns(df, types)) \
        .write.mode("overwrite").parquet(f"{out}/categorical_summary")
    profile.outcome_summary(df).write.mode("overwrite").parquet(f"{out}/outcome_summary")
    alerts = profile.quality_alerts(df, summary=summary)
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    profile.alert_counts(alerts).write.mode("overwrite").parquet(f"{out}/alert_counts")
    return alerts


# ------------------------------------------------------------------ SQL statements
# The cohort's columns in stored order, used to spell the per-column SQL.
COHORT_COLUMNS = [
    ("encounter_id", "bigint"), ("study_patient_code", "string"), ("encounter_code", "string"),
    ("age", "double"), ("sex", "string"), ("bmi", "double"), ("admission_type", "string"),
    *[(f, "int") for f in clinical.FLAGS], *[(m, "double") for m in clinical.MEASUREMENTS],
    ("shock_index", "double"), ("vasopressor_used", "int"), ("mechanical_ventilation", "int"),
    ("poor_outcome_probability_demo", "double"), ("poor_outcome", "int"),
    ("admission_time", "timestamp"), ("recorded_at", "timestamp"),
]
_NUMERIC = [(c, t) for c, t in COHORT_COLUMNS if t in ("bigint", "int", "double")]


def _missing(c, t):
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"


def _clean(c, t):
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if t == "double" else c


_MISSING_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS variable_name, {i} AS pos, count(*) FILTER (WHERE {_missing(c, t)}) AS missing_count, "
    f"count(*) AS n FROM cohort" for i, (c, t) in enumerate(COHORT_COLUMNS))

MISSING_SUMMARY_SQL = f"""
WITH m AS ({_MISSING_ROWS})
SELECT variable_name, missing_count, n - missing_count AS non_missing_count,
  CASE WHEN n > 0 THEN missing_count / n::DOUBLE ELSE 0.0 END AS missing_rate,
  row_number() OVER (ORDER BY CASE WHEN n > 0 THEN missing_count / n::DOUBLE ELSE 0.0 END DESC,
                     missing_count DESC, pos)::INTEGER AS rank
FROM m
"""

MISSING_ALERTS_SQL = f"""
WITH m AS ({_MISSING_ROWS}),
r AS (SELECT variable_name, CASE WHEN n > 0 THEN missing_count / n::DOUBLE ELSE 0.0 END AS missing_rate FROM m)
SELECT variable_name, 'WARNING' AS alert_level, missing_rate, 'high missing rate' AS message
FROM r WHERE round(missing_rate, 4) > 0.15
"""

VARIABLE_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS variable_name, '{t}' AS storage_type, "
    f"count(DISTINCT {_clean(c, t)})::BIGINT AS unique_count, "
    + (f"CASE WHEN count(DISTINCT {_clean(c, t)}) = 2 THEN 'binary_numeric' ELSE 'numeric' END"
       if t in ("bigint", "int", "double") else "'categorical_or_text'")
    + " AS inferred_type FROM cohort" for c, t in COHORT_COLUMNS)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS variable_name, count({_clean(c, t)}) AS count, avg({_clean(c, t)}) AS mean, "
    f"stddev_samp({_clean(c, t)}) AS std, min({_clean(c, t)})::DOUBLE AS min, "
    f"quantile_cont({_clean(c, t)}, 0.25)::DOUBLE AS q1, quantile_cont({_clean(c, t)}, 0.5)::DOUBLE AS median, "
    f"quantile_cont({_clean(c, t)}, 0.75)::DOUBLE AS q3, max({_clean(c, t)})::DOUBLE AS max FROM cohort"
    for c, t in _NUMERIC)

_CATEGORY_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS variable_name, CASE WHEN {_missing(c, t)} THEN 'MISSING' ELSE {c}::VARCHAR END AS category, "
    f"(SELECT count(DISTINCT {_clean(c, t)}) FROM cohort) AS k, {'TRUE' if t == 'string' else 'FALSE'} AS is_text "
    f"FROM cohort" for c, t in COHORT_COLUMNS)

CATEGORICAL_SUMMARY_SQL = f"""
WITH l AS ({_CATEGORY_ROWS})
SELECT variable_name, category, count(*) AS count, count(*) / (SELECT count(*) FROM cohort)::DOUBLE AS proportion
FROM l WHERE is_text OR k <= 20 GROUP BY variable_name, category
"""

OUTCOME_SUMMARY_SQL = """
SELECT 'poor_outcome' AS target_column, 'ok' AS status, poor_outcome AS class_label, count(*) AS count,
  count(*) / (SELECT count(*) FROM cohort)::DOUBLE AS proportion
FROM cohort GROUP BY poor_outcome
"""

OUTCOME_ALERTS_SQL = """
WITH c AS (SELECT poor_outcome, count(*) AS k FROM cohort WHERE poor_outcome IS NOT NULL GROUP BY 1),
f AS (SELECT (SELECT count(*) FROM cohort) AS n, count(*) AS classes, min(k) AS mn, sum(k) AS labelled FROM c),
s AS (SELECT *, CASE WHEN labelled > 0 THEN mn / labelled::DOUBLE END AS share FROM f)
SELECT 'empty_dataset' AS check_name, 'ERROR' AS alert_level, share AS min_class_share FROM s WHERE n = 0
UNION ALL SELECT 'single_class', 'ERROR', share FROM s WHERE classes < 2
UNION ALL SELECT 'rare_class', 'WARNING', share FROM s WHERE classes >= 2 AND share < 0.05
"""

_RANGE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS variable_name, count(*) FILTER (WHERE NOT {_missing(c, 'double')} "
    f"AND ({c} < {lo} OR {c} > {hi})) AS out_of_range_count, {float(lo)}::DOUBLE AS lower_bound, "
    f"{float(hi)}::DOUBLE AS upper_bound FROM cohort"
    for c, (lo, hi) in clinical.PLAUSIBLE_RANGES.items())

RANGE_ALERTS_SQL = f"""
SELECT variable_name, out_of_range_count, lower_bound, upper_bound, 'WARNING' AS alert_level
FROM ({_RANGE_ROWS}) WHERE out_of_range_count > 0
"""

COHORT_SUMMARY_SQL = f"""
WITH m AS ({_MISSING_ROWS})
SELECT 'n_rows' AS item, count(*)::DOUBLE AS value FROM cohort
UNION ALL SELECT 'n_columns', {len(COHORT_COLUMNS)}.0
UNION ALL SELECT 'outcome_rate', avg(poor_outcome::DOUBLE) FROM cohort
UNION ALL SELECT 'max_missing_rate', max(CASE WHEN n > 0 THEN missing_count / n::DOUBLE ELSE 0 END) FROM m
UNION ALL SELECT 'mean_age', avg({_clean('age', 'double')}) FROM cohort
UNION ALL SELECT 'mean_lactate', avg({_clean('lactate', 'double')}) FROM cohort
UNION ALL SELECT 'mean_shock_index', avg({_clean('shock_index', 'double')}) FROM cohort
"""

_LEAKAGE = [c for c, _ in COHORT_COLUMNS if any(p in c.lower() for p in clinical.LEAKAGE_NAME_PATTERNS)]

COHORT_QUALITY_CHECK_SQL = f"""
WITH a AS (
  SELECT 'missing' AS alert_type, alert_level, variable_name, 'x' AS message FROM ({MISSING_ALERTS_SQL})
  UNION ALL SELECT 'outcome', alert_level, 'poor_outcome', 'x' FROM ({OUTCOME_ALERTS_SQL})
  UNION ALL SELECT 'range', alert_level, variable_name, 'x' FROM ({RANGE_ALERTS_SQL})
  UNION ALL SELECT 'leakage', 'WARNING', c, 'x' FROM (VALUES {", ".join(f"('{c}')" for c in _LEAKAGE)}) AS t(c))
SELECT alert_type, alert_level, variable_name FROM a
UNION ALL SELECT 'none', 'INFO', NULL WHERE (SELECT count(*) FROM a) = 0
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
UNION ALL SELECT 'cohort', count(*) FROM cohort
UNION ALL SELECT 'prediction_log', count(*) FROM prediction_log
"""

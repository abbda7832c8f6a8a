"""Jobs that watch models in use: outcomes of served predictions, patient subgroups, drifting
inputs, alarm thresholds and logged training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.categories import canonical_for
from riskspark.functions.clinical import NUMERIC_FEATURES
from riskspark.functions.core import nan_to_null, safe_ratio, utc_day
from riskspark.operators import evaluation as ev
from riskspark.operators.features import load_feature_specs
from riskspark.plans.scoring import PROCESSED_FEATURES_SQL, distinct_encounters
from riskspark.plans.store import TRAINING_RUNS_SUMMARY_SQL, training_runs_summary
from riskspark.sources.tables import read_table


def served_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each served model version against the outcomes observed since.

    The latest valid prediction of each encounter counts; encounters without a known
    outcome are only counted.
    """
    by = ["model_name", "model_version"]
    p = F.col("predicted_probability")
    latest = read_table(spark, data_dir, "prediction_log").where((F.col("prediction_task") == "poor_outcome") & p.between(0, 1)).groupBy(
        *by, "encounter_id").agg(F.max_by(p, F.struct("prediction_time", "prediction_id")).alias("predicted_probability"))
    outcomes = distinct_encounters(spark, data_dir).select("encounter_id", F.col("poor_outcome").alias("true_label"))
    joined = latest.join(outcomes, "encounter_id", "left")
    known = joined.groupBy(*by).agg(F.count("true_label").alias("n_encounters"), F.count_if(F.isnull("true_label")).alias("n_without_outcome"))
    measured = ev.performance(joined.where("true_label is not null"), by)
    return known.join(measured, by, "left").select(
        *by, "n_encounters", "n_without_outcome", F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"), "mean_probability",
        (F.col("n_positive") / F.col("n_samples")).alias("observed_rate"), "brier_score", "auc", "sensitivity", "specificity")


def subgroup_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each model and split for every sex and admission type."""
    predictions = ev.distinct_predictions(read_table(spark, data_dir, "predictions"))
    groups = F.array(*[F.struct(F.lit(c).alias("subgroup"), F.coalesce(canonical_for(c, F.col(c)), F.lit("unknown")).alias("category"))
                       for c in ("sex", "admission_type")])
    patients = distinct_encounters(spark, data_dir).select(F.col("encounter_id").alias("row_id"), "sex", "admission_type")
    rows = predictions.join(patients, "row_id", "left").select("model_key", "split", ev.Y, ev.P, F.inline(groups))
    return ev.performance(rows, ["model_key", "split", "subgroup", "category"])


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of admission: how far each numeric input's mean lies from the fitted centre, in
    fitted deviations, and how often it is missing."""
    specs = [s for s in load_feature_specs(read_table(spark, data_dir, "feature_transforms")) if s.kind == "numeric"]
    month = F.trunc(utc_day(F.col("admission_time")), "month").alias("month")
    values = [nan_to_null(F.col(s.source).cast("double")) for s in specs]
    monthly = distinct_encounters(spark, data_dir).groupBy(month).agg(
        F.count("*").alias("n_encounters"), *[F.count(v).alias(f"n{s.index}") for s, v in zip(specs, values)],
        *[F.avg(v).alias(f"mean{s.index}") for s, v in zip(specs, values)])
    items = [F.struct(F.lit(s.name).alias("feature_name"), "n_encounters",
                      (1 - F.col(f"n{s.index}") / F.col("n_encounters")).alias("missing_rate"),
                      F.try_divide(F.col(f"mean{s.index}") - s.center, F.lit(s.scale)).alias("mean_shift")) for s in specs]
    return monthly.select("month", F.inline(F.array(*items)))


def alarm_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the threshold with the largest sensitivity plus specificity on validation rows, the highest
    of equals, and what it finds on every split beside 0.5."""
    rows = ev.distinct_predictions(read_table(spark, data_dir, "predictions")).where(~F.isnan(ev.P))
    hist = ev.score_histogram(rows)
    cum = ev.descending_cumulative(hist.where("split = 'validation'"), ev.BY)
    # the sum of both shares over a common denominator, in whole numbers
    tp, tn, positives, negatives = (c.cast("decimal(18,0)") for c in (
        F.col("cum_pos"), F.col("all_neg") - F.col("cum_neg"), F.greatest("all_pos", F.lit(1)), F.greatest("all_neg", F.lit(1))))
    chosen = cum.groupBy("model_key").agg(F.max(F.struct((tp * negatives + tn * positives).alias("sum"), "score")).alias("best")).select(
        "model_key", F.col("best.score").alias("threshold"))
    alarm, default = F.col("score") >= F.col("threshold"), F.col("score") >= 0.5

    def found(condition, column: str):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    pos, neg, total = F.sum("pos"), F.sum("neg"), F.sum("rows")
    at = [safe_ratio(found(alarm, "pos"), pos).alias("sensitivity"), safe_ratio(found(~alarm, "neg"), neg).alias("specificity"),
          safe_ratio(found(alarm, "pos"), found(alarm, "rows")).alias("precision"), safe_ratio(found(alarm, "rows"), total).alias("alarm_rate")]
    measured = hist.join(chosen, "model_key", "left").groupBy("model_key", "split", "threshold").agg(
        *at, safe_ratio(found(default, "pos"), pos).alias("default_sensitivity"),
        safe_ratio(found(~default, "neg"), neg).alias("default_specificity"))
    names = ("sensitivity", "specificity", "precision", "alarm_rate")
    return measured.withColumns({c: F.when(F.col("threshold").isNotNull(), F.col(c)) for c in names})


def training_runs_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """When runs of each activation function peak and stop, and how low their validation loss gets."""
    history = read_table(spark, data_dir, "training_history")
    activation = history.groupBy("run_id").agg(F.max_by("activation", F.struct("epoch", "logged_at")).alias("activation"))
    runs = training_runs_summary(history).join(activation, "run_id")
    return runs.groupBy("activation").agg(
        F.count("*").alias("n_runs"), F.count_if(F.isnull("best_epoch")).alias("n_without_best"),
        F.avg("best_epoch").alias("mean_best_epoch"), F.avg("stop_epoch").alias("mean_stop_epoch"),
        F.min("stop_epoch").alias("min_stop_epoch"), F.max("stop_epoch").alias("max_stop_epoch"),
        F.avg("best_val_loss").alias("mean_best_val_loss"), F.min("best_val_loss").alias("min_best_val_loss"),
        F.min(F.when(F.isnotnull("best_val_loss"), F.struct("best_val_loss", "run_id")))["run_id"].alias("best_run_id"))


def _performance_sql(rows: str, by: str) -> str:
    """Metrics of rows (y, p) in common table expressions named r and m."""
    return f"""r AS (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY p) + (count(*) OVER (PARTITION BY {by}, p) - 1) / 2 AS rk FROM {rows}),
m AS (SELECT {by}, count(*) AS n_samples, sum(y)::BIGINT AS n_positive, avg(p) AS mean_probability, avg((p - y) * (p - y)) AS brier_score,
  CASE WHEN sum(y) IN (0, count(*)) THEN 0.5 ELSE (sum(rk * y) - sum(y) * (sum(y) + 1) / 2) / (sum(y) * (count(*) - sum(y))) END AS auc,
  coalesce(avg((p >= 0.5)::INTEGER) FILTER (WHERE y = 1), 0) AS sensitivity,
  coalesce(avg((p < 0.5)::INTEGER) FILTER (WHERE y = 0), 0) AS specificity FROM r GROUP BY {by})"""


SERVED_MODEL_EVALUATION_SQL = f"""
WITH l AS (SELECT model_name, model_version, encounter_id, arg_max(predicted_probability, (prediction_time, prediction_id)) AS p
  FROM prediction_log WHERE prediction_task = 'poor_outcome' AND predicted_probability BETWEEN 0 AND 1 GROUP BY ALL),
o AS (SELECT encounter_id, any_value(poor_outcome) AS y FROM cohort GROUP BY encounter_id),
j AS (SELECT * FROM l LEFT JOIN o USING (encounter_id)), k AS (SELECT * FROM j WHERE y IS NOT NULL),
{_performance_sql('k', 'model_name, model_version')},
n AS (SELECT model_name, model_version, count(y) AS n_encounters, count(*) - count(y) AS n_without_outcome FROM j GROUP BY ALL)
SELECT model_name, model_version, n_encounters, n_without_outcome, coalesce(n_positive, 0) AS n_positive, mean_probability,
  n_positive / n_samples AS observed_rate, brier_score, auc, sensitivity, specificity FROM n LEFT JOIN m USING (model_name, model_version)
"""

SUBGROUP_PERFORMANCE_SQL = f"""
WITH {PROCESSED_FEATURES_SQL.strip()},
p AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT model_key, split, true_label AS y, predicted_probability AS p, 'sex' AS subgroup, coalesce(sex_c, 'unknown') AS category
  FROM p LEFT JOIN cc ON encounter_id = row_id UNION ALL
  SELECT model_key, split, true_label, predicted_probability, 'admission_type', coalesce(adm_c, 'unknown')
  FROM p LEFT JOIN cc ON encounter_id = row_id),
{_performance_sql('g', 'model_key, split, subgroup, category')}
SELECT * FROM m
"""

FEATURE_DRIFT_SQL = f"""
WITH {PROCESSED_FEATURES_SQL.strip()},
months AS (SELECT encounter_id, date_trunc('month', admission_time AT TIME ZONE 'UTC')::DATE AS month FROM c),
cells AS (UNPIVOT (SELECT encounter_id, {", ".join(f"coalesce({c}::DOUBLE, 'nan'::DOUBLE) AS {c}" for c in NUMERIC_FEATURES)} FROM c)
  ON COLUMNS(* EXCLUDE encounter_id) INTO NAME source_column VALUE v)
SELECT month, feature_name, count(*) AS n_encounters, avg(isnan(v)::INTEGER) AS missing_rate,
  (avg(v) FILTER (WHERE NOT isnan(v)) - any_value(center)) / nullif(any_value(scale), 0) AS mean_shift
FROM cells JOIN months USING (encounter_id) JOIN feature_transforms USING (source_column) WHERE kind = 'numeric' GROUP BY month, feature_name
"""

ALARM_THRESHOLD_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions WHERE NOT isnan(predicted_probability)),
v AS (SELECT model_key, predicted_probability AS s, true_label AS y FROM p WHERE split = 'validation'),
t AS (SELECT model_key, greatest(sum(y), 1) AS np, greatest(sum(1 - y), 1) AS nn FROM v GROUP BY model_key),
h AS (SELECT model_key, s, sum(y) AS pos, sum(1 - y) AS neg FROM v GROUP BY model_key, s),
u AS (SELECT model_key, s, sum(pos) OVER w AS tp, sum(neg) OVER (PARTITION BY model_key) - sum(neg) OVER w AS tn
  FROM h WINDOW w AS (PARTITION BY model_key ORDER BY s DESC)),
b AS (SELECT model_key, arg_max(s, (tp * nn + tn * np, s)) AS threshold FROM u JOIN t USING (model_key) GROUP BY model_key),
x AS (SELECT p.*, threshold, predicted_probability >= threshold AS a, predicted_probability >= 0.5 AS d FROM p LEFT JOIN b USING (model_key))
SELECT model_key, split, threshold,
  CASE WHEN threshold IS NOT NULL THEN coalesce(avg(a::INTEGER) FILTER (WHERE true_label = 1), 0) END AS sensitivity,
  CASE WHEN threshold IS NOT NULL THEN coalesce(avg((NOT a)::INTEGER) FILTER (WHERE true_label = 0), 0) END AS specificity,
  CASE WHEN threshold IS NOT NULL THEN coalesce(avg(true_label) FILTER (WHERE a), 0) END AS precision,
  CASE WHEN threshold IS NOT NULL THEN avg(a::INTEGER) END AS alarm_rate,
  coalesce(avg(d::INTEGER) FILTER (WHERE true_label = 1), 0) AS default_sensitivity,
  coalesce(avg((NOT d)::INTEGER) FILTER (WHERE true_label = 0), 0) AS default_specificity
FROM x GROUP BY model_key, split, threshold
"""

TRAINING_RUNS_BY_ACTIVATION_SQL = f"""
WITH s AS ({TRAINING_RUNS_SUMMARY_SQL}),
a AS (SELECT run_id, arg_max(activation, (epoch, logged_at)) AS activation FROM training_history GROUP BY run_id)
SELECT activation, count(*) AS n_runs, count(*) - count(best_epoch) AS n_without_best, avg(best_epoch) AS mean_best_epoch,
  avg(stop_epoch) AS mean_stop_epoch, min(stop_epoch) AS min_stop_epoch, max(stop_epoch) AS max_stop_epoch,
  avg(best_val_loss) AS mean_best_val_loss, min(best_val_loss) AS min_best_val_loss,
  arg_min(run_id, (best_val_loss, run_id)) FILTER (WHERE best_val_loss IS NOT NULL) AS best_run_id
FROM s JOIN a USING (run_id) GROUP BY activation
"""

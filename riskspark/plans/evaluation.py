"""Jobs that evaluate, calibrate and rank the stored predictions of every model.

Each job reads the ``predictions`` table of a data folder, counts repeated
rows once, and evaluates every model and split in one pass.  The SQL
constants state the same results for DuckDB over the same tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.core import round_exact_sql
from riskspark.operators import evaluation as ev
from riskspark.operators import ranking as rk
from riskspark.session import run_folder
from riskspark.sources.tables import read_table


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.distinct_predictions(read_table(spark, data_dir, "predictions"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-matrix cells of every model and split at the stored labels."""
    return ev.confusion_matrix(stored_predictions(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Threshold metrics and AUC of every model and split."""
    return ev.classification_metrics(stored_predictions(spark, data_dir), threshold=threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model and split, ties counted half."""
    return ev.roc_auc(stored_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model and split."""
    return ev.roc_curve(stored_predictions(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points per model and split."""
    return ev.pr_curve(stored_predictions(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve per model and split."""
    return ev.average_precision(stored_predictions(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy per model and split."""
    return ev.log_loss(stored_predictions(spark, data_dir))


def calibration_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability curve over ten equal-width probability bins."""
    return ev.calibration_uniform(stored_predictions(spark, data_dir))


def calibration_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability curve over ten probability-quantile bins."""
    return ev.calibration_quantile(stored_predictions(spark, data_dir))


def calibration_evaluation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brier score and bin counts per model and split; writes both reliability
    curves beside the metric table."""
    pred = stored_predictions(spark, data_dir)
    out = out_dir or run_folder(spark, "calibration")
    metrics = ev.calibration_metrics(pred)
    ev.calibration_uniform(pred).write.mode("overwrite").parquet(f"{out}/curve_uniform")
    ev.calibration_quantile(pred).write.mode("overwrite").parquet(f"{out}/curve_quantile")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def decision_curve_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net benefit of every model, treat-all and treat-none over 99 thresholds;
    writes the ranked summary at the clinical thresholds as well."""
    pred = stored_predictions(spark, data_dir)
    out = out_dir or run_folder(spark, "decision_curve")
    points = ev.decision_points(pred)
    points.write.mode("overwrite").parquet(f"{out}/points")
    stored = spark.read.parquet(f"{out}/points")
    ev.decision_summary(stored).write.mode("overwrite").parquet(f"{out}/summary")
    return stored.select("strategy", "split", F.round("_t", 4).alias("threshold"), "net_benefit",
                         "standardized_net_benefit", "tp", "fp", "tn", "fn", "n", "prevalence")


def decision_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net benefit of treating everyone and no one, per split."""
    return ev.decision_baselines(stored_predictions(spark, data_dir))


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategies ranked by net benefit at the clinical thresholds."""
    return ev.decision_summary(ev.decision_points(stored_predictions(spark, data_dir)))


def model_leaderboard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of models within each split; writes the best validation row.

    Fails when the validation split is empty.
    """
    pred = stored_predictions(spark, data_dir)
    out = out_dir or run_folder(spark, "leaderboard")
    board = rk.leaderboard(pred)
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    stored = spark.read.parquet(f"{out}/leaderboard")
    rk.best_model(stored).write.mode("overwrite").parquet(f"{out}/best_model")
    return stored.select("model_key", "split", "auc", "sensitivity", "specificity", "f1",
                         "balanced_summary_score", "rank_within_split")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model: rank 1 of the validation split."""
    return rk.best_model(rk.leaderboard(stored_predictions(spark, data_dir)))


def risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction of each model numbered from the highest risk."""
    return rk.risk_rank(stored_predictions(spark, data_dir))


def top_risk_candidates(spark: SparkSession, data_dir: str, top_n: int = 5,
                        risk_threshold: float | None = None) -> DataFrame:
    """The highest-risk rows of each model and split."""
    top = rk.top_risk_candidates(stored_predictions(spark, data_dir), top_n, risk_threshold)
    return top.select("model_key", "split", "risk_rank", "row_id", ev.P, "true_label")


def calibration_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, split and serving risk band (low below 0.2, medium below
    0.5, else high): rows, mean predicted probability and observed event rate,
    to check that a band means the same risk whichever model assigned it."""
    from riskspark.operators.scoring import risk_band
    pred = stored_predictions(spark, data_dir)
    banded = pred.withColumn("risk_band", risk_band(F.col(ev.P)))
    return banded.groupBy("model_key", "split", "risk_band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(ev.P).alias("mean_predicted_probability"),
        F.avg(F.col(ev.Y).cast("double")).alias("observed_event_rate"))


# ------------------------------------------------------------------ SQL statements

_DEDUP = "p AS (SELECT DISTINCT * FROM predictions)"

CONFUSION_MATRIX_SQL = f"""
WITH {_DEDUP},
c AS (SELECT model_key, split,
        count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
        count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
        count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn,
        count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp
      FROM p GROUP BY model_key, split)
SELECT model_key, split, 'tn' AS cell, tn AS count FROM c
UNION ALL SELECT model_key, split, 'fp', fp FROM c
UNION ALL SELECT model_key, split, 'fn', fn FROM c
UNION ALL SELECT model_key, split, 'tp', tp FROM c
"""

# AUC through the rank-sum (Mann-Whitney) identity with mid-ranks for ties.
ROC_AUC_SQL = f"""
WITH {_DEDUP},
r AS (SELECT model_key, split, true_label,
        rank() OVER (PARTITION BY model_key, split ORDER BY predicted_probability)
        + (count(*) OVER (PARTITION BY model_key, split, predicted_probability) - 1) / 2.0 AS mr
      FROM p),
s AS (SELECT model_key, split, sum(true_label)::BIGINT AS n_positive,
        (count(*) - sum(true_label))::BIGINT AS n_negative,
        sum(CASE WHEN true_label = 1 THEN mr ELSE 0 END) AS rsum
      FROM r GROUP BY model_key, split)
SELECT model_key, split,
  CASE WHEN n_positive = 0 OR n_negative = 0 THEN 0.5
       ELSE (rsum - n_positive * (n_positive + 1) / 2.0) / (n_positive::DOUBLE * n_negative) END AS auc,
  n_positive, n_negative
FROM s
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_DEDUP},
c AS (SELECT model_key, split,
        count(*) FILTER (WHERE true_label = 0 AND predicted_probability < 0.5) AS tn,
        count(*) FILTER (WHERE true_label = 0 AND predicted_probability >= 0.5) AS fp,
        count(*) FILTER (WHERE true_label = 1 AND predicted_probability < 0.5) AS fn,
        count(*) FILTER (WHERE true_label = 1 AND predicted_probability >= 0.5) AS tp,
        count(*) AS n_samples, avg(true_label::DOUBLE) AS positive_rate
      FROM p GROUP BY model_key, split),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp)::DOUBLE END AS prec,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn)::DOUBLE END AS rec
      FROM c),
a AS ({ROC_AUC_SQL})
SELECT m.model_key, m.split, 0.5::DOUBLE AS threshold, a.auc,
  (tp + tn) / n_samples::DOUBLE AS accuracy, rec AS sensitivity,
  CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp)::DOUBLE END AS specificity,
  prec AS precision, rec AS recall,
  CASE WHEN prec + rec = 0 THEN 0 ELSE 2 * prec * rec / (prec + rec) END AS f1,
  tn, fp, fn, tp, n_samples, positive_rate
FROM m JOIN a USING (model_key, split)
"""

_CUM = f"""
WITH {_DEDUP},
h AS (SELECT model_key, split, predicted_probability AS score,
        sum(true_label) AS pos, count(*) - sum(true_label) AS neg, count(*) AS rows
      FROM p GROUP BY ALL),
c AS (SELECT *,
        sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(rows) OVER w AS cum_rows,
        row_number() OVER w AS k,
        sum(pos) OVER g AS P, sum(neg) OVER g AS N, count(*) OVER g AS n_points
      FROM h
      WINDOW w AS (PARTITION BY model_key, split ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             g AS (PARTITION BY model_key, split))
"""

ROC_CURVE_SQL = _CUM + """,
pts AS (SELECT model_key, split, k, score, cum_pos, cum_neg, P, N FROM c
        UNION ALL
        SELECT DISTINCT model_key, split, 0, NULL, 0, 0, P, N FROM c),
nb AS (SELECT *,
         lag(cum_pos) OVER o AS pp, lag(cum_neg) OVER o AS pn,
         lead(cum_pos) OVER o AS np_, lead(cum_neg) OVER o AS nn
       FROM pts WINDOW o AS (PARTITION BY model_key, split ORDER BY k)),
kept AS (SELECT * FROM nb
         WHERE pp IS NULL OR np_ IS NULL
            OR NOT (np_ - 2 * cum_pos + pp = 0 AND nn - 2 * cum_neg + pn = 0))
SELECT model_key, split,
  (row_number() OVER (PARTITION BY model_key, split ORDER BY k) - 1)::INTEGER AS point_index,
  score AS threshold,
  CASE WHEN N > 0 THEN cum_neg / N::DOUBLE END AS fpr,
  CASE WHEN P > 0 THEN cum_pos / P::DOUBLE END AS tpr
FROM kept
"""

PR_CURVE_SQL = _CUM + """
SELECT model_key, split, (k - 1)::INTEGER AS point_index, score AS threshold,
  cum_pos / cum_rows::DOUBLE AS precision,
  CASE WHEN P > 0 THEN cum_pos / P::DOUBLE END AS recall
FROM c
UNION ALL
SELECT DISTINCT model_key, split, n_points::INTEGER, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM c
"""

AVERAGE_PRECISION_SQL = _CUM + """
SELECT model_key, split,
  CASE WHEN max(P) > 0 THEN sum(pos * cum_pos / cum_rows::DOUBLE) / max(P) END AS average_precision
FROM c GROUP BY model_key, split
"""

LOG_LOSS_SQL = f"""
WITH {_DEDUP}
SELECT model_key, split,
  avg(-(true_label * (CASE WHEN predicted_probability <= 0 THEN -100
                           ELSE greatest(ln(predicted_probability), -100) END)
        + (1 - true_label) * (CASE WHEN 1 - predicted_probability <= 0 THEN -100
                                   ELSE greatest(ln(1 - predicted_probability), -100) END))) AS log_loss,
  count(*) AS n_samples
FROM p GROUP BY model_key, split
"""

_UNIFORM_BIN = " + ".join(f"(predicted_probability > {k / 10})::INTEGER" for k in range(1, 10))

CALIBRATION_UNIFORM_SQL = f"""
WITH {_DEDUP},
b AS (SELECT model_key, split, {_UNIFORM_BIN} AS bin,
        avg(predicted_probability) AS mean_predicted_probability,
        avg(true_label::DOUBLE) AS observed_event_rate, count(*) AS n_rows
      FROM p GROUP BY ALL)
SELECT model_key, split,
  row_number() OVER (PARTITION BY model_key, split ORDER BY bin)::INTEGER AS bin_index,
  mean_predicted_probability, observed_event_rate, n_rows
FROM b
"""

CALIBRATION_QUANTILE_SQL = f"""
WITH {_DEDUP},
e AS (SELECT model_key, split,
        quantile_cont(predicted_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM p GROUP BY model_key, split),
b AS (SELECT p.model_key, p.split,
        len(list_filter(e.edges, lambda x: x < p.predicted_probability)) AS bin,
        avg(predicted_probability) AS mean_predicted_probability,
        avg(true_label::DOUBLE) AS observed_event_rate, count(*) AS n_rows
      FROM p JOIN e USING (model_key, split) GROUP BY ALL)
SELECT model_key, split,
  row_number() OVER (PARTITION BY model_key, split ORDER BY bin)::INTEGER AS bin_index,
  mean_predicted_probability, observed_event_rate, n_rows
FROM b
"""

CALIBRATION_EVALUATION_SQL = f"""
WITH {_DEDUP}
SELECT model_key, split, 'uniform' AS strategy,
  avg((predicted_probability - true_label) * (predicted_probability - true_label)) AS brier_score,
  count(*) AS n_samples, avg(true_label::DOUBLE) AS positive_rate,
  10 AS n_bins_requested, count(DISTINCT {_UNIFORM_BIN})::INTEGER AS n_bins_returned
FROM p GROUP BY model_key, split
"""

_GRID_VALUES = ", ".join(f"('{t!r}'::DOUBLE, {i})" for i, t in enumerate(ev.DECISION_GRID))

_DECISION_POINTS = f"""
WITH {_DEDUP},
g AS (SELECT * FROM (VALUES {_GRID_VALUES}) AS t(t, gi)),
mp AS (SELECT p.model_key AS strategy, p.split, g.t, g.gi,
         count(*) FILTER (WHERE predicted_probability >= g.t AND true_label = 1) AS tp,
         count(*) FILTER (WHERE predicted_probability >= g.t AND true_label = 0) AS fp,
         count(*) FILTER (WHERE predicted_probability < g.t AND true_label = 0) AS tn,
         count(*) FILTER (WHERE predicted_probability < g.t AND true_label = 1) AS fn,
         count(*) AS n, avg(true_label::DOUBLE) AS prevalence
       FROM p CROSS JOIN g GROUP BY ALL),
models AS (SELECT strategy, split, t, gi, tp / n::DOUBLE - fp / n::DOUBLE * (t / (1 - t)) AS net_benefit,
             tp, fp, tn, fn, n, prevalence FROM mp),
first AS (SELECT split, min(model_key) AS model_key FROM p GROUP BY split),
sc AS (SELECT split, count(*) AS n, avg(true_label::DOUBLE) AS prevalence
       FROM p JOIN first USING (split, model_key) GROUP BY split),
base AS (SELECT 'treat_all' AS strategy, split, t, gi,
           prevalence - (1 - prevalence) * (t / (1 - t)) AS net_benefit,
           NULL::BIGINT AS tp, NULL::BIGINT AS fp, NULL::BIGINT AS tn, NULL::BIGINT AS fn, n, prevalence
         FROM sc CROSS JOIN g
         UNION ALL
         SELECT 'treat_none', split, t, gi, 0.0, NULL, NULL, NULL, NULL, n, prevalence
         FROM sc CROSS JOIN g),
pts AS (SELECT *, CASE WHEN strategy = 'treat_none' THEN 0.0
                       WHEN prevalence > 0 THEN net_benefit / prevalence END AS standardized_net_benefit
        FROM (SELECT * FROM models UNION ALL SELECT * FROM base))
"""

DECISION_CURVE_SQL = _DECISION_POINTS + """
SELECT strategy, split, round(t, 4) AS threshold, net_benefit, standardized_net_benefit,
  tp, fp, tn, fn, n, prevalence
FROM pts
"""

DECISION_BASELINES_SQL = _DECISION_POINTS + """
SELECT strategy, split, round(t, 4) AS threshold, net_benefit, standardized_net_benefit, prevalence
FROM pts WHERE strategy IN ('treat_all', 'treat_none')
"""

_SNAPPED = ", ".join(f"({s}::DOUBLE, {i})" for s, i in ev.snap_to_grid(ev.SELECTED_THRESHOLDS))

DECISION_SUMMARY_SQL = _DECISION_POINTS + f""",
sel AS (SELECT * FROM (VALUES {_SNAPPED}) AS s(selected_threshold, gi))
SELECT split, selected_threshold, round(t, 4) AS grid_threshold, strategy, net_benefit,
  row_number() OVER (PARTITION BY split, selected_threshold
                     ORDER BY net_benefit DESC, strategy ASC)::INTEGER AS rank
FROM pts JOIN sel USING (gi)
"""

def _r(expr):
    return round_exact_sql(expr, 4)


_BOARD = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}),
r AS (SELECT model_key, split, {_r('auc')} AS auc, {_r('sensitivity')} AS sensitivity,
        {_r('specificity')} AS specificity, {_r('f1')} AS f1 FROM m),
b AS (SELECT *, {_r('0.5 * auc + 0.2 * sensitivity + 0.2 * specificity + 0.1 * f1')}
        AS balanced_summary_score FROM r),
board AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY auc DESC, sensitivity DESC,
             specificity DESC, f1 DESC, balanced_summary_score DESC, model_key ASC)::INTEGER
             AS rank_within_split FROM b)
"""

MODEL_LEADERBOARD_SQL = _BOARD + """
SELECT model_key, split, auc, sensitivity, specificity, f1, balanced_summary_score, rank_within_split
FROM board
"""

RISK_RANK_SQL = f"""
WITH {_DEDUP}
SELECT model_key, row_id, predicted_probability,
  row_number() OVER (PARTITION BY model_key ORDER BY predicted_probability DESC, row_id ASC) AS risk_rank
FROM p
"""

TOP_RISK_CANDIDATES_SQL = f"""
WITH {_DEDUP},
r AS (SELECT *, row_number() OVER (PARTITION BY model_key, split
                                   ORDER BY predicted_probability DESC, row_id ASC)::INTEGER AS risk_rank
      FROM p)
SELECT model_key, split, risk_rank, row_id, predicted_probability, true_label
FROM r WHERE risk_rank <= 5
"""

CALIBRATION_BY_RISK_BAND_SQL = f"""
WITH {_DEDUP}
SELECT model_key, split,
  CASE WHEN predicted_probability < 0.2 THEN 'low' WHEN predicted_probability < 0.5 THEN 'medium'
       ELSE 'high' END AS risk_band,
  count(*) AS n_rows, avg(predicted_probability) AS mean_predicted_probability,
  avg(true_label::DOUBLE) AS observed_event_rate
FROM p GROUP BY ALL
"""

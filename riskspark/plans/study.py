"""Jobs of a clinical study: baseline characteristics, time to readmission, differences between models,
recalibrated probabilities, cross-validation and the worth of each measurement."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.categories import canonical_for
from riskspark.functions.clinical import CATEGORICAL_FEATURES, FLAGS, NUMERIC_FEATURES
from riskspark.functions.core import nan_to_null, seeded_uniform_for, strip_text
from riskspark.functions.statistics import chi_square_tail, t_two_sided
from riskspark.operators import evaluation as ev
from riskspark.operators import flat_trees as ft
from riskspark.operators import preprocess as pp
from riskspark.operators import scoring as sc
from riskspark.operators import stored_network as sn
from riskspark.operators import training as tr
from riskspark.operators.features import add_features, load_feature_specs
from riskspark.operators.ordering import exact_quantiles, global_row_number, running_totals
from riskspark.plans.scoring import distinct_encounters
from riskspark.session import run_folder, ship_package
from riskspark.sources.tables import read_table

DAY = 86_400_000_000


def readmission_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of patients not yet readmitted, by days and type of admission."""
    cohort = distinct_encounters(spark, data_dir).select(
        "encounter_id", F.unix_micros("admission_time").alias("at"), F.lower(strip_text(F.col("study_patient_code"))).alias("patient"),
        F.coalesce(canonical_for("admission_type", F.col("admission_type")), F.lit("unknown")).alias("admission_type"))
    end = cohort.agg(F.max("at")).scalar()
    following = F.lead("at").over(Window.partitionBy("patient").orderBy("at", "encounter_id"))
    spans = cohort.withColumn("next", following).select(
        "admission_type", F.floor((F.coalesce("next", end) - F.col("at")) / DAY).cast("int").alias("days"),
        F.isnotnull("next").cast("long").alias("event"))
    counts = spans.groupBy("admission_type", "days").agg(F.count("*").alias("n"), F.sum("event").alias("n_events"))
    at_risk = running_totals(counts, ["admission_type"], [F.desc("days")], ["n"]).where("n_events > 0")
    # at most one row per day and type is left
    so_far = Window.partitionBy("admission_type").orderBy("days")
    return at_risk.select("admission_type", "days", F.col("cum_n").alias("at_risk"), "n_events",
                          F.product(1 - F.col("n_events") / F.col("cum_n")).over(so_far).alias("survival"))


def model_auc_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of the areas under the ROC curves of every two models on the rows they share, with DeLong's standard error."""
    rows = ev.distinct_predictions(read_table(spark, data_dir, "predictions")).where(~F.isnan(ev.P))
    a = rows.select("split", "row_id", F.col("model_key").alias("model_a"), F.col(ev.Y).alias("y"), F.col(ev.P).alias("score_a"))
    b = rows.select("split", "row_id", F.col("model_key").alias("model_b"), F.col(ev.P).alias("score_b"))
    pairs = a.join(b, ["split", "row_id"]).where("model_a < model_b")
    pair = ["split", "model_a", "model_b"]
    sides = pairs.select(*pair, "y", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])))
    hist = sides.groupBy(*pair, "side", "score").agg(F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"))
    cum = running_totals(hist, [*pair, "side"], [F.asc("score")], ["pos", "neg"], total_prefix="all_")
    # how much of the other class a score outranks, or is outranked by
    beaten = F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.col("all_neg"))
    beaten_by = F.try_divide(F.col("all_pos") - F.col("cum_pos") + F.col("pos") / 2, F.col("all_pos"))
    places = cum.select(*pair, "side", "score", beaten.alias("of_pos"), beaten_by.alias("of_neg"))
    for side in "ab":
        one = places.where(F.col("side") == side).select(
            *pair, F.col("score").alias(f"score_{side}"), F.struct("of_pos", "of_neg").alias(f"place_{side}"))
        pairs = pairs.join(one, [*pair, f"score_{side}"])
    place = {s: F.when(F.col("y") == 1, F.col(f"place_{s}.of_pos")).otherwise(F.col(f"place_{s}.of_neg")) for s in "ab"}
    d, positive = place["a"] - place["b"], F.col("y") == 1
    found = pairs.groupBy(*pair).agg(
        F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_negative"),
        *[F.coalesce(F.avg(F.when(positive, place[s])), F.lit(0.5)).alias(f"auc_{s}") for s in "ab"],
        F.var_samp(F.when(positive, d)).alias("_vp"), F.var_samp(F.when(~positive, d)).alias("_vn"))
    error = F.when((F.col("n_positive") > 1) & (F.col("n_negative") > 1),
                   F.sqrt(F.col("_vp") / F.col("n_positive") + F.col("_vn") / F.col("n_negative")))
    difference = F.col("auc_a") - F.col("auc_b")
    return found.select(*pair, "n_positive", "n_negative", "auc_a", "auc_b", difference.alias("auc_difference"), error.alias("standard_error"),
                        (difference - 1.96 * error).alias("ci_low"), (difference + 1.96 * error).alias("ci_high"))


def probability_recalibration_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map each model's probabilities to event rates by isotonic regression on its validation rows.

    Writes every model's calibration map and the Brier scores before and after.
    """
    folder = out_dir or run_folder(spark, "recalibration")
    rows = ev.distinct_predictions(read_table(spark, data_dir, "predictions"))
    hist = ev.score_histogram(rows.where((F.col("split") == "validation") & ~F.isnan(ev.P)), ["model_key"]).select(
        "model_key", F.col("score"), (F.col("pos") / F.col("rows")).alias("label"), F.col("rows").cast("double").alias("weight"))
    hist.write.parquet(f"{folder}/validation_rates")
    rates, parts = spark.read.parquet(f"{folder}/validation_rates"), []
    fitted = sorted(r[0] for r in rates.select("model_key").distinct().collect())
    for key in fitted:
        model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(rates.where(F.col("model_key") == key))
        spark.createDataFrame([(key, x, y) for x, y in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())],
                              "model_key string, predicted_probability double, calibrated_probability double").write.mode(
            "append").parquet(f"{folder}/calibration_maps")
        parts.append(model.setFeaturesCol(ev.P).setPredictionCol("calibrated_probability").transform(rows.where(F.col("model_key") == key)))
    parts.append(rows.where(~F.col("model_key").isin(fitted)).withColumn("calibrated_probability", F.lit(None).cast("double")))
    calibrated = reduce(DataFrame.unionByName, parts).select(
        "model_key", "split", "row_id", ev.Y, ev.P, F.when(~F.isnan(ev.P), F.col("calibrated_probability")).alias("calibrated_probability"))
    calibrated.write.parquet(f"{folder}/calibrated")
    stored = spark.read.parquet(f"{folder}/calibrated")
    error = {c: F.avg((F.col(c) - F.col(ev.Y)) ** 2) for c in (ev.P, "calibrated_probability")}
    stored.groupBy("model_key", "split").agg(error[ev.P].alias("brier_before"), error["calibrated_probability"].alias("brier_after")
                                             ).write.parquet(f"{folder}/brier_scores")
    return stored


def _welch(n: list[int], mean: list[float], std: list[float]) -> float | None:
    if min(n) < 2 or not any(std):
        return None
    parts = [s * s / k for s, k in zip(std, n)]
    freedom = sum(parts) ** 2 / sum(p * p / (k - 1) for p, k in zip(parts, n))
    return t_two_sided((mean[1] - mean[0]) / math.sqrt(sum(parts)), freedom)


def _chi_square(counts: list[tuple[int, int]]) -> float | None:
    totals = [sum(c) for c in zip(*counts)]
    if len(counts) < 2 or not all(totals):
        return None
    expected = [[sum(level) * t / sum(totals) for t in totals] for level in counts]
    return chi_square_tail(sum((o - e) ** 2 / e for level, row in zip(counts, expected) for o, e in zip(level, row)), len(counts) - 1)


def baseline_characteristics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable of patients with (1) and without (0) poor outcome side by side, with a test of the difference.

    Numeric variables have mean, deviation, median and Welch's test; categorical ones
    the share of each level and a chi-square test.  The driver receives one row per
    variable, level and group.
    """
    known = distinct_encounters(spark, data_dir).where("poor_outcome is not null")
    measured = [c for c in NUMERIC_FEATURES if c not in FLAGS]
    numbers = known.select(F.col("poor_outcome").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in measured])))
    moments = {(r.name, r.y): r for r in numbers.groupBy("name", "y").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std")).collect()}
    medians = {(r.name, r.y): r.value for r in exact_quantiles(numbers, ["name", "y"], "v", [0.5]).collect()}
    levels = known.select(F.col("poor_outcome").alias("y"), F.inline(F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level")) for c in FLAGS],
        *[F.struct(F.lit(c).alias("name"), canonical_for(c, F.col(c)).alias("level")) for c in CATEGORICAL_FEATURES])))
    counts: dict = {}
    for r in levels.where("level is not null").groupBy("name", "level").agg(
            F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1")).orderBy("name", "level").collect():
        counts.setdefault(r.name, {})[r.level] = (r.n0, r.n1)

    def rounded(p: float | None) -> float | None:
        return None if p is None else round(p, 4)

    rows = []
    for name in measured if moments else []:
        n, mean, std = ([getattr(moments.get((name, y)), key, None) for y in (0, 1)] for key in ("n", "mean", "std"))
        n = [k or 0 for k in n]
        p = _welch(n, mean, std) if min(n) > 1 else None
        rows.append((name, "all", *n, *mean, *std, medians.get((name, 0)), medians.get((name, 1)), None, None, rounded(p)))
    for name, found in counts.items():
        totals, p = [sum(c) for c in zip(*found.values())], _chi_square(list(found.values()))
        for level, n in found.items():
            share = [k / t if t else None for k, t in zip(n, totals)]
            rows.append((name, level, *n, *[None] * 6, *share, rounded(p)))
    columns = ", ".join(f"{c}_{y} double" for c in ("mean", "std", "median", "share") for y in (0, 1))
    return spark.createDataFrame(rows, f"variable_name string, level string, n_0 long, n_1 long, {columns}, p_value double")


ESTIMATORS = {"logistic": lambda n: tr.logistic_estimator(n), "random_forest": lambda n: tr.forest_estimator(),
              "gradient_boosting": lambda n: tr.boosting_estimator()}


def cross_validation_job(spark: SparkSession, data_dir: str, folds: int = 5, model_key: str = "logistic",
                         out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Predictions for every encounter by a model that was fitted, preprocessing included, on the other folds.

    Folds are dealt within each outcome class in a seeded order.  Writes the metrics of
    each fold and their mean and deviation.
    """
    folder = out_dir or run_folder(spark, "cross_validation")
    known = pp.labelled_encounters(read_table(spark, data_dir, "cohort"))
    order = [seeded_uniform_for(seed, "fold", F.col("encounter_id")), F.col("encounter_id")]
    dealt = global_row_number(known.select("encounter_id", "poor_outcome"), ["poor_outcome"], order, "_nth").select(
        "encounter_id", (F.pmod(F.col("_nth") - 1, F.lit(folds)) + 1).cast("int").alias("fold"))
    known.join(dealt, "encounter_id").write.parquet(f"{folder}/folds")
    rows, parts = spark.read.parquet(f"{folder}/folds"), []
    for fold in range(1, folds + 1):
        split = rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        train = split.where("split = 'train'")
        specs = pp.fitted_specs(pp.fit_numeric(train), pp.fit_categories(train))
        add_features(split, specs, keep=["encounter_id", "split", F.col("poor_outcome").cast("int")]).write.parquet(f"{folder}/features/{fold}")
        feats, names = spark.read.parquet(f"{folder}/features/{fold}"), [s.name for s in specs]
        model = tr.fit(ESTIMATORS[model_key](feats.where("split = 'train'").count()), feats, names)
        parts.append(tr.predictions(model, feats.where("split = 'test'"), names, model_key).withColumn("fold", F.lit(fold)))
    reduce(DataFrame.unionByName, parts).select(
        "model_key", "fold", "row_id", ev.Y, ev.P, "predicted_label").write.parquet(f"{folder}/predictions")
    stored = spark.read.parquet(f"{folder}/predictions")
    ev.performance(stored, ["fold"]).write.parquet(f"{folder}/fold_metrics")
    metrics = ("auc", "brier_score", "sensitivity", "specificity")
    spark.read.parquet(f"{folder}/fold_metrics").agg(
        *[f(c).alias(f"{n}_{c}") for c in metrics for n, f in (("mean", F.avg), ("std", F.stddev_samp))]).write.parquet(f"{folder}/summary")
    return stored


def measurement_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored model's discrimination falls when one measurement is missing for everyone.

    A missing measurement gives fixed processed values, so every row is scored again
    with those in place, for all columns and models in one pass.
    """
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    names = [s.name for s in specs]
    missing = add_features(spark.range(1).select(*[F.lit(None).cast("string" if s in CATEGORICAL_FEATURES else "double").alias(s)
                                                   for s in {s.source for s in specs}]), specs, keep=[]).first()
    sources = list(dict.fromkeys(s.source for s in specs))
    without = {c: {j: missing[s.name] for j, s in enumerate(specs) if s.source == c} for c in sources}
    intercept, coefs = sc.load_logistic(read_table(spark, data_dir, "model_coefficients"))
    weights = np.array([coefs.get(n, 0.0) for n in names])
    layers = sn.load_network(read_table(spark, data_dir, "network_weights"))
    trees = ft.load_flat_trees(read_table(spark, data_dir, "model_trees"), names)
    ship_package(spark)

    def logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(x @ weights + intercept)))

    def network(x: np.ndarray) -> np.ndarray:
        return sn.probabilities(layers, x @ layers[0].weights + layers[0].bias)

    def changed(x: np.ndarray, values: dict[int, float]) -> np.ndarray:
        x = x.copy()
        x[:, list(values)] = list(values.values())
        return x

    def score(batches):
        for rows in batches:
            x, changes = rows[names].to_numpy(float), list(without.values())
            found = {key: t.with_changes(x, changes) for key, t in trees.items()}
            others = [changed(x, values) for values in changes]
            for key, model in (("logistic", logistic), ("deep_mlp", network)):
                found[key] = model(x), np.stack([model(other) for other in others], axis=1)
            for key, (full, reduced) in found.items():
                yield pd.DataFrame({"model_key": key, "y": rows["poor_outcome"], "full": full, "reduced": list(reduced)})

    known = distinct_encounters(spark, data_dir).where("poor_outcome is not null")
    scored = add_features(known, specs, keep=[F.col("poor_outcome").cast("int")]).mapInPandas(
        score, "model_key string, y int, full double, reduced array<double>")
    folder = run_folder(spark, "measurement_impact")
    scored.write.parquet(f"{folder}/scored")
    stored = spark.read.parquet(f"{folder}/scored")
    # the complete rows count once for a model, as column -1
    cases = stored.select("model_key", F.col("y").alias(ev.Y), F.posexplode(F.concat(F.array("full"), "reduced")).alias("at", "p")).select(
        "model_key", (F.col("at") - 1).alias("at"), ev.Y, F.round("p", 9).alias(ev.P))
    areas = ev.roc_auc(cases, ["model_key", "at"]).select("model_key", "at", "auc")
    change = F.array(*[F.avg(F.abs(F.col("reduced")[k] - F.col("full"))) for k in range(len(sources))])
    changes = stored.groupBy("model_key").agg(change.alias("changes")).select(
        "model_key", F.posexplode("changes").alias("at", "mean_abs_change"))
    full = F.max(F.when(F.col("at") < 0, F.col("auc"))).over(Window.partitionBy("model_key"))
    areas = areas.withColumn("full_auc", full).withColumnRenamed("auc", "reduced_auc").join(changes, ["model_key", "at"]).withColumn(
        "source_column", F.array(*map(F.lit, sources))[F.col("at")])
    drop = F.col("full_auc") - F.col("reduced_auc")
    return areas.select(
        "model_key", "source_column", "full_auc", "reduced_auc", drop.alias("auc_drop"), "mean_abs_change",
        F.row_number().over(Window.partitionBy("model_key").orderBy(drop.desc(), "at")).cast("int").alias("impact_rank"))


READMISSION_SURVIVAL_SQL = """
WITH c AS (SELECT DISTINCT ON (encounter_id) encounter_id, admission_time AS begun, lower(trim(study_patient_code)) AS patient,
  CASE WHEN lower(trim(admission_type)) IN ('emergency', '急诊', '急诊入院') THEN 'emergency'
       WHEN lower(trim(admission_type)) IN ('elective', '择期', '择期入院') THEN 'elective'
       WHEN lower(trim(admission_type)) IN ('transfer', 'icu_transfer', 'icu转入', 'icu 转入') THEN 'transfer' ELSE 'unknown' END AS admission_type
  FROM cohort),
n AS (SELECT *, lead(begun) OVER (PARTITION BY patient ORDER BY begun, encounter_id) AS next FROM c),
s AS (SELECT admission_type, next IS NOT NULL AS event,
  ((epoch_us(coalesce(next, (SELECT max(begun) FROM c))) - epoch_us(begun)) // 86400000000)::INTEGER AS days FROM n),
d AS (SELECT admission_type, days, count(*) AS n, count(*) FILTER (WHERE event) AS n_events FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY admission_type ORDER BY days DESC)::BIGINT AS at_risk FROM d)
SELECT admission_type, days, at_risk, n_events,
  product(1 - n_events / at_risk) OVER (PARTITION BY admission_type ORDER BY days) AS survival FROM r WHERE n_events > 0
"""

MODEL_AUC_COMPARISON_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions WHERE NOT isnan(predicted_probability)),
r AS (SELECT a.split, a.model_key AS model_a, b.model_key AS model_b, a.true_label AS y, a.predicted_probability AS sa, b.predicted_probability AS sb
  FROM p a JOIN p b USING (split, row_id) WHERE a.model_key < b.model_key),
v AS (SELECT x.split, x.model_a, x.model_b, x.y, avg(CASE WHEN x.y = 1 THEN (x.sa > z.sa)::INTEGER ELSE (z.sa > x.sa)::INTEGER END
    + (x.sa = z.sa)::INTEGER / 2) AS va, avg(CASE WHEN x.y = 1 THEN (x.sb > z.sb)::INTEGER ELSE (z.sb > x.sb)::INTEGER END
    + (x.sb = z.sb)::INTEGER / 2) AS vb
  FROM (SELECT *, row_number() OVER () AS i FROM r) x LEFT JOIN r z ON z.split = x.split AND z.model_a = x.model_a AND z.model_b = x.model_b AND z.y <> x.y
  GROUP BY x.i, x.split, x.model_a, x.model_b, x.y),
m AS (SELECT split, model_a, model_b, count(*) FILTER (WHERE y = 1) AS n_positive, count(*) FILTER (WHERE y = 0) AS n_negative,
  coalesce(avg(va) FILTER (WHERE y = 1), 0.5) AS auc_a, coalesce(avg(vb) FILTER (WHERE y = 1), 0.5) AS auc_b,
  var_samp(va - vb) FILTER (WHERE y = 1) AS vp, var_samp(va - vb) FILTER (WHERE y = 0) AS vn FROM v GROUP BY ALL),
e AS (SELECT *, CASE WHEN n_positive > 1 AND n_negative > 1 THEN sqrt(vp / n_positive + vn / n_negative) END AS standard_error FROM m)
SELECT split, model_a, model_b, n_positive, n_negative, auc_a, auc_b, auc_a - auc_b AS auc_difference, standard_error,
  auc_a - auc_b - 1.96 * standard_error AS ci_low, auc_a - auc_b + 1.96 * standard_error AS ci_high FROM e
"""

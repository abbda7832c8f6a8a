"""Explanation jobs: tree Shapley values of the stored ensembles, per
encounter and globally, with ranked drivers, waterfall steps, sentences and
text reports.

Attributions are computed once per encounter as arrays (see
:mod:`riskspark.operators.treeshap`); ranking, filtering and running sums
then happen inside each row with array functions, so only the global
importance needs a (tiny, pre-aggregated) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.text import english_list, feature_label
from riskspark.operators import scoring as sc
from riskspark.operators import treeshap as ts
from riskspark.operators.features import add_features, load_feature_specs
from riskspark.plans.scoring import distinct_encounters
from riskspark.session import run_folder
from riskspark.sources.tables import read_table

BOOSTING = "gradient_boosting"
FOREST = "random_forest"


def _inputs(spark: SparkSession, data_dir: str, keep=("encounter_id",)):
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    ensembles = sc.load_ensembles(read_table(spark, data_dir, "model_trees"))
    cohort = distinct_encounters(spark, data_dir)
    feats = add_features(cohort, specs, keep=list(keep))
    return specs, ensembles, feats


def _names(specs):
    return [s.name for s in specs]


def attribution_arrays(spark: SparkSession, data_dir: str, model_key: str = BOOSTING) -> DataFrame:
    specs, ensembles, feats = _inputs(spark, data_dir)
    return ts.shap_arrays(feats, ensembles[model_key], _names(specs))


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley value of every feature for every encounter, for both ensembles."""
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    out = None
    for key in sorted(ensembles):
        long = ts.long_form(ts.shap_arrays(feats, ensembles[key], names), names).select(
            "encounter_id", F.lit(key).alias("model_key"), "feature_name", "shap_value", "base_value")
        out = long if out is None else out.unionByName(long)
    return out


def global_importance(long: DataFrame) -> DataFrame:
    """Mean absolute attribution per model and feature, ranked within model."""
    agg = long.groupBy("model_key", "feature_index", "feature_name").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.partitionBy("model_key").orderBy(F.col("mean_abs_shap").desc(), F.col("feature_index"))
    return agg.select("model_key", F.row_number().over(w).cast("int").alias("rank"), "feature_name",
                      "mean_abs_shap")


def global_explanation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features of both tree ensembles ranked by mean absolute Shapley value;
    the per-row attributions are written in long form first."""
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    out = out_dir or run_folder(spark, "global_explanation")
    long = None
    for key in sorted(ensembles):
        part = ts.long_form(ts.shap_arrays(feats, ensembles[key], names), names).select(
            "encounter_id", F.lit(key).alias("model_key"), "feature_index", "feature_name", "shap_value",
            "base_value")
        long = part if long is None else long.unionByName(part)
    long.write.mode("overwrite").parquet(f"{out}/attributions")
    stored = spark.read.parquet(f"{out}/attributions")
    return global_importance(stored)


def _ranked(arrays: DataFrame, names) -> DataFrame:
    return arrays.select("*", ts.ranked_items(names).alias("items"))


def patient_rows(ranked: DataFrame, keep=("encounter_id",)) -> DataFrame:
    rows = ranked.select(*keep, F.inline("items"))
    return rows.select(*keep, "rank", "feature_name", "feature_value", "shap_value",
                       F.abs("shap_value").alias("abs_shap_value"),
                       F.when(F.col("shap_value") > 0, "increase_risk").otherwise("decrease_risk")
                       .alias("risk_direction"))


def patient_explanation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every encounter's gradient-boosting score as ranked Shapley values;
    writes each encounter's base value and log-odds output."""
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    out = out_dir or run_folder(spark, "patient_explanation")
    arrays = ts.shap_arrays(feats, ensembles[BOOSTING], names)
    arrays.write.mode("overwrite").parquet(f"{out}/attribution_arrays")
    stored = spark.read.parquet(f"{out}/attribution_arrays")
    stored.select("encounter_id", "base_value", "model_output").write.mode("overwrite") \
        .parquet(f"{out}/base_values")
    return patient_rows(_ranked(stored, names))


def top_drivers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to n risk-raising and n risk-lowering attributions per encounter."""
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    ranked = _ranked(ts.shap_arrays(feats, ensembles[BOOSTING], names), names)
    up = F.slice(F.filter("items", lambda x: x["shap_value"] > 0), 1, n)
    down = F.slice(F.filter("items", lambda x: x["shap_value"] < 0), 1, n)
    tagged = F.concat(F.transform(up, lambda x: x.withField("direction", F.lit("increase"))),
                      F.transform(down, lambda x: x.withField("direction", F.lit("decrease"))))
    return ranked.select("encounter_id", F.inline(tagged)).select(
        "encounter_id", "direction", "feature_name", "shap_value", F.col("rank").alias("overall_rank"))


def waterfall(ranked: DataFrame, max_steps: int = 20) -> DataFrame:
    """Steps from the base value to the output: the largest attributions one
    by one, the rest folded into 'other_features' when they do not fit."""
    items = F.col("items")
    n = F.size(items)
    head = F.when(n <= max_steps, items).otherwise(F.slice(items, 1, max_steps - 1))
    rest = F.aggregate(F.slice(items, max_steps, n), F.lit(0.0), lambda acc, x: acc + x["shap_value"])
    steps = F.transform(head, lambda x: F.struct(x["feature_name"].alias("feature_name"),
                                                 x["shap_value"].alias("shap_value")))
    steps = F.when(n <= max_steps, steps).otherwise(
        F.concat(steps, F.array(F.struct(F.lit("other_features").alias("feature_name"),
                                         rest.alias("shap_value")))))
    with_steps = ranked.select("encounter_id", "base_value", steps.alias("steps"))
    cum = F.transform("steps", lambda s, i: F.struct(
        (i + 1).cast("int").alias("step"), s["feature_name"].alias("feature_name"),
        s["shap_value"].alias("shap_value"),
        (F.col("base_value") + F.aggregate(F.slice("steps", 1, i), F.lit(0.0),
                                           lambda acc, x: acc + x["shap_value"])).alias("start_value")))
    out = with_steps.select("encounter_id", F.inline(cum))
    return out.withColumn("end_value", F.col("start_value") + F.col("shap_value"))


def waterfall_steps(spark: SparkSession, data_dir: str, max_steps: int = 20) -> DataFrame:
    """Per encounter, at most 20 steps from the boosting base value to its log-odds."""
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    ranked = _ranked(ts.shap_arrays(feats, ensembles[BOOSTING], names), names)
    return waterfall(ranked, max_steps)


def high_risk_explanation_job(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """The top_n encounters by boosting probability, each explained feature by feature."""
    keep = ("encounter_id", "encounter_code", "study_patient_code", "poor_outcome")
    specs, ensembles, feats = _inputs(spark, data_dir, keep=keep)
    names = _names(specs)
    gb = ensembles[BOOSTING]
    scored = feats.withColumn("predicted_probability", sc.ensemble_probability(gb))
    # a global top-k: each partition keeps its best k rows before one merge
    top = scored.orderBy(F.col("predicted_probability").desc(), F.col("encounter_id").asc()).limit(top_n)
    top = top.withColumn("risk_rank", F.row_number().over(
        Window.orderBy(F.col("predicted_probability").desc(), F.col("encounter_id").asc())).cast("int"))
    info = ["risk_rank", *keep, "predicted_probability"]
    rows = patient_rows(_ranked(ts.shap_arrays(top, gb, names, key=info), names), info)
    return rows.select("risk_rank", "encounter_id", "encounter_code", "study_patient_code",
                       F.col("poor_outcome").alias("observed_poor_outcome"), "predicted_probability", "rank",
                       "feature_name", "shap_value", "risk_direction")


def importance_sentence(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """One sentence per tree model naming its most important features."""
    ranks = global_importance(tree_shap_long_with_index(spark, data_dir))
    return sentences(ranks, top)


def tree_shap_long_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    specs, ensembles, feats = _inputs(spark, data_dir)
    names = _names(specs)
    out = None
    for key in sorted(ensembles):
        part = ts.long_form(ts.shap_arrays(feats, ensembles[key], names), names).select(
            F.lit(key).alias("model_key"), "feature_index", "feature_name", "shap_value")
        out = part if out is None else out.unionByName(part)
    return out


def sentences(ranks: DataFrame, top: int = 5) -> DataFrame:
    best = ranks.where(F.col("rank") <= top).groupBy("model_key").agg(
        F.sort_array(F.collect_list(F.struct("rank", feature_label(F.col("feature_name")).alias("label"))))
        .alias("_r"))
    labels = F.transform("_r", lambda x: x["label"])
    sentence = F.when(F.size("top_features") == 0,
                      F.concat(F.lit("No feature importance is available for the "), F.col("model_key"),
                               F.lit(" model."))) \
        .otherwise(F.concat(F.lit("For the "), F.col("model_key"),
                            F.lit(" model, the features that move predicted risk most are "),
                            english_list(F.col("top_features")), F.lit(".")))
    return best.select("model_key", labels.alias("top_features")).select(
        "model_key", "top_features", sentence.alias("sentence"))


def record_reports(spark: SparkSession, data_dir: str, top_factors: int = 10) -> DataFrame:
    """A readable report per encounter: model, probability, band, key inputs
    and the ten largest boosting attributions."""
    keep = ("encounter_id", "encounter_code", "age", "sex", "heart_rate", "systolic_bp", "lactate",
            "oxygen_saturation")
    specs, ensembles, feats = _inputs(spark, data_dir, keep=keep)
    names = _names(specs)
    arrays = ts.shap_arrays(feats, ensembles[BOOSTING], names, key=keep)
    ranked = _ranked(arrays, names).withColumn(
        "predicted_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("model_output"))))
    band = sc.risk_band(F.col("predicted_probability"))
    factors = F.array_join(F.transform(F.slice("items", 1, top_factors), lambda x: F.format_string(
        "%d. %s: %+.4f (%s)", x["rank"], feature_label(x["feature_name"]), x["shap_value"],
        F.when(x["shap_value"] > 0, F.lit("raises risk")).otherwise(F.lit("lowers risk")))), "\n")
    inputs = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("missing")))
                                 for c in keep[2:]])
    report = F.concat_ws("\n",
                         F.concat(F.lit("Encounter "), F.col("encounter_code")),
                         F.lit("Model: gradient boosting"),
                         F.format_string("Predicted probability: %.4f (%.1f%%)", F.col("predicted_probability"),
                                         F.col("predicted_probability") * 100),
                         F.concat(F.lit("Risk band: "), band),
                         F.concat(F.lit("Inputs: "), inputs),
                         F.lit("Top factors:"), factors,
                         F.lit("Demonstration model output; not a clinical decision."))
    return ranked.select("encounter_id", F.lit(BOOSTING).alias("model_key"), "predicted_probability",
                         band.alias("risk_group"), report.alias("report"))

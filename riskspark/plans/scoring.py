"""Scoring jobs over the cohort: recoding, derived values, demonstration
scorecards, stored logistic and tree models, and per-feature contributions.

Every job counts repeated encounters once (rows equal in ``encounter_id``
are copies), so one ``dropDuplicates`` shuffle on the key precedes a narrow
scoring projection.  Model tables are compiled into column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.categories import canonical_admission, canonical_sex
from riskspark.functions.clinical import LOG_BANDS, MEASUREMENTS, SERVING_BANDS
from riskspark.functions.core import array_mean, nan_to_null, safe_divide, seeded_uniform_for, sigmoid
from riskspark.functions.text import feature_label
from riskspark.operators import flat_trees as ft
from riskspark.operators import scoring as sc
from riskspark.operators.features import add_features, load_feature_specs
from riskspark.session import run_folder
from riskspark.sources.tables import read_table

#: Ensembles of up to so many nodes are compiled into column expressions.
EXPRESSION_NODES = 5_000


def distinct_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort").dropDuplicates(["encounter_id"])


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and canonical sex and admission type of every encounter."""
    c = distinct_encounters(spark, data_dir)
    return c.select("encounter_id", F.col("sex").alias("sex_raw"), canonical_sex(F.col("sex")).alias("sex"),
                    F.col("admission_type").alias("admission_type_raw"),
                    canonical_admission(F.col("admission_type")).alias("admission_type"))


def derive_shock_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed shock index beside the stored one."""
    c = distinct_encounters(spark, data_dir)
    derived = sc.shock_index_cohort(F.col("heart_rate"), F.col("systolic_bp"))
    stored = nan_to_null(F.col("shock_index"))
    return c.select("encounter_id", F.col("shock_index").alias("shock_index_stored"),
                    derived.alias("shock_index_derived"),
                    F.when(stored.isNotNull() & derived.isNotNull(), stored != derived).alias("differs"))


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, difference, product, quotient with an error code, and mean of heart rate and systolic pressure.

    A quotient by zero is 0 with code 1.  The mean is that of the values present, 0 without any.
    """
    a, b = (nan_to_null(F.col(c)) for c in ("heart_rate", "systolic_bp"))
    quotient, code = safe_divide(a, b)
    both = a.isNotNull() & b.isNotNull()
    return distinct_encounters(spark, data_dir).select(
        "encounter_id", (a + b).alias("total"), (a - b).alias("difference"), (a * b).alias("product"),
        F.when(both, quotient).alias("quotient"), F.when(both, code).alias("error_code"),
        array_mean(F.array_compact(F.array(a, b))).alias("mean_value"))


def additive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstration additive bedside score of every encounter."""
    c = distinct_encounters(spark, data_dir)
    return c.select("encounter_id", sc.additive_score(F.col("age"), F.col("heart_rate"),
                                                      F.col("systolic_bp"), F.col("lactate")).alias("additive_score"))


def logistic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstration five-input logistic scorecard with input errors."""
    c = distinct_encounters(spark, data_dir)
    return c.select("encounter_id", *sc.bedside_scorecard(c))


def centered_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstration centred risk scorecard of every encounter."""
    c = distinct_encounters(spark, data_dir)
    z = sc.centered_logit()
    return c.select("encounter_id", z.alias("logit"), sigmoid(z).alias("probability"))


def inject_missing(df: DataFrame, columns=("bmi", *MEASUREMENTS), rate: float = 0.03, seed: int = 42,
                   key: str = "encounter_id") -> DataFrame:
    """Blank each chosen cell independently with probability ``rate``; the draw
    for a cell depends only on seed, column and key."""
    blanked = [F.when(seeded_uniform_for(seed, c, F.col(key)) < F.lit(rate), F.lit(None).cast("double"))
               .otherwise(F.col(c)).alias(c) for c in columns]
    return df.select(key, *blanked)


def inject_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robustness copy of the cohort measurements with 3% of cells blanked."""
    return inject_missing(distinct_encounters(spark, data_dir))


def _processed(spark: SparkSession, data_dir: str, keep=("encounter_id",)):
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    c = distinct_encounters(spark, data_dir)
    return specs, add_features(c, specs, keep=list(keep))


def score_logistic(features: DataFrame, intercept: float, coefs: dict, model_version: str,
                   threshold: float = 0.5, keep=("encounter_id",)) -> DataFrame:
    p = sigmoid(sc.linear_logit(intercept, coefs))
    return features.select(*keep, F.lit(model_version).alias("model_version"),
                           p.alias("predicted_probability")).select(
        "*", (F.col("predicted_probability") >= threshold).cast("int").alias("predicted_label"),
        sc.risk_band(F.col("predicted_probability"), SERVING_BANDS).alias("risk_group"))


def score_cohort_logistic(spark: SparkSession, data_dir: str, model_version: str = "1.0.0",
                          threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Stored logistic model score and band of every encounter; a table with the
    cohort's columns beside the score is written to ``out_dir``."""
    intercept, coefs = sc.load_logistic(read_table(spark, data_dir, "model_coefficients"), model_version)
    c = distinct_encounters(spark, data_dir)
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    folder = out_dir or run_folder(spark, "score_cohort")
    score_logistic(add_features(c, specs, keep=c.columns), intercept, coefs, model_version, threshold,
                   c.columns).write.parquet(f"{folder}/scored_cohort")
    return spark.read.parquet(f"{folder}/scored_cohort").select("encounter_id", "model_version", "predicted_probability", "predicted_label", "risk_group")


def score_cohort_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest and gradient-boosting probabilities of every encounter."""
    specs, feats = _processed(spark, data_dir)
    return score_trees(feats, read_table(spark, data_dir, "model_trees"), [s.name for s in specs])


def score_trees(feats: DataFrame, nodes: DataFrame, names: list[str]) -> DataFrame:
    """Probability and label of every row by each ensemble of a node table.

    Small ensembles become column expressions; larger ones are walked as arrays, with the same results.
    """
    label = (F.col("predicted_probability") >= 0.5).cast("int")
    if nodes.count() > EXPRESSION_NODES:
        return ft.score(feats, ft.load_flat_trees(nodes, names), names).withColumn("predicted_label", label)
    ensembles = sc.load_ensembles(nodes)
    items = [F.struct(F.lit(k).alias("model_key"), sc.ensemble_probability(e).alias("predicted_probability"))
             for k, e in sorted(ensembles.items())]
    long = feats.select("encounter_id", F.inline(F.array(*items)))
    return long.withColumn("predicted_label", label)


def _ranked_contributions(feats: DataFrame, specs, contribution) -> DataFrame:
    """One row per encounter and feature, ranked by absolute contribution
    (then feature index) inside the row: no shuffle."""
    items = [F.struct((-F.abs(contribution(s))).alias("_k"), F.lit(s.index).alias("_i"),
                      F.lit(s.name).alias("feature_name"), F.col(s.name).alias("feature_value"),
                      contribution(s).alias("contribution")) for s in specs]
    return feats.select("encounter_id", F.posexplode(F.sort_array(F.array(*items)))).select(
        "encounter_id", F.col("col.feature_name").alias("feature_name"),
        F.col("col.feature_value").alias("feature_value"), F.col("col.contribution").alias("contribution"),
        (F.col("pos") + 1).cast("int").alias("rank"))


def linear_contributions(spark: SparkSession, data_dir: str, model_version: str = "1.0.0") -> DataFrame:
    """Coefficient times processed value for every encounter and feature."""
    intercept, coefs = sc.load_logistic(read_table(spark, data_dir, "model_coefficients"), model_version)
    specs, feats = _processed(spark, data_dir)
    return _ranked_contributions(feats, specs, lambda s: F.lit(coefs.get(s.name, 0.0)) * F.col(s.name))


def perturbation_contributions(spark: SparkSession, data_dir: str, model_version: str = "1.0.0") -> DataFrame:
    """Change of the logistic probability when one processed feature is
    raised by max(0.1 |x|, 0.1)."""
    intercept, coefs = sc.load_logistic(read_table(spark, data_dir, "model_coefficients"), model_version)
    specs, feats = _processed(spark, data_dir)
    feats = feats.withColumn("_z", sc.linear_logit(intercept, coefs))

    def delta(s):
        step = F.greatest(F.abs(F.col(s.name)) * 0.1, F.lit(0.1))
        return sigmoid(F.col("_z") + F.lit(coefs.get(s.name, 0.0)) * step) - sigmoid(F.col("_z"))

    out = _ranked_contributions(feats, specs, delta)
    return out.select("encounter_id", "feature_name", "contribution", "rank")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed band of every logged prediction and whether the log agrees."""
    log = read_table(spark, data_dir, "prediction_log")
    band, error = sc.checked_band(F.col("predicted_probability"), LOG_BANDS)
    return log.select("prediction_id", band.alias("risk_band"), error.alias("band_error"),
                      F.when(F.col("risk_level").isNotNull() & band.isNotNull(),
                             F.col("risk_level") == band).alias("matches_logged"))


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and version: logged predictions per recomputed band."""
    log = read_table(spark, data_dir, "prediction_log")
    band, _ = sc.checked_band(F.col("predicted_probability"), LOG_BANDS)
    return log.groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(band == "high").alias("high_count"),
        F.count_if(band == "medium").alias("medium_count"), F.count_if(band == "low").alias("low_count"),
        F.count_if(band.isNull()).alias("invalid_count"))


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every stored probability."""
    from riskspark.functions.text import percent_text, probability_text
    pred = read_table(spark, data_dir, "predictions").dropDuplicates(["model_key", "row_id"])
    p = F.col("predicted_probability")
    return pred.select("model_key", "row_id", probability_text(p).alias("probability_text"),
                       percent_text(p).alias("percent_text"))


def feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label of every processed feature name."""
    t = read_table(spark, data_dir, "feature_transforms")
    return t.select("feature_name", feature_label(F.col("feature_name")).alias("label"))


# ------------------------------------------------------------------ SQL statements

_DISTINCT_COHORT = "c AS (SELECT DISTINCT ON (encounter_id) * FROM cohort ORDER BY encounter_id)"


def _nn(c):
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _canon_sql(col, vocab):
    key = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    arms = " ".join(f"WHEN {key} IN ({', '.join(repr(s) for s in spell)}) THEN '{canon}'"
                    for canon, spell in vocab.items())
    return f"(CASE {arms} END)"


def _vocab():
    from riskspark.functions.clinical import ADMISSION_VOCABULARY, SEX_VOCABULARY
    return SEX_VOCABULARY, ADMISSION_VOCABULARY


_SEX_SQL = _canon_sql("sex", _vocab()[0])
_ADM_SQL = _canon_sql("admission_type", _vocab()[1])
_NUMERIC_SOURCES = ("age", "bmi", "hypertension", "diabetes", "coronary_disease", "chronic_kidney_disease",
                    "infection_suspected", "trauma_suspected", *MEASUREMENTS, "shock_index")

# Processed features in long form: one row per distinct encounter and feature.
PROCESSED_FEATURES_SQL = f"""
{_DISTINCT_COHORT},
cc AS (SELECT *, {_SEX_SQL} AS sex_c, {_ADM_SQL} AS adm_c FROM c),
fx AS (SELECT cc.encounter_id, t.feature_index, t.feature_name,
  CASE WHEN t.kind = 'numeric' THEN
    (coalesce(CASE t.source_column {' '.join(f"WHEN '{s}' THEN {_nn(s + '::DOUBLE')}" for s in _NUMERIC_SOURCES)} END,
              t.fill_number) - t.center) / t.scale
  ELSE CASE WHEN coalesce(CASE t.source_column WHEN 'sex' THEN sex_c WHEN 'admission_type' THEN adm_c END,
                          t.fill_category) = t.category THEN 1.0 ELSE 0.0 END END AS x
  FROM cc CROSS JOIN feature_transforms t)
"""

RECODE_CATEGORIES_SQL = f"""
WITH {_DISTINCT_COHORT}
SELECT encounter_id, sex AS sex_raw, {_SEX_SQL} AS sex, admission_type AS admission_type_raw,
  {_ADM_SQL} AS admission_type FROM c
"""

DERIVE_SHOCK_INDEX_SQL = f"""
WITH {_DISTINCT_COHORT},
d AS (SELECT encounter_id, shock_index AS shock_index_stored,
  CASE WHEN {_nn('heart_rate')} IS NULL OR {_nn('systolic_bp')} IS NULL THEN NULL
       ELSE round(heart_rate / greatest(systolic_bp, 1.0), 3) END AS shock_index_derived FROM c)
SELECT *, CASE WHEN {_nn('shock_index_stored')} IS NULL OR shock_index_derived IS NULL THEN NULL
  ELSE shock_index_stored <> shock_index_derived END AS differs FROM d
"""

SAFE_ARITHMETIC_SQL = f"""
WITH {_DISTINCT_COHORT}, v AS (SELECT encounter_id, {_nn('heart_rate')} AS a, {_nn('systolic_bp')} AS b FROM c)
SELECT encounter_id, a + b AS total, a - b AS difference, a * b AS product,
  CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN b = 0 THEN 0.0 ELSE a / b END AS quotient,
  CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN b = 0 THEN 1 ELSE 0 END AS error_code,
  coalesce((coalesce(a, 0) + coalesce(b, 0)) / nullif((a IS NOT NULL)::INTEGER + (b IS NOT NULL)::INTEGER, 0), 0) AS mean_value
FROM v
"""

ADDITIVE_SCORE_SQL = f"""
WITH {_DISTINCT_COHORT}
SELECT encounter_id, CASE WHEN s < 0 THEN 0.0 ELSE s END AS additive_score
FROM (SELECT encounter_id, 0.01 * {_nn('age')} + 0.02 * {_nn('heart_rate')} - 0.015 * {_nn('systolic_bp')}
        + 0.5 * {_nn('lactate')} AS s FROM c)
"""

_BEDSIDE_ERROR = "CASE " + " ".join(
    f"WHEN {_nn(c)} IS NULL THEN '{c}_missing' WHEN {c} < 0 THEN '{c}_negative' "
    + ("WHEN oxygen_saturation > 100 THEN 'oxygen_saturation_above_100' " if c == "oxygen_saturation" else "")
    for c, _ in sc.BEDSIDE_WEIGHTS) + " END"

LOGISTIC_SCORECARD_SQL = f"""
WITH {_DISTINCT_COHORT},
s AS (SELECT encounter_id, {_BEDSIDE_ERROR} AS error,
  -5 + 0.025 * age + 0.018 * heart_rate - 0.02 * systolic_bp + 0.55 * lactate - 0.03 * oxygen_saturation AS s FROM c)
SELECT encounter_id, CASE WHEN error IS NULL THEN s END AS score,
  CASE WHEN error IS NULL THEN 1 / (1 + exp(-s)) END AS probability,
  CASE WHEN error IS NULL THEN CASE WHEN 1 / (1 + exp(-s)) < 0.3 THEN 'low'
    WHEN 1 / (1 + exp(-s)) < 0.7 THEN 'medium' ELSE 'high' END END AS band, error FROM s
"""

CENTERED_SCORECARD_SQL = f"""
WITH {_DISTINCT_COHORT},
z AS (SELECT encounter_id, -5.2 + 0.025 * ({_nn('age')} - 60) + 0.018 * ({_nn('heart_rate')} - 85)
  - 0.035 * ({_nn('systolic_bp')} - 110) + 0.55 * ({_nn('lactate')} - 2) + 0.012 * ({_nn('c_reactive_protein')} - 20)
  - 0.05 * ({_nn('oxygen_saturation')} - 94) + 0.35 * diabetes + 0.40 * chronic_kidney_disease
  + 0.45 * infection_suspected + 0.38 * trauma_suspected
  + 0.65 * (CASE WHEN {_nn('shock_index')} > 1 THEN 1.0 WHEN {_nn('shock_index')} IS NOT NULL THEN 0.0 END) AS logit
  FROM c)
SELECT encounter_id, logit, 1 / (1 + exp(-logit)) AS probability FROM z
"""

INJECT_MISSING_CELLS_SQL = f"""
WITH {_DISTINCT_COHORT}
SELECT encounter_id, {', '.join(
    f"CASE WHEN ('0x' || substr(md5('42:{col}:' || encounter_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.03 "
    f"THEN NULL ELSE {col} END AS {col}" for col in ('bmi', *MEASUREMENTS))}
FROM c
"""

SCORE_COHORT_LOGISTIC_SQL = f"""
WITH {PROCESSED_FEATURES_SQL.strip()},
coef AS (SELECT * FROM model_coefficients WHERE model_key = 'logistic' AND model_version = '1.0.0'),
z AS (SELECT fx.encounter_id, sum(fx.x * coef.coefficient)
        + (SELECT coefficient FROM coef WHERE feature_name = '(intercept)') AS z
      FROM fx JOIN coef USING (feature_name) GROUP BY fx.encounter_id),
p AS (SELECT encounter_id, 1 / (1 + exp(-z)) AS predicted_probability FROM z)
SELECT encounter_id, '1.0.0' AS model_version, predicted_probability,
  (predicted_probability >= 0.5)::INTEGER AS predicted_label,
  CASE WHEN predicted_probability < 0.2 THEN 'low' WHEN predicted_probability < 0.5 THEN 'medium'
       ELSE 'high' END AS risk_group
FROM p
"""

_LINEAR = f"""
WITH {PROCESSED_FEATURES_SQL.strip()},
coef AS (SELECT * FROM model_coefficients WHERE model_key = 'logistic' AND model_version = '1.0.0')
"""

LINEAR_CONTRIBUTIONS_SQL = _LINEAR + """
SELECT encounter_id, feature_name, x AS feature_value, x * coefficient AS contribution,
  row_number() OVER (PARTITION BY encounter_id ORDER BY abs(x * coefficient) DESC, feature_index)::INTEGER AS rank
FROM fx JOIN coef USING (feature_name)
"""

PERTURBATION_CONTRIBUTIONS_SQL = _LINEAR + """,
z AS (SELECT fx.encounter_id, sum(fx.x * coef.coefficient)
        + (SELECT coefficient FROM coef WHERE feature_name = '(intercept)') AS z
      FROM fx JOIN coef USING (feature_name) GROUP BY fx.encounter_id),
d AS (SELECT fx.encounter_id, fx.feature_name, fx.feature_index,
        1 / (1 + exp(-(z.z + coef.coefficient * greatest(0.1 * abs(fx.x), 0.1)))) - 1 / (1 + exp(-z.z))
          AS contribution
      FROM fx JOIN coef USING (feature_name) JOIN z USING (encounter_id))
SELECT encounter_id, feature_name, contribution,
  row_number() OVER (PARTITION BY encounter_id ORDER BY abs(contribution) DESC, feature_index)::INTEGER AS rank
FROM d
"""

SCORE_COHORT_TREES_SQL = f"""
WITH RECURSIVE {PROCESSED_FEATURES_SQL.strip()},
walk AS (
  SELECT e.encounter_id, r.model_key, r.tree_id, 0 AS node_id
  FROM (SELECT DISTINCT encounter_id FROM fx) e
  CROSS JOIN (SELECT DISTINCT model_key, tree_id FROM model_trees) r
  UNION ALL
  SELECT w.encounter_id, w.model_key, w.tree_id,
    CASE WHEN f.x <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN model_trees n ON n.model_key = w.model_key AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN fx f ON f.encounter_id = w.encounter_id AND f.feature_name = n.feature_name
  WHERE n.left_child >= 0),
leaves AS (SELECT w.encounter_id, w.model_key, n.leaf_value FROM walk w
  JOIN model_trees n ON n.model_key = w.model_key AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child < 0),
p AS (SELECT encounter_id, model_key,
  CASE WHEN model_key = 'random_forest' THEN sum(coalesce(leaf_value, 0)) / count(*)
       ELSE 1 / (1 + exp(-sum(coalesce(leaf_value, 0)))) END
    AS predicted_probability FROM leaves GROUP BY encounter_id, model_key)
SELECT encounter_id, model_key, predicted_probability, (predicted_probability >= 0.5)::INTEGER AS predicted_label
FROM p
"""

RISK_BAND_SQL = """
WITH b AS (SELECT prediction_id, risk_level,
  CASE WHEN predicted_probability IS NULL OR predicted_probability < 0 OR predicted_probability > 1 THEN NULL
       WHEN predicted_probability < 0.3 THEN 'low' WHEN predicted_probability < 0.7 THEN 'medium'
       ELSE 'high' END AS risk_band,
  CASE WHEN predicted_probability IS NULL THEN 'missing'
       WHEN predicted_probability < 0 OR predicted_probability > 1 THEN 'out_of_range' END AS band_error
  FROM prediction_log)
SELECT prediction_id, risk_band, band_error,
  CASE WHEN risk_level IS NULL OR risk_band IS NULL THEN NULL ELSE risk_level = risk_band END AS matches_logged
FROM b
"""

RISK_BAND_COUNTS_SQL = f"""
WITH b AS ({RISK_BAND_SQL}), l AS (SELECT * FROM prediction_log JOIN b USING (prediction_id))
SELECT model_name, model_version, count(*) AS total,
  count(*) FILTER (WHERE risk_band = 'high') AS high_count,
  count(*) FILTER (WHERE risk_band = 'medium') AS medium_count,
  count(*) FILTER (WHERE risk_band = 'low') AS low_count,
  count(*) FILTER (WHERE risk_band IS NULL) AS invalid_count
FROM l GROUP BY model_name, model_version
"""

FEATURE_LABELS_SQL = """
SELECT feature_name, replace(regexp_replace(feature_name, '^(num__|cat__|remainder__)', ''), '_', ' ') AS label
FROM feature_transforms
"""

"""Split and preprocessing jobs: the stratified 60/20/20 split of labelled
encounters and the 26 model features fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions import clinical
from riskspark.operators import preprocess as pp
from riskspark.operators.features import add_features
from riskspark.session import run_folder
from riskspark.sources.tables import read_table

# Descriptions and units of the original cohort features.
FEATURE_DICTIONARY = {
    "age": ("Age at admission", "years"), "sex": ("Sex", ""), "bmi": ("Body mass index", "kg/m2"),
    "admission_type": ("Admission type", ""), "hypertension": ("Hypertension", "0/1"),
    "diabetes": ("Diabetes", "0/1"), "coronary_disease": ("Coronary disease", "0/1"),
    "chronic_kidney_disease": ("Chronic kidney disease", "0/1"),
    "infection_suspected": ("Suspected infection", "0/1"), "trauma_suspected": ("Suspected trauma", "0/1"),
    "heart_rate": ("Heart rate", "beats/min"), "systolic_bp": ("Systolic blood pressure", "mmHg"),
    "diastolic_bp": ("Diastolic blood pressure", "mmHg"), "respiratory_rate": ("Respiratory rate", "breaths/min"),
    "oxygen_saturation": ("Oxygen saturation", "%"), "temperature_c": ("Body temperature", "degC"),
    "hemoglobin": ("Haemoglobin", "g/L"), "white_blood_cell": ("White blood cell count", "10^9/L"),
    "platelet": ("Platelet count", "10^9/L"), "creatinine": ("Creatinine", "umol/L"),
    "lactate": ("Lactate", "mmol/L"), "c_reactive_protein": ("C-reactive protein", "mg/L"),
    "shock_index": ("Shock index (heart rate / systolic pressure)", "ratio"),
}


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.labelled_encounters(read_table(spark, data_dir, "cohort"))


def split_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.stratified_split(_labelled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test for every labelled encounter."""
    return split_cohort(spark, data_dir).select("encounter_id", "split", F.col("poor_outcome").cast("int"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and class counts of each split."""
    return pp.split_summary(split_cohort(spark, data_dir))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cohort(spark, data_dir).where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    return pp.class_weights(_train(spark, data_dir))


def balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced draws with replacement from the training split."""
    return pp.balanced_resample(_train(spark, data_dir))


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encounters to explain: all of them up to 200, else a seeded 200."""
    cohort = read_table(spark, data_dir, "cohort").dropDuplicates(["encounter_id"])
    return pp.explain_sample(cohort)


def fit_numeric_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill, mean and population std of every numeric feature on training rows."""
    fitted = pp.fit_numeric(_train(spark, data_dir))
    return spark.createDataFrame(fitted, "feature_name string, fill_value double, center double, scale double")


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode fill and one-hot vocabulary of sex and admission type on training rows."""
    fitted = pp.fit_categories(_train(spark, data_dir))
    rows = [(c, v, f"cat__{c}_{v}", i, fill) for c, fill, cats in fitted for i, v in enumerate(cats)]
    return spark.createDataFrame(
        rows, "source_column string, category string, output_name string, category_index int, "
              "fill_category string")


def feature_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort columns kept out of the model and why."""
    cols = read_table(spark, data_dir, "cohort").columns
    return spark.createDataFrame(pp.excluded_columns(cols), "excluded_column string, reason string")


def fit(spark: SparkSession, data_dir: str, folder: str):
    """The split cohort and the feature transforms fitted on its training rows.

    Distinct encounters are written to ``folder`` first, since every step reads them again.
    """
    _labelled(spark, data_dir).select("encounter_id", clinical.TARGET, *clinical.NUMERIC_FEATURES, *clinical.CATEGORICAL_FEATURES) \
        .write.mode("overwrite").parquet(f"{folder}/labelled")
    split = pp.stratified_split(spark.read.parquet(f"{folder}/labelled"))
    train = split.where(F.col("split") == "train")
    specs = pp.fitted_specs(pp.fit_numeric(train), pp.fit_categories(train))
    return split, specs


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original features with type and treatment flag, stacked on the fitted
    output names in model order."""
    cohort = read_table(spark, data_dir, "cohort")
    excluded = {c for c, _ in pp.excluded_columns(cohort.columns)}
    rows = []
    for f in cohort.schema.fields:
        if f.name in excluded:
            continue
        kind = "categorical" if isinstance(f.dataType, T.StringType) else "numeric"
        desc, unit = FEATURE_DICTIONARY.get(f.name, ("", ""))
        rows.append(("original", f.name, f.name, kind, desc, unit))
    _, specs = fit(spark, data_dir, run_folder(spark, "feature_catalog"))
    for s in specs:
        desc, unit = FEATURE_DICTIONARY.get(s.source, ("", ""))
        if s.kind == "categorical":
            desc, unit = f"{desc}: {s.category}", "0/1"
        else:
            desc = f"{desc}, standardised"
        rows.append(("processed", s.name, s.source, s.kind, desc, unit))
    return spark.createDataFrame(rows, "table_type string, feature_name string, source_column string, "
                                       "feature_type string, description string, unit string")


def cohort_preprocessing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the cohort and build the model features fitted on training rows;
    writes the feature table partitioned by split, the fitted statistics and
    the split summary."""
    out = out_dir or run_folder(spark, "preprocessing")
    split, specs = fit(spark, data_dir, out)
    feats = add_features(split, specs, keep=["encounter_id", "split", F.col("poor_outcome").cast("int")])
    feats.write.mode("overwrite").partitionBy("split").parquet(f"{out}/features")
    pp.specs_frame(spark, specs).write.mode("overwrite").parquet(f"{out}/fitted_transforms")
    stored = spark.read.parquet(f"{out}/features")
    pp.split_summary(stored).write.mode("overwrite").parquet(f"{out}/split_summary")
    return stored.select("encounter_id", "split", "poor_outcome", *[s.name for s in specs])


# ------------------------------------------------------------------ SQL statements

_SPLIT_CTE = """
c AS (SELECT DISTINCT ON (encounter_id) * FROM cohort WHERE poor_outcome IS NOT NULL ORDER BY encounter_id),
counts AS (SELECT poor_outcome AS y, count(*) AS n_c FROM c GROUP BY 1),
t AS (SELECT ceil(0.2 * sum(n_c))::BIGINT AS k, sum(n_c) AS n FROM counts),
q1 AS (SELECT y, n_c, (k * n_c) // n AS fl, (k * n_c) % n AS rem, k FROM counts, t),
q1r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, y) AS rr, k - sum(fl) OVER () AS lft FROM q1),
tq AS (SELECT y, n_c, fl + (CASE WHEN rr <= lft THEN 1 ELSE 0 END) AS test_c FROM q1r),
r AS (SELECT y, n_c - test_c AS m_c, test_c FROM tq),
v AS (SELECT ceil(0.25 * sum(m_c))::BIGINT AS k, sum(m_c) AS n FROM r),
q2 AS (SELECT y, test_c, (k * m_c) // n AS fl, (k * m_c) % n AS rem, k FROM r, v),
q2r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, y) AS rr, k - sum(fl) OVER () AS lft FROM q2),
quota AS (SELECT y, test_c, fl + (CASE WHEN rr <= lft THEN 1 ELSE 0 END) AS val_c FROM q2r),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY poor_outcome ORDER BY
             ('0x' || substr(md5('42:split:' || encounter_id::VARCHAR), 1, 8))::BIGINT, encounter_id) AS rk
           FROM c),
s AS (SELECT ranked.*, CASE WHEN rk <= test_c THEN 'test' WHEN rk <= test_c + val_c THEN 'validation'
             ELSE 'train' END AS split
      FROM ranked JOIN quota ON quota.y = ranked.poor_outcome)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_SPLIT_CTE.strip()}
SELECT encounter_id, split, poor_outcome FROM s
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_SPLIT_CTE.strip()}
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE poor_outcome = 1) AS positive_count,
  count(*) FILTER (WHERE poor_outcome = 0) AS negative_count,
  count(*) FILTER (WHERE poor_outcome = 1) / count(*)::DOUBLE AS positive_rate
FROM s GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_SPLIT_CTE.strip()},
k AS (SELECT poor_outcome AS class_label, count(*) AS n_class FROM s WHERE split = 'train' GROUP BY 1),
tot AS (SELECT sum(n_class) AS n, sum(n_class) FILTER (WHERE class_label = 1) AS pos,
          sum(n_class) FILTER (WHERE class_label = 0) AS neg FROM k)
SELECT class_label, n_class, n / (2.0 * n_class) AS weight,
  CASE WHEN coalesce(pos, 0) = 0 THEN 1.0 ELSE coalesce(neg, 0) / pos::DOUBLE END AS pos_weight
FROM k, tot
"""


def _nn(c):
    return f"(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"


_NUMERIC_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_nn(c)} AS x FROM s WHERE split = 'train'" for c in clinical.NUMERIC_FEATURES)

FIT_NUMERIC_TRANSFORMS_SQL = f"""
WITH {_SPLIT_CTE.strip()},
l AS ({_NUMERIC_ROWS}),
m AS (SELECT feature, quantile_cont(x, 0.5) AS med FROM l GROUP BY feature HAVING count(x) > 0),
f AS (SELECT l.feature, coalesce(l.x, m.med) AS x, m.med FROM l JOIN m USING (feature))
SELECT feature AS feature_name, any_value(med) AS fill_value, avg(x) AS center,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM f GROUP BY feature
"""


def _canon(col, vocab):
    key = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    arms = " ".join(f"WHEN {key} IN ({', '.join(repr(s) for s in spell)}) THEN '{canon}'"
                    for canon, spell in vocab.items())
    return f"(CASE {arms} END)"


_CAT_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS source_column, {_canon(c, clinical.CATEGORY_VOCABULARIES[c])} AS v FROM s "
    f"WHERE split = 'train'" for c in clinical.CATEGORICAL_FEATURES)

FIT_CATEGORY_VOCABULARY_SQL = f"""
WITH {_SPLIT_CTE.strip()},
l AS ({_CAT_ROWS}),
k AS (SELECT source_column, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY ALL),
mode AS (SELECT source_column, v AS fill_category FROM
           (SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY n DESC, v) AS r FROM k) WHERE r = 1),
filled AS (SELECT DISTINCT l.source_column, coalesce(l.v, mode.fill_category) AS category, mode.fill_category
           FROM l JOIN mode USING (source_column))
SELECT source_column, category, 'cat__' || source_column || '_' || category AS output_name,
  (row_number() OVER (PARTITION BY source_column ORDER BY category) - 1)::INTEGER AS category_index, fill_category
FROM filled
"""

FEATURE_EXCLUSIONS_SQL = """
SELECT * FROM (VALUES ('encounter_id', 'id'), ('study_patient_code', 'id'), ('encounter_code', 'id'),
  ('vasopressor_used', 'treatment'), ('mechanical_ventilation', 'treatment'),
  ('poor_outcome_probability_demo', 'leakage'), ('poor_outcome', 'target'),
  ('admission_time', 'timestamp'), ('recorded_at', 'timestamp')) AS t(excluded_column, reason)
"""

COHORT_PREPROCESSING_SQL = f"""
WITH {_SPLIT_CTE.strip()},
l AS ({_NUMERIC_ROWS}),
m AS (SELECT feature, quantile_cont(x, 0.5) AS med FROM l GROUP BY feature),
f AS (SELECT l.feature, coalesce(l.x, m.med) AS x FROM l JOIN m USING (feature)),
st AS (SELECT feature, avg(x) AS mu, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd
       FROM f GROUP BY feature),
p AS (SELECT * FROM m JOIN st USING (feature)
      PIVOT (any_value(med) AS med, any_value(mu) AS mu, any_value(sd) AS sd FOR feature IN
        ({', '.join(repr(c) for c in clinical.NUMERIC_FEATURES)}))),
lc AS ({_CAT_ROWS}),
kc AS (SELECT source_column, v, count(*) AS n FROM lc WHERE v IS NOT NULL GROUP BY ALL),
mode AS (SELECT source_column, v AS fill FROM
           (SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY n DESC, v) AS r FROM kc) WHERE r = 1)
SELECT s.encounter_id, s.split, s.poor_outcome,
  {', '.join(f"(coalesce({_nn('s.' + c)}, p.{c}_med) - p.{c}_mu) / p.{c}_sd AS num__{c}"
             for c in clinical.NUMERIC_FEATURES)},
  {', '.join(f"CASE WHEN coalesce({_canon('s.' + c, clinical.CATEGORY_VOCABULARIES[c])}, "
             f"(SELECT fill FROM mode WHERE source_column = '{c}')) = '{v}' THEN 1.0 ELSE 0.0 END::DOUBLE AS cat__{c}_{v}"
             for c in clinical.CATEGORICAL_FEATURES for v in sorted(clinical.CATEGORY_VOCABULARIES[c]))}
FROM s CROSS JOIN p
"""

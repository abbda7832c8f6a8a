"""Cases at the edges: repeated headers, exact rounding, signed zeros, empty tables, changed inputs."""

from __future__ import annotations
from riskspark.operators.profile import quality_alerts, variable_types
from riskspark.plans import registry, scoring
from riskspark.sources.files import read_csv
from riskspark.sources.uploads import parse_uploads


def test_repeated_headers_take_free_suffixes_and_stop_no_other_file(spark):
    files = spark.createDataFrame(
        [(1, "a.csv", "utf-8", bytearray(b"age,age,age_2\n1,2,3\n")), (2, "b.csv", "utf-8", bytearray(b"age,bmi\n4,5\n"))],
        "file_id long, file_name string, encoding_hint string, content binary")
    cells = {r["file_id"]: r["cells"] for r in parse_uploads(files).collect()}
    assert cells == {1: {"age": "1", "age_2": "2", "age_2_2": "3"}, 2: {"age": "4", "bmi": "5"}}


def test_signed_zeros_are_one_value(spark):
    rows = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x double")
    assert variable_types(rows).first()["unique_count"] == 2


def test_empty_cohort_has_one_outcome_alert(spark):
    alerts = quality_alerts(spark.createDataFrame([], "poor_outcome int, age double"))
    assert alerts.where("alert_type = 'outcome'").select("alert_level", "variable_name").collect() == [("ERROR", "poor_outcome")]


def test_changed_files_change_the_registry_entry(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/cohort.parquet")
    before = registry.entry_path(spark, str(tmp_path), "model", {})
    assert registry.entry_path(spark, str(tmp_path), "model", {}) == before
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/cohort.parquet")
    assert registry.entry_path(spark, str(tmp_path), "model", {}) != before


def test_only_an_absent_path_gives_an_empty_table(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_csv(spark, f"{tmp_path}/none.csv", schema, missing_ok=True).count() == 0


def test_scored_cohort_keeps_its_columns(spark, sf_small, tmp_path):
    scored = scoring.score_cohort_logistic(spark, sf_small, out_dir=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/scored_cohort")
    assert {"age", "poor_outcome", "predicted_probability"} <= set(stored.columns)
    assert stored.count() == scored.count()

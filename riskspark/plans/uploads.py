"""Jobs over uploaded CSV files: cell scan, normalised model inputs and
gradient-boosting scoring ranked within each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.clinical import FLAGS, MEASUREMENTS
from riskspark.operators import scoring as sc
from riskspark.operators.features import add_features, load_feature_specs
from riskspark.operators.ordering import global_row_number
from riskspark.session import run_folder
from riskspark.sources import uploads as up
from riskspark.sources.tables import read_table

#: The columns that models take, in their order.
INPUT_COLUMNS = ("age", "sex", "bmi", "admission_type", *FLAGS, *MEASUREMENTS, "shock_index")


def upload_csv_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data cell of every uploaded file, under its canonical column
    name; writes the per-file encoding and line-count report."""
    files = read_table(spark, data_dir, "upload_files")
    folder = out_dir or run_folder(spark, "upload_scan")
    up.file_report(files).write.mode("overwrite").parquet(f"{folder}/file_report")
    return up.cells_long(up.parse_uploads(files))


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding and number of data lines of every uploaded file, and whether it is empty or damaged."""
    return up.file_report(read_table(spark, data_dir, "upload_files"))


def upload_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing cells, distinct values and value range of every column of every uploaded file."""
    return up.column_quality(read_table(spark, data_dir, "upload_files"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded data line in the input columns of the models, in their order, as raw text."""
    return up.conformed_rows(up.parse_uploads(read_table(spark, data_dir, "upload_files")), INPUT_COLUMNS)


def upload_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed canonical inputs of every uploaded data line."""
    rows = up.normalized_inputs(up.parse_uploads(read_table(spark, data_dir, "upload_files")))
    return rows.select("file_id", "line_number", "sex", "admission_type", "age", "diabetes",
                       "infection_suspected", "heart_rate", "systolic_bp", "lactate", "hemoglobin", "shock_index")


def score_uploads(spark: SparkSession, data_dir: str, model_key: str = "gradient_boosting") -> DataFrame:
    files = read_table(spark, data_dir, "upload_files")
    rows = up.normalized_inputs(up.parse_uploads(files))
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    ens = sc.load_ensembles(read_table(spark, data_dir, "model_trees"))[model_key]
    feats = add_features(rows, specs, keep=["file_id", "line_number", "study_patient_code"])
    p = F.col("predicted_probability")
    scored = feats.select("file_id", "line_number", "study_patient_code",
                          sc.ensemble_probability(ens).alias("predicted_probability")).select(
        "*", (p >= 0.5).cast("int").alias("predicted_label"), sc.risk_band(p).alias("risk_group"))
    ranked = global_row_number(scored, ["file_id"], [p.desc(), F.col("line_number").asc()], "risk_rank")
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def upload_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every uploaded row with the gradient-boosting model, band it and
    rank it within its file; writes the scored rows as CSV with a header,
    band counts per file, and the report of empty or undecodable files."""
    folder = out_dir or run_folder(spark, "upload_scoring")
    scored = score_uploads(spark, data_dir)
    scored.write.mode("overwrite").parquet(f"{folder}/scored")
    stored = spark.read.parquet(f"{folder}/scored")
    stored.write.mode("overwrite").option("header", True).csv(f"{folder}/scored_csv")
    stored.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("risk_group") == "high").alias("high"),
        F.count_if(F.col("risk_group") == "medium").alias("medium"),
        F.count_if(F.col("risk_group") == "low").alias("low")).write.mode("overwrite").parquet(f"{folder}/band_counts")
    report = up.file_report(read_table(spark, data_dir, "upload_files"))
    report.where(F.col("is_empty") | ~F.col("decoded_cleanly")).write.mode("overwrite").parquet(f"{folder}/problem_files")
    return stored.select("file_id", "line_number", "study_patient_code", "predicted_probability",
                         "predicted_label", "risk_group", "risk_rank")

"""Scoring of JSON requests, single records or batches, one result per record.

The per-record transform is a chain of column expressions over a
``score_requests`` frame, so :func:`score_request_frame` serves both the batch
job and the streaming query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.clinical import SERVING_BANDS
from riskspark.functions.core import sigmoid
from riskspark.operators import scoring as sc
from riskspark.operators import treeshap as ts
from riskspark.operators.features import feature_columns, load_feature_specs
from riskspark.session import run_folder
from riskspark.sources import requests as rq
from riskspark.sources.tables import read_table

RESULT_COLUMNS = ("request_id", "record_index", "model_key", "status", "violations",
                  "predicted_probability", "predicted_label", "risk_level")


class RequestModels:
    """Compiled stored models used to score requests."""

    def __init__(self, spark: SparkSession, data_dir: str, model_version: str = "1.0.0"):
        self.specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
        self.intercept, self.coefs = sc.load_logistic(read_table(spark, data_dir, "model_coefficients"),
                                                      model_version)
        self.ensembles = sc.load_ensembles(read_table(spark, data_dir, "model_trees"))

    def probability(self):
        key = F.col("model_key")
        out = F.when(key == "logistic", sigmoid(sc.linear_logit(self.intercept, self.coefs)))
        for name, ens in sorted(self.ensembles.items()):
            out = out.when(key == name, sc.ensemble_probability(ens))
        return out


def score_request_frame(requests: DataFrame, models: RequestModels, with_features: bool = False) -> DataFrame:
    """Validate and score every record of a frame of requests."""
    recs = rq.validated(rq.request_records(requests))
    keep = ["request_id", "record_index", "model_key", "status", "violations"]
    inputs = rq.model_inputs(recs, keep)
    feats = inputs.select(*keep, *feature_columns(models.specs))
    ok = F.col("status") == "ok"
    p = F.when(ok, models.probability())
    scored = feats.select("*", p.alias("predicted_probability"))
    scored = scored.withColumn("predicted_label", (F.col("predicted_probability") >= 0.5).cast("int")) \
        .withColumn("risk_level", sc.risk_band(F.col("predicted_probability"), SERVING_BANDS))
    return scored if with_features else scored.select(*RESULT_COLUMNS)


def _explanations(scored: DataFrame, models: RequestModels, n: int = 10) -> DataFrame:
    """The n largest feature contributions of each scored record: coefficient times
    value for the logistic model, tree Shapley values for the ensembles."""
    names = [s.name for s in models.specs]
    keys = ["request_id", "record_index"]
    ok = scored.where(F.col("status") == "ok")
    parts = [ok.where(F.col("model_key") == "logistic").select(
        *keys, F.array(*[F.lit(models.coefs.get(c, 0.0)) * F.col(c) for c in names]).alias("shap"),
        F.array(*names).alias("feature_values"))]
    for key, ens in sorted(models.ensembles.items()):
        parts.append(ts.shap_arrays(ok.where(F.col("model_key") == key), ens, names, key=keys).select(*keys, "shap", "feature_values"))
    largest = F.transform(F.slice(ts.ranked_items(names), 1, n), lambda x: F.struct(
        x["rank"].alias("rank"), x["feature_name"].alias("feature_name"), x["feature_value"].alias("feature_value"),
        x["shap_value"].alias("contribution"),
        F.when(x["shap_value"] > 0, "increase_risk").otherwise("decrease_risk").alias("direction")))
    return reduce(DataFrame.unionByName, parts).select(*keys, largest.alias("explanation"))


def build_responses(requests: DataFrame, scored: DataFrame, models: RequestModels) -> DataFrame:
    """One JSON response per request, with its records in order, and counts of records by risk band.

    ``scored`` holds the records with their processed features.  Records that were not
    scored carry their status and violations and an empty explanation; a request
    without records has an empty list.
    """
    keys = ["request_id", "record_index"]
    record = F.struct(
        "record_index", "model_key", "status", "violations", F.col("predicted_probability").alias("probability"), "predicted_label",
        "risk_level", F.coalesce("explanation", F.array().cast("array<struct<rank:int,feature_name:string,"
                                 "feature_value:double,contribution:double,direction:string>>")).alias("explanation"))
    counts = [F.count_if((F.col("status") == "ok") & (F.col("risk_level") == band)).alias(f"{band}_risk_count")
              for band in ("high", "medium", "low")]
    answered = scored.select(*RESULT_COLUMNS).join(_explanations(scored, models), keys, "left").groupBy("request_id").agg(
        F.count("*").alias("n_records"), *counts, F.array_sort(F.collect_list(record)).alias("records"))
    found = requests.select("request_id").join(answered, "request_id", "left")
    return found.select(
        "request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in answered.columns[1:-1]],
        F.when(F.col("records").isNull(), '{"records":[]}').otherwise(F.to_json(F.struct("records"))).alias("response"))


def _scored_requests(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, RequestModels]:
    models = RequestModels(spark, data_dir)
    scored = score_request_frame(read_table(spark, data_dir, "score_requests"), models, with_features=True)
    scored.write.mode("overwrite").parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored"), models


def request_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every scoring request with one JSON response that explains each scored record."""
    scored, models = _scored_requests(spark, data_dir, out_dir or run_folder(spark, "request_responses"))
    return build_responses(read_table(spark, data_dir, "score_requests"), scored, models)


def request_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One result per request record; writes the JSON response of each request."""
    folder = out_dir or run_folder(spark, "request_scoring")
    scored, models = _scored_requests(spark, data_dir, folder)
    build_responses(read_table(spark, data_dir, "score_requests"), scored, models).select("request_id", "response") \
        .write.mode("overwrite").json(f"{folder}/responses")
    return scored.select(*RESULT_COLUMNS)

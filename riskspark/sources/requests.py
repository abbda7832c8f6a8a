"""JSON scoring requests: parse, expand batches into records and validate.

Payloads are parsed into Spark's VARIANT type, which keeps the JSON type of
every value, so a number sent as text is told apart from a number.  A batch
payload ``{"patients": [...]}`` becomes one row per record; a single payload
is record 0.  Validation is a set of column expressions: it is the same in a
batch job and in a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.clinical import (FLAGS, REQUEST_ADMISSION, REQUEST_BOUNDS, REQUEST_SEX)
from riskspark.session import shuffle_partitions

KNOWN_MODELS = ("logistic", "random_forest", "gradient_boosting", "deep_mlp")
UNAVAILABLE_MODELS = ("deep_mlp",)
DEFAULT_MODEL = "gradient_boosting"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field(rec: Column, name: str) -> Column:
    return F.variant_get(rec, f"$.{name}", "variant")


def _json_type(rec: Column, name: str) -> Column:
    return F.schema_of_variant(_field(rec, name))


def _is_number(rec: Column, name: str) -> Column:
    t = _json_type(rec, name)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _number(rec: Column, name: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", "double")


def _text(rec: Column, name: str) -> Column:
    return F.when(_json_type(rec, name) == "STRING", F.try_variant_get(rec, f"$.{name}", "string"))


def request_records(requests: DataFrame) -> DataFrame:
    """One row per record: request_id, record_index, the parsed record
    (NULL when the payload is not valid JSON) and the resolved model key."""
    # Parse each payload once, below the explode: expressions listed beside a
    # generator are evaluated per generated row, which would parse a batch
    # payload once for every record in it.
    parsed = requests.select("request_id", "model_key", F.try_parse_json(F.col("payload")).alias("_v"))
    v = F.col("_v")
    patients = F.variant_get(v, "$.patients", "variant")
    is_batch = F.schema_of_variant(patients).startswith("ARRAY")
    records = F.when(v.isNull(), F.array(F.lit(None).cast("variant"))) \
        .when(is_batch, F.variant_get(v, "$.patients", "array<variant>")) \
        .otherwise(F.array(v))
    model = F.coalesce(F.col("model_key"), F.try_variant_get(v, "$.model_key", "string"), F.lit(DEFAULT_MODEL))
    heads = parsed.select("request_id", v.isNull().alias("_bad_json"), model.alias("model_key"),
                          records.alias("_records"))
    # The outer form keeps Spark from inferring a non-empty-array filter and
    # pushing it (with its parse) below the projection; an empty batch gives a
    # NULL position, which is dropped, as a plain explode would.
    # One batch payload can hold a large share of all records; spreading the
    # records by their key gives validation and scoring every task's worth.
    out = heads.select("request_id", "_bad_json", "model_key",
                       F.posexplode_outer("_records").alias("record_index", "record")) \
        .where(F.col("record_index").isNotNull()) \
        .withColumn("record_index", F.col("record_index").cast("int"))
    return out.repartition(shuffle_partitions(requests.sparkSession), "request_id", "record_index")


def violations(rec: Column) -> Column:
    """Sorted names of the fields that break their rule."""
    checks = []
    for name, (lo, hi) in REQUEST_BOUNDS.items():
        x = _number(rec, name)
        checks.append(((~F.coalesce(_is_number(rec, name), F.lit(False))) | (x < lo) | (x > hi) | x.isNull(), name))
    for name in FLAGS:
        x = _number(rec, name)
        checks.append(((~F.coalesce(_is_number(rec, name), F.lit(False))) | ~x.isin(0.0, 1.0) | x.isNull(), name))
    checks.append((~F.coalesce(_text(rec, "sex").isin(*REQUEST_SEX), F.lit(False)), "sex"))
    checks.append((~F.coalesce(_text(rec, "admission_type").isin(*REQUEST_ADMISSION), F.lit(False)),
                   "admission_type"))
    si_type = _json_type(rec, "shock_index")
    si_present = si_type.isNotNull() & (si_type != "VOID")
    checks.append((si_present & (~F.coalesce(_is_number(rec, "shock_index"), F.lit(False))
                                 | (_number(rec, "shock_index") < 0)), "shock_index"))
    flagged = F.array(*[F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for bad, name in checks])
    return F.array_sort(F.array_compact(flagged))


def validated(records: DataFrame) -> DataFrame:
    """Add ``violations`` and ``status``: invalid_json, invalid, unknown_model,
    model_unavailable or ok."""
    rec = F.col("record")
    bad = F.when(F.col("_bad_json"), F.array().cast("array<string>")).otherwise(violations(rec))
    status = (F.when(F.col("_bad_json"), F.lit("invalid_json"))
              .when(F.size(bad) > 0, F.lit("invalid"))
              .when(~F.col("model_key").isin(*KNOWN_MODELS), F.lit("unknown_model"))
              .when(F.col("model_key").isin(*UNAVAILABLE_MODELS), F.lit("model_unavailable"))
              .otherwise(F.lit("ok")))
    return records.withColumn("violations", bad).withColumn("status", status)


def model_inputs(records: DataFrame, keep) -> DataFrame:
    """Cohort-unit inputs of each record: haemoglobin from g/dL to g/L, the
    shock index derived when absent (1 when systolic pressure <= 0), and
    categories in the cohort vocabulary."""
    rec = F.col("record")
    cols = [F.col(c) for c in keep]
    for name in REQUEST_BOUNDS:
        x = _number(rec, name)
        cols.append((x * 10.0 if name == "hemoglobin" else x).alias(name))
    for name in FLAGS:
        cols.append(_number(rec, name).alias(name))
    hr, sbp = _number(rec, "heart_rate"), _number(rec, "systolic_bp")
    given = F.when(_is_number(rec, "shock_index"), _number(rec, "shock_index"))
    derived = F.when(sbp <= 0, F.lit(1.0)).otherwise(hr / sbp)
    cols.append(F.coalesce(given, derived).alias("shock_index"))
    cols.append(F.lower(_text(rec, "sex")).alias("sex"))
    cols.append(F.lower(_text(rec, "admission_type")).alias("admission_type"))
    return records.select(*cols)

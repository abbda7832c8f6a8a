"""File sources and sinks: CSV tables with missing-value tokens, CSV files in
mixed encodings, prediction files discovered by partition folders, and the
split feature table.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.core import narrowest_type, strip_text
from riskspark.session import path_exists
from riskspark.sources.uploads import MISSING_TOKENS, decode_uploads

PREDICTION_COLUMNS = ("true_label", "predicted_probability", "predicted_label")
#: Types of known columns in prediction files; others are text.
PREDICTION_TYPES = {"row_id": T.LongType(), "true_label": T.IntegerType(), "predicted_probability": T.DoubleType(),
                    "predicted_label": T.IntegerType()}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing_ok: bool = False) -> DataFrame:
    """A CSV table with a header.  Every missing-value token becomes NULL
    (the reader accepts only one ``nullValue``, so the others are mapped in a
    projection before any cast).  Without ``schema`` each column gets the
    narrowest type that all its cells fit, found in one pass.  With ``missing_ok``
    an absent path gives an empty table with ``schema``."""
    if missing_ok and schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cleaned = raw.select(*[F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS) | (F.col(f"`{c}`") == ""), None)
                           .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        found = cleaned.agg(*[narrowest_type(F.col(f"`{c}`")).alias(c) for c in cleaned.columns]).first().asDict()
        return cleaned.select(*[
            F.col(f"`{c}`") if kind in ("string", "empty") else strip_text(F.col(f"`{c}`")).cast(kind).alias(c)
            for c, kind in found.items()])
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in cleaned.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_mixed_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Decode CSV files that may be UTF-8 (with or without BOM) or GBK: the
    files are read as binary, classified and decoded per file; returns one
    row per file with ``path``, ``encoding`` and ``text`` for parsing."""
    files = spark.read.format("binaryFile").load(path).select(
        F.col("path"), F.col("content"), F.xxhash64("path").alias("file_id"))
    return decode_uploads(files).select("path", "encoding", "text")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as CSV part files with a header line each (UTF-8,
    no byte-order mark)."""
    df.write.mode(mode).option("header", True).csv(path)


def write_predictions(pred: DataFrame, path: str) -> None:
    """Store predictions as CSV files with a header, in ``model_key=/split=`` folders."""
    pred.write.mode("overwrite").partitionBy("model_key", "split").option("header", True).csv(path)


def _file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below a folder by the column names in their own first line, which executors read."""
    lines = spark.read.text(path).select("value", F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"), F.col("_metadata.file_path").alias("file"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {tuple(next(csv.reader([r["header"]]))): [unquote(file) for file in r["files"]] for r in first.groupBy("header").agg(
        F.collect_list("file").alias("files")).collect()}


def scan_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the CSV files in ``model_key=/split=`` folders, with model and split.

    Models and splits are those whose folders exist, and keep the exact text of
    the folder names.  Files may order their columns differently.  Fails when there
    is no file, or when any file lacks a required column or holds a malformed row.
    """
    headers = _file_headers(spark, path) if path_exists(spark, path) else {}
    if not headers:
        raise ValueError(f"no prediction files under {path}")
    for names, found in headers.items():
        if missing := [c for c in PREDICTION_COLUMNS if c not in names]:
            raise ValueError(f"{found[0]} lacks columns: {missing}")
    parts = []
    for names, found in headers.items():
        schema = T.StructType([T.StructField(c, PREDICTION_TYPES.get(c, T.StringType())) for c in (*names, "model_key", "split")])
        parts.append(spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("basePath", path).csv(found))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("model_key", "split", *[c for c in rows.columns if c not in ("model_key", "split")])


def read_split(spark: SparkSession, features_path: str, split: str) -> DataFrame:
    """One split of a feature table written with ``partitionBy('split')``;
    only that split's folder is read (partition pruning)."""
    return spark.read.parquet(features_path).where(F.col("split") == split)

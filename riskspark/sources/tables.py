"""Readers for the Parquet tables a data folder holds.

Each table is one Parquet file or folder named ``<table>.parquet``.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CLINICAL_TABLES = (
    "cohort", "patients", "predictions", "prediction_log", "score_requests",
    "upload_files", "training_history", "feature_transforms",
    "model_coefficients", "model_trees",
)

# Tables that hold fitted model parameters; they are small by construction and
# are read into the driver to become literals in column expressions.
MODEL_TABLE_ROW_LIMIT = 200_000

# Larger models are kept as number arrays, in the driver and in every Python
# worker; so many nodes or weights take less than 1 GB there.
MODEL_ARRAY_ROW_LIMIT = 10_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def collect_model_table(df: DataFrame, limit: int = MODEL_TABLE_ROW_LIMIT) -> list:
    """Collect a model-parameter table, refusing one that is not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"model table has more than {limit} rows; it is not a parameter table")
    return rows


def model_frame(df: DataFrame, limit: int = MODEL_ARRAY_ROW_LIMIT) -> pd.DataFrame:
    """A model table as a pandas frame, refusing one that is too large to keep in every worker."""
    rows = df.limit(limit + 1).toPandas()
    if len(rows) > limit:
        raise ValueError(f"model table has more than {limit} rows")
    return rows

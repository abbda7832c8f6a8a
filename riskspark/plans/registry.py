"""A small registry of trained models: training jobs publish the folder of
their run, and jobs that only need a trained model (scoring, importances)
reuse it instead of fitting again.

An entry is keyed by the model name, its parameters and the identity of the
input tables (path, size and modification time of local files), so changed
inputs or parameters never reuse a stale model.  Entries live under the
checkpoint root and are one-row Parquet tables naming the run folder.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import SparkSession

from riskspark.session import checkpoint_root, path_exists
from riskspark.sources.tables import table_path


def _table_identity(spark: SparkSession, data_dir: str, tables) -> list:
    """Length and modification time of every file of the tables, on any storage."""
    jvm, out = spark.sparkContext._jvm, []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            out.append([name, status.getPath().getName(), status.getLen(), status.getModificationTime()])
    return sorted(out)


def entry_path(spark: SparkSession, data_dir: str, model: str, params: dict, tables=("cohort",)) -> str:
    ident = json.dumps([os.path.abspath(data_dir) if "://" not in data_dir else data_dir, model,
                        sorted((k, str(v)) for k, v in params.items()), _table_identity(spark, data_dir, tables)])
    key = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/model_registry/{model}-{key}"


def publish(spark: SparkSession, entry: str, run_folder: str) -> None:
    spark.createDataFrame([(run_folder,)], "run_folder string").write.mode("overwrite").parquet(entry)


def lookup(spark: SparkSession, entry: str) -> str | None:
    """The registered run folder, or None when nothing is registered."""
    if not path_exists(spark, entry):
        return None
    rows = spark.read.parquet(entry).collect()
    return rows[0]["run_folder"] if rows else None

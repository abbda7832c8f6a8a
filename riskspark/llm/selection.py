"""Dropping documents from a table by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import run_folder

#: Up to so many ids are broadcast (8 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to a folder of its own and read back."""
    path = run_folder(frame.sparkSession, name) + "/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_row_keys(documents: DataFrame, key: str) -> DataFrame:
    """The documents with a number of its own for each row, written so that the numbers stay."""
    return written(documents.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")


def drop_ids(documents: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``documents`` without the rows whose ``id_col`` is in ``ids`` (one column, written already)."""
    ids = ids.toDF("__gone")
    few = ids.count() <= BROADCAST_IDS
    return documents.join(F.broadcast(ids) if few else ids, F.col(id_col).eqNullSafe(F.col("__gone")), "left_anti")

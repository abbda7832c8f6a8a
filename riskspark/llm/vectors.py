"""Sums of equally long number vectors that tasks have gathered over their rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: What one task hands on: a named vector in parts, and the branch that sums it first.
SCHEMA = "name string, part int, branch int, values binary"
PART_LENGTH = 1 << 13
BRANCHES = 64


def vector_parts(name: str, vector: np.ndarray) -> pa.RecordBatch:
    """Rows of SCHEMA for this task's share of a vector of doubles."""
    parts = [vector[k:k + PART_LENGTH].astype("<f8").tobytes() for k in range(0, len(vector), PART_LENGTH)]
    branch = TaskContext.get().partitionId() % BRANCHES
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(parts), pa.string()), pa.array(range(len(parts)), pa.int32()),
         pa.array([branch] * len(parts), pa.int32()), pa.array(parts, pa.binary())], ["name", "part", "branch", "values"])


def _sum(frame: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(frame["values"].iloc[0]) // 8)
    for values in frame["values"]:
        total += np.frombuffer(values, "<f8")
    return frame.iloc[:1].assign(values=total.tobytes())


def sum_vectors(shares: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """The sum of each named vector, added up on the executors in two levels.

    More than ``limit`` parts in all are refused, so the driver gets a bounded result.
    """
    for keys in (["name", "part", "branch"], ["name", "part"]):
        shares = shares.groupBy(*keys).applyInPandas(_sum, SCHEMA)
    rows = shares.select("name", "part", "values").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the sums have more than {limit} parts")
    parts: dict[str, dict[int, np.ndarray]] = {}
    for row in rows:
        parts.setdefault(row["name"], {})[row["part"]] = np.frombuffer(row["values"], "<f8")
    return {name: np.concatenate([found[k] for k in sorted(found)]) for name, found in parts.items()}

"""Tables that only grow: a base that is never copied or changed, and batches of additions.

A batch counts from the moment its one-row commit is written.  The commit names the
batch, its folder, its number of rows and its largest id, so an append needs no old
rows to continue the ids, and a job that is run again under the same batch name adds
nothing twice.  One job at a time may append to a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "batch string, path string, n_rows long, last_id long"
BASE = "base"


@dataclass(frozen=True)
class GrowingTable:
    """``schema`` lists the columns that readers get, with ``id_col`` among them."""

    spark: SparkSession
    folder: str
    schema: str
    id_col: str

    def start(self, base: str | None = None) -> None:
        """Begin the table with the rows of a Parquet path, which stay where they are, or with none."""
        self._commit(BASE, base)

    def _commit(self, batch: str, path: str | None) -> None:
        found = (0, None)
        if path:
            found = tuple(self.spark.read.parquet(path).agg(F.count("*"), F.max(self.id_col)).first())
        self.spark.createDataFrame([(batch, path, *found)], COMMIT).write.mode("append").parquet(f"{self.folder}/commits")

    def commits(self) -> DataFrame:
        """One row per batch; of a batch that was committed twice only one counts."""
        rows = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits")
        return rows.groupBy("batch").agg(F.min(F.struct("path", "n_rows", "last_id")).alias("c")).select("batch", "c.*")

    def read(self) -> DataFrame:
        """All committed rows."""
        paths = [r["path"] for r in self.commits().where("path is not null").orderBy("path").collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def last_id(self) -> int:
        return self.commits().agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]

    def n_rows(self) -> int:
        return self.commits().agg(F.sum("n_rows")).first()[0]

    def append(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Add the rows, unless ``batch`` was added before, and return those of the batch as stored."""
        batch = batch or uuid.uuid4().hex
        done = self.commits().where(F.col("batch") == batch).first()
        path = done["path"] if done else f"{self.folder}/batches/{uuid.uuid4().hex}"
        if not done:
            rows.write.parquet(path)
            self._commit(batch, path)
        return self.spark.read.schema(self.schema).parquet(path)

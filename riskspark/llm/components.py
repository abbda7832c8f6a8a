"""Connected components of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is
    named by its smallest node.

    Each pass gives every node the least label next to it and then the label's own
    label, so a star takes two passes and a chain takes logarithmically many.  Labels
    are written between passes, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels, step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")), 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels, step = spark.read.parquet(f"{folder}/labels-{step}"), step + 1
        least = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("least"))
        nearer = labels.join(least, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        moved = nearer.join(roots, F.col("component") == F.col("root")).select(
            "node", "old", F.least("component", "above").alias("component"))
        moved.write.parquet(f"{folder}/moved-{step}")
        moved = spark.read.parquet(f"{folder}/moved-{step}")
        if moved.where("old != component").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")

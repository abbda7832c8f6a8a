"""Tree ensembles of any size as flat node arrays.

Nodes of all trees lie in arrays of features, thresholds, children and values.  A
batch of rows walks all trees together, one level at a time, so scoring takes as
many steps as the deepest tree has levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import ship_package
from riskspark.sources.tables import model_frame

FOREST = "random_forest"
#: Pairs of row and tree that walk together.
TOGETHER = 1 << 18


@dataclass
class FlatTrees:
    roots: np.ndarray
    feature: np.ndarray      # -1 at leaves
    threshold: np.ndarray
    children: np.ndarray     # left and right, as positions in these arrays
    value: np.ndarray
    is_forest: bool

    def values(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The leaf value of every row in each tree with one of these roots."""
        trees = len(roots)
        node = np.tile(roots, len(rows))
        walking = np.flatnonzero(self.feature[node] >= 0)
        while len(walking):
            at = node[walking]
            right = ~(rows[walking // trees, self.feature[at]] <= self.threshold[at])
            node[walking] = self.children[at, right.astype(int)]
            walking = walking[self.feature[node[walking]] >= 0]
        return self.value[node].reshape(len(rows), trees)

    def combined(self, values: np.ndarray) -> np.ndarray:
        """Mean leaf value of a forest, sigmoid of the sum otherwise."""
        total = values.sum(axis=1)
        return total / len(self.roots) if self.is_forest else 1 / (1 + np.exp(-total))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return self.with_changes(inputs, [])[0]

    def with_changes(self, inputs: np.ndarray, changes: list[dict[int, float]]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all rows, and those after each change of input columns to fixed values.

        Only trees that split on a changed column are walked again.
        """
        full, changed = np.empty(len(inputs)), np.empty((len(inputs), len(changes)))
        tree = np.searchsorted(self.roots, np.arange(len(self.feature)), side="right") - 1
        concerned = [np.unique(tree[np.isin(self.feature, list(change))]) for change in changes]
        together = max(1, TOGETHER // len(self.roots))
        for start in range(0, len(inputs), together):
            rows, here = inputs[start:start + together], slice(start, start + together)
            values = self.values(rows, self.roots)
            full[here] = self.combined(values)
            for k, (change, trees) in enumerate(zip(changes, concerned)):
                if not len(trees):
                    changed[here, k] = full[here]
                    continue
                other, again = rows.copy(), values.copy()
                other[:, list(change)] = list(change.values())
                again[:, trees] = self.values(other, self.roots[trees])
                changed[here, k] = self.combined(again)
        return full, changed


def load_flat_trees(model_trees: DataFrame, names: list[str]) -> dict[str, FlatTrees]:
    """Ensembles by model key from a table with one row per node.

    As in :mod:`riskspark.operators.scoring`, a split without a feature or threshold
    sends every row right and a leaf without a value counts as 0.
    """
    found = {}
    columns = ("model_key", "tree_id", "node_id", "feature_name", "threshold", "left_child", "right_child", "leaf_value")
    for key, nodes in model_frame(model_trees.select(*columns)).groupby("model_key"):
        nodes = nodes.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"])
        width = int(nodes[["node_id", "left_child", "right_child"]].to_numpy().max()) + 1
        base = nodes["tree_id"].to_numpy(np.int64) * width
        place = base + nodes["node_id"].to_numpy()
        inner = nodes["left_child"].to_numpy() >= 0
        children = np.stack([np.searchsorted(place, base + np.where(inner, nodes[side], 0))
                             for side in ("left_child", "right_child")], axis=1)
        position = nodes["feature_name"].map({name: k for k, name in enumerate(names)})
        found[key] = FlatTrees(
            np.flatnonzero(nodes["node_id"] == 0), np.where(inner, position.fillna(0), -1).astype(np.int32),
            np.where(position.isna(), np.nan, nodes["threshold"].astype(float)), children,
            nodes["leaf_value"].astype(float).fillna(0).to_numpy(), key == FOREST)
    return found


def score(features: DataFrame, ensembles: dict[str, FlatTrees], names: list[str], key: str = "encounter_id") -> DataFrame:
    """One row per input row and ensemble: ``model_key`` and ``predicted_probability``."""
    ship_package(features.sparkSession)
    shared = features.sparkSession.sparkContext.broadcast(ensembles)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            inputs = rows[names].to_numpy(float)
            for model, trees in shared.value.items():
                yield pd.DataFrame({key: rows[key], "model_key": model, "predicted_probability": trees.probabilities(inputs)})

    return features.select(key, *names).mapInPandas(run, f"{key} long, model_key string, predicted_probability double")


def node_table(spark: SparkSession, saved_model: str, model_key: str, names: list[str]) -> DataFrame:
    """The nodes of a saved MLlib forest or boosted ensemble, in the columns that stored models have."""
    data = spark.read.parquet(f"{saved_model}/data")
    node = data.select("treeID", "nodeData.*") if "nodeData" in data.columns else data
    if model_key == FOREST:
        counts = F.col("impurityStats")
        value = counts[1] / (counts[0] + counts[1])
    else:  # MLlib takes the sigmoid of twice the weighted sum
        weights = spark.read.parquet(f"{saved_model}/treesMetadata").toDF("treeID", "metadata", "weights").drop("metadata")
        node, value = node.join(weights, "treeID"), 2 * F.col("weights") * F.col("prediction")
    is_leaf = F.col("leftChild") < 0
    return node.select(
        F.lit(model_key).alias("model_key"), F.col("treeID").alias("tree_id"), F.col("id").alias("node_id"),
        F.when(~is_leaf, F.element_at(F.array(*map(F.lit, names)), F.col("split.featureIndex") + 1)).alias("feature_name"),
        F.when(~is_leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.when(is_leaf, value).alias("leaf_value"), F.col("rawCount").cast("double").alias("cover"))

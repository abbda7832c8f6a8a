"""Scoring and explaining rows with a network that is stored as a table of numbers.

The table has one row per number: ``layer_index``, ``kind`` (weight, bias or one
of four norm values), ``unit_index``, ``input_index`` and ``value``.  It becomes
one dense matrix per layer, and whole batches pass through the layers in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.network import BN_EPS
from riskspark.session import ship_package
from riskspark.sources.tables import model_frame

#: Rows whose variants are computed together, to bound memory.
TOGETHER = 1024


@dataclass
class Layer:
    """``weights`` has a row per input; hidden layers normalise and clip their sums, the last one has no norm."""

    weights: np.ndarray
    bias: np.ndarray
    norm: tuple[np.ndarray, ...] | None

    def activate(self, sums: np.ndarray) -> np.ndarray:
        if self.norm is None:
            return 1 / (1 + np.exp(-sums))
        mean, variance, scale, shift = self.norm
        return np.maximum((sums - mean) / np.sqrt(variance + BN_EPS) * scale + shift, 0)


def load_network(weights: DataFrame) -> list[Layer]:
    """The layers in order.  A weight that is not stored counts as 0; repeated rows count once."""
    layers = []
    for _, rows in model_frame(weights).groupby("layer_index"):
        units = int(rows["unit_index"].max()) + 1

        def vector(kind: str) -> np.ndarray:
            found = rows[rows["kind"] == kind]
            out = np.zeros(units)
            out[found["unit_index"]] = found["value"]
            return out

        cells = rows[rows["kind"] == "weight"]
        matrix = np.zeros((int(cells["input_index"].max()) + 1, units))
        matrix[cells["input_index"], cells["unit_index"]] = cells["value"]
        kinds = ("norm_mean", "norm_variance", "norm_scale", "norm_shift")
        norm = tuple(map(vector, kinds)) if rows["kind"].isin(kinds).any() else None
        layers.append(Layer(matrix, vector("bias"), norm))
    return layers


def probabilities(layers: list[Layer], first_sums: np.ndarray) -> np.ndarray:
    """The network's output, given the sums of its first layer."""
    values = layers[0].activate(first_sums)
    for layer in layers[1:]:
        values = layer.activate(values @ layer.weights + layer.bias)
    return values[..., 0]


def step_effects(layers: list[Layer], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's probability, and its change when one input alone is raised by a tenth, at least 0.1.

    A raised input moves the first layer's sums by one row of weights, so they aren't summed anew.
    """
    sums = inputs @ layers[0].weights + layers[0].bias
    base = probabilities(layers, sums)
    steps = np.maximum(0.1 * np.abs(inputs), 0.1)
    effects = [probabilities(layers, sums + steps[:, [j]] * layers[0].weights[j]) - base for j in range(inputs.shape[1])]
    return base, np.stack(effects, axis=1)


def score(features: DataFrame, layers: list[Layer], names: list[str], key: str = "encounter_id") -> DataFrame:
    """``predicted_probability`` of every row, batch or stream."""
    ship_package(features.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sums = rows[names].to_numpy(float) @ layers[0].weights + layers[0].bias
            yield pd.DataFrame({key: rows[key], "predicted_probability": probabilities(layers, sums)})

    return features.select(key, *names).mapInPandas(run, f"{key} long, predicted_probability double")


def contributions(features: DataFrame, layers: list[Layer], names: list[str], key: str = "encounter_id") -> DataFrame:
    """Per row: the probability, the inputs (``feature_values``) and the effect of a small step in each (``effects``)."""
    ship_package(features.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                rows = batch.iloc[start:start + TOGETHER]
                inputs = rows[names].to_numpy(float)
                base, effects = step_effects(layers, inputs)
                yield pd.DataFrame({key: rows[key].to_numpy(), "predicted_probability": base,
                                    "feature_values": list(inputs), "effects": list(effects)})

    return features.select(key, *names).mapInPandas(
        run, f"{key} long, predicted_probability double, feature_values array<double>, effects array<double>").withColumn(
        "effects", F.transform("effects", lambda x: F.round(x, 10)))

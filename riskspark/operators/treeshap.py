"""Exact path-dependent tree Shapley values (TreeSHAP) for stored ensembles.

For a tree, the value of a coalition S of features at row x is
E[f | x_S] = sum over leaves of  v_leaf * prod_{u in U} (o_u if u in S else z_u),
where U are the distinct features on the leaf's path, o_u is 1 when x follows
every split on u along that path (else 0) and z_u is the product of the cover
fractions cover(child) / cover(parent) of those splits (Lundberg, Erion and
Lee, 2018).  Each leaf is a game on its own features only, so the Shapley
value of feature i from one leaf is

    v * (o_i - z_i) * sum_k  k! (d-k-1)! / d!  *  e_k,

with e_k the coefficient of t^k in prod_{j in U, j != i} (z_j + o_j t).  The
polynomial is expanded for all rows of a batch at once with NumPy, so a
batch costs (leaves x depth^3) vector operations.  The expected value is
sum_leaves v * prod_u z_u, which makes base value plus attributions equal
the tree output exactly.

The computation runs per partition in ``mapInPandas``: rows never leave
their partition and the only data shipped with the task is the (small)
compiled ensemble.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.operators.scoring import Ensemble
from riskspark.session import ship_package


@dataclass
class LeafPaths:
    """Compiled leaves of one ensemble."""
    values: list          # leaf value per leaf
    features: list        # array of distinct feature positions per leaf
    zero: list            # array of z_u per leaf
    conditions: list      # per leaf: list of (feature position, threshold, goes_left)
    scale: float          # 1 / n_trees for forests, 1 for boosting
    n_features: int


def compile_ensemble(ens: Ensemble, feature_names: list[str]) -> LeafPaths:
    pos = {n: i for i, n in enumerate(feature_names)}
    values, features, zero, conditions = [], [], [], []
    for tree in ens.trees:
        stack = [(0, [])]
        while stack:
            node, path = stack.pop()
            feat, thr, left, right, leaf, cover = tree.nodes[node]
            if left < 0:
                z: dict[int, float] = {}
                for f, _t, _l, ratio in path:
                    z[f] = z.get(f, 1.0) * ratio
                feats = sorted(z)
                values.append(float(leaf) if leaf is not None else 0.0)
                features.append(np.array(feats, dtype=np.int64))
                zero.append(np.array([z[f] for f in feats], dtype=np.float64))
                conditions.append([(f, t, gl) for f, t, gl, _r in path])
                continue
            if feat is None or thr is None:
                # never true, so every row goes right: not a split on any feature
                stack.append((right, path))
                continue
            f = pos[feat]
            for child, goes_left in ((left, True), (right, False)):
                ratio = tree.nodes[child][5] / cover if cover > 0 else 0.0
                stack.append((child, path + [(f, float(thr), goes_left, ratio)]))
    scale = 1.0 / len(ens.trees) if ens.is_forest else 1.0
    return LeafPaths(values, features, zero, conditions, scale, len(feature_names))


def _weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


def shap_values(paths: LeafPaths, X: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Attributions (rows x features), base value and raw model output."""
    n = X.shape[0]
    phi = np.zeros((n, paths.n_features))
    base = 0.0
    output = np.zeros(n)
    for v, feats, z, conds in zip(paths.values, paths.features, paths.zero, paths.conditions):
        d = len(feats)
        base += v * float(np.prod(z)) if d else v
        # o_u: the row follows every split on u along the path
        o = np.ones((n, d))
        col = {f: k for k, f in enumerate(feats)}
        for f, t, goes_left in conds:
            follows = X[:, f] <= t if goes_left else X[:, f] > t
            o[:, col[f]] *= follows
        output += v * np.prod(o, axis=1) if d else v
        if d == 0:
            continue
        w = _weights(d)
        for i in range(d):
            poly = np.zeros((n, d))
            poly[:, 0] = 1.0
            deg = 0
            for j in range(d):
                if j == i:
                    continue
                nxt = poly * z[j]
                nxt[:, 1:deg + 2] += poly[:, 0:deg + 1] * o[:, j:j + 1]
                poly = nxt
                deg += 1
            phi[:, feats[i]] += v * (o[:, i] - z[i]) * (poly[:, :d] @ w)
    return phi * paths.scale, base * paths.scale, output * paths.scale


SHAP_FIELDS = [
    T.StructField("base_value", T.DoubleType()),
    T.StructField("model_output", T.DoubleType()),
    T.StructField("shap", T.ArrayType(T.DoubleType())),
    T.StructField("feature_values", T.ArrayType(T.DoubleType())),
]


def shap_arrays(features: DataFrame, ens: Ensemble, feature_names: list[str],
                key="encounter_id") -> DataFrame:
    """Per row: the key column(s), base value, model output (probability
    units for a forest, log-odds for boosting), the attribution array and the
    feature values, both in feature order."""
    ship_package(features.sparkSession)
    paths = compile_ensemble(ens, feature_names)
    names = list(feature_names)
    keys = [key] if isinstance(key, str) else list(key)
    schema = T.StructType([features.schema[k] for k in keys] + SHAP_FIELDS)

    def run(batches):
        for pdf in batches:
            X = pdf[names].to_numpy(dtype=np.float64)
            phi, base, out = shap_values(paths, X)
            frame = {k: pdf[k] for k in keys}
            frame.update({"base_value": np.full(len(pdf), base), "model_output": out,
                          "shap": list(phi), "feature_values": list(X)})
            yield pd.DataFrame(frame)

    return features.select(*keys, *names).mapInPandas(run, schema)


def long_form(arrays: DataFrame, feature_names: list[str], key: str = "encounter_id") -> DataFrame:
    """One row per key and feature: feature index, name and attribution."""
    names = F.array(*[F.lit(n) for n in feature_names])
    return arrays.select(key, "base_value", "model_output",
                         F.posexplode("shap").alias("feature_index", "shap_value")).select(
        key, "base_value", "model_output", F.col("feature_index").cast("int"),
        F.element_at(names, F.col("feature_index") + 1).alias("feature_name"), "shap_value")


def ranked_items(feature_names: list[str], shap: str = "shap", values: str = "feature_values"):
    """Array of structs per row, sorted by absolute attribution descending then
    feature index, each with its 1-based rank:
    (neg_abs, feature_index, feature_name, feature_value, shap_value, rank)."""
    items = [F.struct((-F.abs(F.element_at(F.col(shap), i + 1))).alias("neg_abs"),
                      F.lit(i).alias("feature_index"), F.lit(n).alias("feature_name"),
                      F.element_at(F.col(values), i + 1).alias("feature_value"),
                      F.element_at(F.col(shap), i + 1).alias("shap_value"))
             for i, n in enumerate(feature_names)]
    ordered = F.sort_array(F.array(*items))
    return F.transform(ordered, lambda x, i: x.withField("rank", (i + 1).cast("int")))

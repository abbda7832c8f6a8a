"""Scoring with stored models and demonstration scorecards.

Stored models (logistic coefficients, tree ensembles) are parameter tables of
bounded size.  They are read once and compiled into column expressions, so
scoring any number of rows is a narrow projection inside whole-stage
codegen, identical in batch and streaming plans.  The scorecards are
demonstrations, not validated medical models.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.clinical import LOG_BANDS, SERVING_BANDS
from riskspark.functions.core import nan_to_null, sigmoid
from riskspark.sources.tables import collect_model_table

INTERCEPT = "(intercept)"


# ------------------------------------------------------------------ logistic

def load_logistic(coefficients: DataFrame, model_version: str = "1.0.0",
                  model_key: str = "logistic") -> tuple[float, dict]:
    rows = collect_model_table(coefficients.where((F.col("model_key") == model_key)
                                                  & (F.col("model_version") == model_version)))
    if not rows:
        raise ValueError(f"no coefficients for {model_key} version {model_version}")
    coefs = {r["feature_name"]: float(r["coefficient"]) for r in rows}
    return coefs.pop(INTERCEPT, 0.0), coefs


def linear_logit(intercept: float, coefs: dict) -> Column:
    total = F.lit(float(intercept))
    for name, w in coefs.items():
        total = total + F.lit(w) * F.col(name)
    return total


def risk_band(p: Column, cuts=SERVING_BANDS) -> Column:
    """low below the first cut, medium below the second, else high; NULL stays NULL."""
    lo, hi = cuts
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < lo, F.lit("low")).when(p < hi, F.lit("medium")).otherwise(F.lit("high")))


def checked_band(p: Column, cuts=LOG_BANDS) -> tuple[Column, Column]:
    """Band of a logged probability and the reason it has none."""
    valid = p.isNotNull() & (p >= 0) & (p <= 1)
    band = F.when(valid, risk_band(p, cuts))
    error = (F.when(p.isNull(), F.lit("missing"))
             .when(~valid, F.lit("out_of_range")))
    return band, error


# ------------------------------------------------------------------ trees

@dataclass
class Tree:
    nodes: dict  # node_id -> (feature, threshold, left, right, leaf_value, cover)


@dataclass
class Ensemble:
    model_key: str
    trees: list = field(default_factory=list)

    @property
    def is_forest(self) -> bool:
        return self.model_key == "random_forest"


def load_ensembles(model_trees: DataFrame) -> dict[str, Ensemble]:
    """Tree ensembles from a node table, one row per node (root 0, -1 at leaves)."""
    rows = collect_model_table(model_trees)
    by_model: dict[str, dict[int, dict]] = {}
    for r in rows:
        by_model.setdefault(r["model_key"], {}).setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = (
            r["feature_name"], r["threshold"], int(r["left_child"]), int(r["right_child"]),
            r["leaf_value"], float(r["cover"]))
    out = {}
    for key, trees in by_model.items():
        out[key] = Ensemble(key, [Tree(trees[t]) for t in sorted(trees)])
    return out


def _tree_expr(tree: Tree, node: int = 0) -> Column:
    """Nested CASE expression of one tree.  A split without a feature or
    threshold compares as unknown, so every row goes right; a leaf without a
    value counts as 0."""
    feat, thr, left, right, leaf, _ = tree.nodes[node]
    if left < 0:
        return F.lit(float(leaf) if leaf is not None else 0.0)
    if feat is None or thr is None:
        return _tree_expr(tree, right)
    return F.when(F.col(feat) <= F.lit(float(thr)), _tree_expr(tree, left)).otherwise(_tree_expr(tree, right))


def ensemble_raw(ens: Ensemble) -> Column:
    """Sum of leaf values (boosting) or their mean (forest)."""
    total = None
    for t in ens.trees:
        e = _tree_expr(t)
        total = e if total is None else total + e
    if ens.is_forest:
        return total / F.lit(float(len(ens.trees)))
    return total


def ensemble_probability(ens: Ensemble) -> Column:
    raw = ensemble_raw(ens)
    return raw if ens.is_forest else sigmoid(raw)


# ------------------------------------------------------------------ scorecards

def additive_score(age: Column, heart_rate: Column, systolic_bp: Column, lactate: Column) -> Column:
    """max(0, 0.01 age + 0.02 heart rate - 0.015 systolic + 0.5 lactate); NULL
    when an input is missing."""
    s = (0.01 * nan_to_null(age) + 0.02 * nan_to_null(heart_rate)
         - 0.015 * nan_to_null(systolic_bp) + 0.5 * nan_to_null(lactate))
    return F.when(s.isNull(), F.lit(None).cast("double")).when(s < 0, F.lit(0.0)).otherwise(s)


# Bedside five-input logistic scorecard: intercept and weights.
BEDSIDE_INTERCEPT = -5.0
BEDSIDE_WEIGHTS = (("age", 0.025), ("heart_rate", 0.018), ("systolic_bp", -0.02),
                   ("lactate", 0.55), ("oxygen_saturation", -0.03))


def bedside_scorecard(df: DataFrame) -> list[Column]:
    """score, probability, band and the first input error of each row."""
    vals = {c: nan_to_null(F.col(c)) for c, _ in BEDSIDE_WEIGHTS}
    error = None
    for c, _ in BEDSIDE_WEIGHTS:
        for cond, msg in ((vals[c].isNull(), f"{c}_missing"), (vals[c] < 0, f"{c}_negative")):
            error = F.when(cond, F.lit(msg)) if error is None else error.when(cond, F.lit(msg))
        if c == "oxygen_saturation":
            error = error.when(vals[c] > 100, F.lit("oxygen_saturation_above_100"))
    error = error.otherwise(F.lit(None).cast("string"))
    s = F.lit(BEDSIDE_INTERCEPT)
    for c, w in BEDSIDE_WEIGHTS:
        s = s + F.lit(w) * vals[c]
    ok = error.isNull()
    score = F.when(ok, s)
    prob = F.when(ok, sigmoid(s))
    return [score.alias("score"), prob.alias("probability"),
            F.when(ok, risk_band(sigmoid(s), LOG_BANDS)).alias("band"), error.alias("error")]


# Centred scorecard: intercept, (column, centre, weight) terms and flag terms.
CENTERED_INTERCEPT = -5.2
CENTERED_TERMS = (("age", 60, 0.025), ("heart_rate", 85, 0.018), ("systolic_bp", 110, -0.035),
                  ("lactate", 2, 0.55), ("c_reactive_protein", 20, 0.012),
                  ("oxygen_saturation", 94, -0.05))
CENTERED_FLAGS = (("diabetes", 0.35), ("chronic_kidney_disease", 0.40),
                  ("infection_suspected", 0.45), ("trauma_suspected", 0.38))
CENTERED_SHOCK_WEIGHT = 0.65  # applied when shock_index > 1


def centered_logit() -> Column:
    z = F.lit(CENTERED_INTERCEPT)
    for c, centre, w in CENTERED_TERMS:
        z = z + F.lit(w) * (nan_to_null(F.col(c)) - F.lit(float(centre)))
    for c, w in CENTERED_FLAGS:
        z = z + F.lit(w) * F.col(c).cast("double")
    z = z + F.lit(CENTERED_SHOCK_WEIGHT) * F.when(nan_to_null(F.col("shock_index")) > 1, 1.0) \
        .when(nan_to_null(F.col("shock_index")).isNotNull(), 0.0)
    return z


def shock_index_cohort(heart_rate: Column, systolic_bp: Column) -> Column:
    """round(hr / max(sbp, 1), 3), half away from zero; NULL when an input is missing."""
    hr, sbp = nan_to_null(heart_rate), nan_to_null(systolic_bp)
    return F.when(hr.isNotNull() & sbp.isNotNull(),
                  F.round(hr / F.when(sbp > 1.0, sbp).otherwise(F.lit(1.0)), 3))

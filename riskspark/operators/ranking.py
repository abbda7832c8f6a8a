"""Model ranking, risk ordering and top-k candidate selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.core import round_exact
from riskspark.operators.evaluation import P, classification_metrics
from riskspark.operators.ordering import global_row_number

# Weights of the balanced summary score used to break AUC ties on the board.
SUMMARY_WEIGHTS = {"auc": 0.5, "sensitivity": 0.2, "specificity": 0.2, "f1": 0.1}
SELECTION_SPLIT = "validation"


def leaderboard(pred: DataFrame, threshold: float = 0.5, slices=()) -> DataFrame:
    """Rank models within each split (and optional slice columns) by rounded
    AUC, sensitivity, specificity, F1 and the balanced summary score."""
    by = ["model_key", "split", *slices]
    m = classification_metrics(pred, by, threshold)
    rounded = m.select(*by, *[round_exact(F.col(c), 4).alias(c) for c in SUMMARY_WEIGHTS])
    score = sum(F.coalesce(F.col(c), F.lit(0.0)) * w for c, w in SUMMARY_WEIGHTS.items())
    rounded = rounded.withColumn("balanced_summary_score", round_exact(score, 4))
    order = [F.col(c).desc() for c in (*SUMMARY_WEIGHTS, "balanced_summary_score")]
    w = Window.partitionBy("split", *slices).orderBy(*order, F.col("model_key").asc())
    return rounded.withColumn("rank_within_split", F.row_number().over(w).cast("int"))


def best_model(board: DataFrame, selection_split: str = SELECTION_SPLIT) -> DataFrame:
    """The first model of the selection split in leaderboard order.

    Raises ``ValueError`` when the split has no rows.
    """
    chosen = board.where((F.col("split") == selection_split) & (F.col("rank_within_split") == 1))
    if chosen.limit(1).count() == 0:
        raise ValueError(f"no models were evaluated on the {selection_split} split")
    rule = ("highest AUC on the validation split; ties broken by sensitivity, specificity, "
            "F1 and the balanced summary score")
    warning = ("chosen on validation data only; confirm on the held-out test split "
               "and with calibration before clinical use")
    return chosen.select("model_key", "split", "auc", "sensitivity", "specificity", "f1",
                         "balanced_summary_score", F.lit(rule).alias("selection_rule"),
                         F.lit(warning).alias("warning"))


def risk_rank(pred: DataFrame, group_cols=("model_key",), key: str = "row_id") -> DataFrame:
    """Number every prediction from the highest risk down, ties by key."""
    ranked = global_row_number(pred, list(group_cols), [F.col(P).desc(), F.col(key).asc()],
                               "risk_rank")
    return ranked.select(*group_cols, key, P, F.col("risk_rank").cast("bigint"))


def top_risk_candidates(pred: DataFrame, top_n: int = 5, risk_threshold: float | None = None,
                        by=("model_key", "split"), key: str = "row_id") -> DataFrame:
    """The ``top_n`` highest-risk rows of each group, optionally only rows at
    or above ``risk_threshold``.  Spark plans the filtered row number as a
    per-partition top-k before the shuffle, so only k rows per group move."""
    if top_n <= 0:
        raise ValueError("top_n must be positive")
    if risk_threshold is not None and not 0.0 <= risk_threshold <= 1.0:
        raise ValueError("risk_threshold must lie in [0, 1]")
    rows = pred if risk_threshold is None else pred.where(F.col(P) >= F.lit(float(risk_threshold)))
    w = Window.partitionBy(*by).orderBy(F.col(P).desc(), F.col(key).asc())
    return (rows.withColumn("risk_rank", F.row_number().over(w).cast("int"))
            .where(F.col("risk_rank") <= top_n))


def model_comparison(metric_tables: dict) -> DataFrame:
    """Stack per-model metric tables (model key -> frame with ``split`` and
    ``auc``), padding absent columns, ordered by split then AUC."""
    out = None
    for key, frame in metric_tables.items():
        tagged = frame.withColumn("model_group", F.lit(key))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out.orderBy("split", F.col("auc").desc(), "model_group")

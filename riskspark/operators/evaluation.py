"""Model evaluation over a long prediction table.

The prediction table has one row per model, split and scored row:
``model_key, split, row_id, true_label, predicted_probability,
predicted_label``.  Every operator groups by ``by`` (default model and split)
so one pass evaluates all models at once.

Curves and areas are computed from a score histogram (one row per group and
distinct score), which map-side aggregation shrinks before any shuffle; the
running sums over it use :func:`riskspark.operators.ordering.running_totals`,
so no group ever has to fit in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.core import safe_ratio
from riskspark.operators.ordering import exact_quantiles, range_parted, running_totals, with_next

BY = ("model_key", "split")
P = "predicted_probability"
Y = "true_label"

# The 99 decision-curve thresholds: evenly spaced from 0.01 to 0.99.  They are
# built once here so every query uses the same double values.
DECISION_GRID = [float(t) for t in np.linspace(0.01, 0.99, 99)]
# Thresholds a clinical summary reports; each is snapped to the nearest grid value.
SELECTED_THRESHOLDS = [0.05, 0.10, 0.15, 0.20, 0.30, 0.40, 0.50]


def distinct_predictions(pred: DataFrame) -> DataFrame:
    """Stored predictions with repeated rows counted once (a row is identified
    by model and row id)."""
    return pred.dropDuplicates(["model_key", "row_id"])


def score_histogram(pred: DataFrame, by=BY) -> DataFrame:
    """Per group and distinct score: positives, negatives and rows."""
    by = list(by)
    return pred.groupBy(*by, F.col(P).alias("score")).agg(
        F.sum(F.col(Y).cast("bigint")).alias("pos"),
        F.sum((1 - F.col(Y)).cast("bigint")).alias("neg"),
        F.count(F.lit(1)).alias("rows"))


def descending_cumulative(hist: DataFrame, by) -> DataFrame:
    """Running positive, negative and row counts over scores, highest first (``cum_``), and
    those of the whole group (``all_``)."""
    return running_totals(hist, by, [F.col("score").desc()], ["pos", "neg", "rows"], total_prefix="all_")


def _share(part: Column, whole: str) -> Column:
    return F.when(F.col(whole) > 0, part / F.col(whole))


def confusion_matrix(pred: DataFrame, by=BY, label_col: str = "predicted_label") -> DataFrame:
    """Four cells per group, always present."""
    by = list(by)
    y, yhat = F.col(Y), F.col(label_col)
    counts = pred.groupBy(*by).agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"))
    cells = F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("count"))
                      for c in ("tn", "fp", "fn", "tp")])
    return counts.select(*by, F.inline(cells))


def roc_auc(pred: DataFrame, by=BY) -> DataFrame:
    """Area under the ROC curve with ties counted half; 0.5 with one class."""
    by = list(by)
    hist = score_histogram(pred, by)
    cum = descending_cumulative(hist, by)
    # positives scoring strictly higher than this score, plus half the tied ones
    part = cum.groupBy(*by).agg(
        F.sum(F.col("neg").cast("double") * ((F.col("cum_pos") - F.col("pos")).cast("double")
                                             + F.col("pos") * 0.5)).alias("_num"),
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    auc = F.when((F.col("n_positive") == 0) | (F.col("n_negative") == 0), F.lit(0.5)) \
        .otherwise(F.col("_num") / pairs)
    return part.select(*by, auc.alias("auc"), "n_positive", "n_negative")


def performance(pred: DataFrame, by=BY) -> DataFrame:
    """Size, calibration and discrimination of each group from one score histogram:
    ``n_samples, n_positive, mean_probability, brier_score, auc, sensitivity, specificity``
    (positive at 0.5 or more; ties count half; 0.5 as the area of a single class)."""
    by = list(by)
    score, pos, neg = F.col("score"), F.col("pos"), F.col("neg")
    sums = descending_cumulative(score_histogram(pred, by), by).groupBy(*by).agg(
        F.sum("rows").alias("n_samples"), F.sum(pos).alias("n_positive"), F.sum(neg).alias("_n"),
        F.sum(score * F.col("rows")).alias("_p"), F.sum(pos * (score - 1) * (score - 1) + neg * score * score).alias("_b"),
        F.sum(neg.cast("double") * (F.col("cum_pos") - pos * 0.5)).alias("_won"),
        F.sum(F.when(score >= 0.5, pos).otherwise(0)).alias("_tp"), F.sum(F.when(score < 0.5, neg).otherwise(0)).alias("_tn"))
    n, positive = F.col("n_samples"), F.col("n_positive")
    auc = F.try_divide(F.col("_won"), positive.cast("double") * F.col("_n"))
    return sums.select(
        *by, "n_samples", "n_positive", (F.col("_p") / n).alias("mean_probability"), (F.col("_b") / n).alias("brier_score"),
        F.coalesce(auc, F.lit(0.5)).alias("auc"), safe_ratio(F.col("_tp"), positive).alias("sensitivity"),
        safe_ratio(F.col("_tn"), F.col("_n")).alias("specificity"))


def classification_metrics(pred: DataFrame, by=BY, threshold: float = 0.5) -> DataFrame:
    """Threshold metrics (positive when probability >= threshold) and AUC."""
    by = list(by)
    y = F.col(Y)
    hit = F.col(P) >= F.lit(threshold)
    counts = pred.groupBy(*by).agg(
        F.count_if((y == 0) & ~hit).alias("tn"),
        F.count_if((y == 0) & hit).alias("fp"),
        F.count_if((y == 1) & ~hit).alias("fn"),
        F.count_if((y == 1) & hit).alias("tp"),
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(y.cast("double")).alias("positive_rate"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    metrics = counts.select(
        *by, F.lit(float(threshold)).alias("threshold"),
        safe_ratio(tp + tn, F.col("n_samples")).alias("accuracy"),
        recall.alias("sensitivity"), safe_ratio(tn, tn + fp).alias("specificity"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
        "tn", "fp", "fn", "tp", "n_samples", "positive_rate")
    auc = roc_auc(pred, by).select(*by, "auc")
    return (metrics.join(auc, on=by, how="inner")
            .select(*by, "threshold", "auc", "accuracy", "sensitivity", "specificity",
                    "precision", "recall", "f1", "tn", "fp", "fn", "tp", "n_samples",
                    "positive_rate"))


def roc_curve(pred: DataFrame, by=BY) -> DataFrame:
    """ROC points: (0, 0), then one per distinct score from the highest, with
    interior points collinear with both neighbours dropped."""
    by = list(by)
    order = [F.col("score").desc()]
    points = with_next(range_parted(score_histogram(pred, by), by, order), by, order, ["pos", "neg"])
    # a point lies on the line between its neighbours when the next step is the same as the one to it
    kept = F.coalesce((F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")), F.lit(True))
    cum = running_totals(points.withColumn("kept", kept.cast("long")), by, order, ["pos", "neg", "kept"], total_prefix="all_")
    origin = cum.where((F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))).select(
        *by, F.lit(0).alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        _share(F.lit(0.0), "all_neg").alias("fpr"), _share(F.lit(0.0), "all_pos").alias("tpr"))
    return origin.unionByName(cum.where("kept = 1").select(
        *by, F.col("cum_kept").cast("int").alias("point_index"), F.col("score").alias("threshold"),
        _share(F.col("cum_neg"), "all_neg").alias("fpr"), _share(F.col("cum_pos"), "all_pos").alias("tpr")))


def pr_curve(pred: DataFrame, by=BY) -> DataFrame:
    """Precision and recall at each distinct score, highest first, then the end
    point (recall 0, precision 1)."""
    by = list(by)
    hist = score_histogram(pred, by).withColumn("points", F.lit(1).cast("long"))
    cum = running_totals(hist, by, [F.col("score").desc()], ["pos", "rows", "points"], total_prefix="all_")
    end = cum.where("cum_points = all_points").select(
        *by, F.col("all_points").cast("int").alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return cum.select(
        *by, (F.col("cum_points") - 1).cast("int").alias("point_index"), F.col("score").alias("threshold"),
        (F.col("cum_pos") / F.col("cum_rows")).alias("precision"), _share(F.col("cum_pos"), "all_pos").alias("recall"),
    ).unionByName(end)


def average_precision(pred: DataFrame, by=BY) -> DataFrame:
    """Step-wise area under the precision-recall curve; NULL without positives."""
    by = list(by)
    hist = score_histogram(pred, by)
    cum = descending_cumulative(hist, by)
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("cum_pos") / F.col("cum_rows"))).alias("_s"),
        F.sum("pos").alias("_P"))
    return agg.select(*by, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P"))
                      .alias("average_precision"))


def _clamped_log(x: Column) -> Column:
    return F.when(x <= 0, F.lit(-100.0)).otherwise(F.greatest(F.log(x), F.lit(-100.0)))


def log_loss(pred: DataFrame, by=BY) -> DataFrame:
    """Mean binary cross-entropy per row, each log clamped at -100."""
    by = list(by)
    p, y = F.col(P), F.col(Y).cast("double")
    loss = -(y * _clamped_log(p) + (1 - y) * _clamped_log(1 - p))
    return pred.groupBy(*by).agg(F.avg(loss).alias("log_loss"),
                                 F.count(F.lit(1)).alias("n_samples"))


def _bin_of(p: Column, edges: Column) -> Column:
    """Number of interior edges strictly below p (bins closed on the right)."""
    return F.size(F.filter(edges, lambda e: e < p))


def uniform_bin(p: Column, n_bins: int = 10) -> Column:
    edges = [k / n_bins for k in range(1, n_bins)]
    total = F.lit(0)
    for e in edges:
        total = total + (p > F.lit(e)).cast("int")
    return total


def _reliability(binned: DataFrame, by) -> DataFrame:
    """Figures per bin of a score histogram with the column ``_bin``."""
    agg = binned.groupBy(*by, "_bin").agg(
        (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_predicted_probability"),
        (F.sum("pos") / F.sum("rows")).alias("observed_event_rate"), F.sum("rows").alias("n_rows"))
    w = Window.partitionBy(*by).orderBy("_bin")
    return agg.select(*by, F.row_number().over(w).cast("int").alias("bin_index"),
                      "mean_predicted_probability", "observed_event_rate", "n_rows")


def calibration_uniform(pred: DataFrame, by=BY, n_bins: int = 10) -> DataFrame:
    """Reliability curve over equal-width bins; empty bins are dropped."""
    by = list(by)
    return _reliability(score_histogram(pred, by).withColumn("_bin", uniform_bin(F.col("score"), n_bins)), by)


def quantile_edges(pred: DataFrame, by=BY, n_bins: int = 10) -> DataFrame:
    """Interior bin edges at the score quantiles of each group, as an array."""
    by = list(by)
    probs = [k / n_bins for k in range(1, n_bins)]
    q = exact_quantiles(pred.select(*by, P), by, P, probs)
    return q.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("quantile", "value"))),
                    lambda s: s["value"]).alias("_edges"))


def calibration_quantile(pred: DataFrame, by=BY, n_bins: int = 10) -> DataFrame:
    """Reliability curve over score-quantile bins; tied edges give fewer bins."""
    by = list(by)
    edges = quantile_edges(pred, by, n_bins)
    binned = score_histogram(pred, by).join(edges, on=by, how="inner").withColumn("_bin", _bin_of(F.col("score"), F.col("_edges")))
    return _reliability(binned, by)


def calibration_metrics(pred: DataFrame, by=BY, n_bins: int = 10) -> DataFrame:
    """Brier score, size, prevalence and the number of non-empty uniform bins."""
    by = list(by)
    p, y = F.col(P), F.col(Y).cast("double")
    return pred.groupBy(*by).agg(
        F.avg((p - y) * (p - y)).alias("brier_score"),
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(y).alias("positive_rate"),
        F.count_distinct(uniform_bin(p, n_bins)).cast("int").alias("n_bins_returned"),
    ).select(*by, F.lit("uniform").alias("strategy"), "brier_score", "n_samples",
             "positive_rate", F.lit(n_bins).cast("int").alias("n_bins_requested"),
             "n_bins_returned")


# ---------------------------------------------------------------- decision curves

def _with_grid(df: DataFrame) -> DataFrame:
    """Repeat each row once per decision threshold (``_grid_index``, ``_t``);
    the inputs here are per-group totals, so the output is groups x grid."""
    grid = F.array(*[F.lit(t) for t in DECISION_GRID])
    return df.select("*", F.posexplode(grid).alias("_grid_index", "_t"))


def grid_cell(p: Column) -> Column:
    """Number of grid thresholds <= p, found in constant time: a first guess
    from p * 100, corrected by one step against the exact grid values."""
    grid = F.array(*[F.lit(t) for t in DECISION_GRID])
    n = len(DECISION_GRID)
    guess = F.least(F.greatest(F.floor(p * 100).cast("int"), F.lit(0)), F.lit(n))
    down = F.when((guess >= 1) & (F.element_at(grid, F.greatest(guess, F.lit(1))) > p), guess - 1) \
        .otherwise(guess)
    up = F.when((down < n) & (F.element_at(grid, F.least(down + 1, F.lit(n))) <= p), down + 1) \
        .otherwise(down)
    return up


def _model_points(pred: DataFrame, by) -> DataFrame:
    cells = pred.groupBy(*by, grid_cell(F.col(P)).alias("_cell")).agg(
        F.sum(F.col(Y).cast("bigint")).alias("_pos"),
        F.sum((1 - F.col(Y)).cast("bigint")).alias("_neg"))
    totals = cells.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    # rows scoring >= grid[j] are the rows whose cell index exceeds j
    above = (_with_grid(cells).where(F.col("_cell") > F.col("_grid_index"))
             .groupBy(*by, "_grid_index").agg(F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp")))
    full = _with_grid(totals).join(above, on=[*by, "_grid_index"], how="left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    n = (F.col("_P") + F.col("_N")).cast("bigint")
    t = F.col("_t")
    prevalence = F.col("_P") / n
    nb = tp / n - fp / n * (t / (1 - t))
    return full.select(
        *by, "_grid_index", "_t", nb.alias("net_benefit"),
        F.when(prevalence > 0, nb / prevalence).alias("standardized_net_benefit"),
        tp.alias("tp"), fp.alias("fp"), (F.col("_N") - fp).cast("bigint").alias("tn"),
        (F.col("_P") - tp).cast("bigint").alias("fn"), n.alias("n"), prevalence.alias("prevalence"))


def _baseline_points(pred: DataFrame) -> DataFrame:
    """Treat-all and treat-none per split, from the labels of the first model
    (in ascending key order) of each split."""
    # counts per split and model (map-side combined), then the first model's
    # counts per split: no second pass over the predictions and no join
    per_model = pred.groupBy("split", "model_key").agg(F.count(F.lit(1)).alias("n"),
                                                       F.sum(F.col(Y).cast("bigint")).alias("_P"))
    counts = per_model.groupBy("split").agg(F.min_by(F.struct("n", "_P"), "model_key").alias("_f")) \
        .where(F.col("_f").isNotNull()).select("split", "_f.n", "_f._P")
    t = F.col("_t")
    prevalence = F.col("_P") / F.col("n")
    all_nb = prevalence - (1 - prevalence) * (t / (1 - t))
    base = _with_grid(counts)
    treat_all = base.select(
        F.lit("treat_all").alias("strategy"), "split", "_grid_index", "_t",
        all_nb.alias("net_benefit"),
        F.when(prevalence > 0, all_nb / prevalence).alias("standardized_net_benefit"),
        "n", prevalence.alias("prevalence"))
    treat_none = base.select(
        F.lit("treat_none").alias("strategy"), "split", "_grid_index", "_t",
        F.lit(0.0).alias("net_benefit"), F.lit(0.0).alias("standardized_net_benefit"),
        "n", prevalence.alias("prevalence"))
    return treat_all.unionByName(treat_none)


def decision_points(pred: DataFrame) -> DataFrame:
    """Net benefit of every model and of treat-all and treat-none per split,
    keeping the grid index and the exact threshold for later joins."""
    models = _model_points(pred, ["model_key", "split"]).withColumnRenamed("model_key", "strategy")
    nulls = [F.lit(None).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")]
    base = _baseline_points(pred).select("*", *nulls)
    return models.unionByName(base)


def decision_curve(pred: DataFrame) -> DataFrame:
    pts = decision_points(pred)
    return pts.select("strategy", "split", F.round("_t", 4).alias("threshold"), "net_benefit",
                      "standardized_net_benefit", "tp", "fp", "tn", "fn", "n", "prevalence")


def decision_baselines(pred: DataFrame) -> DataFrame:
    pts = _baseline_points(pred)
    return pts.select("strategy", "split", F.round("_t", 4).alias("threshold"), "net_benefit",
                      "standardized_net_benefit", "prevalence")


def snap_to_grid(selected) -> list[tuple[float, int]]:
    """Nearest grid index for each selected threshold (the lower on a tie)."""
    out = []
    for s in selected:
        best = min(range(len(DECISION_GRID)), key=lambda i: (abs(DECISION_GRID[i] - s), DECISION_GRID[i]))
        out.append((float(s), best))
    return out


def decision_summary(points: DataFrame, selected=SELECTED_THRESHOLDS) -> DataFrame:
    """Rank strategies by net benefit at each selected threshold, per split."""
    spark = points.sparkSession
    snapped = spark.createDataFrame(snap_to_grid(selected), "selected_threshold double, _grid_index int")
    # the selected thresholds are a fixed short list
    at = points.join(F.broadcast(snapped), on="_grid_index", how="inner")
    w = Window.partitionBy("split", "selected_threshold").orderBy(F.col("net_benefit").desc(),
                                                                  F.col("strategy").asc())
    return at.select("split", "selected_threshold", F.round("_t", 4).alias("grid_threshold"),
                     "strategy", "net_benefit", F.row_number().over(w).cast("int").alias("rank"))

"""Study jobs against plain Python and their own laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.functions.statistics import chi_square_tail, t_two_sided
from riskspark.plans import scoring, study


def test_tail_probabilities():
    # tables of both distributions give these critical values
    for t, freedom, p in ((12.706, 1, 0.05), (2.228, 10, 0.05), (1.96, 1e7, 0.05), (3.169, 10, 0.01), (0.0, 5, 1.0)):
        assert t_two_sided(t, freedom) == pytest.approx(p, abs=1e-4)
    for x, freedom, p in ((3.841, 1, 0.05), (11.070, 5, 0.05), (0.0, 3, 1.0), (0.10259, 2, 0.95), (30.578, 15, 0.01)):
        assert chi_square_tail(x, freedom) == pytest.approx(p, abs=1e-4)
    assert chi_square_tail(7.0, 2) == pytest.approx(math.exp(-3.5), rel=1e-12)


def test_baseline_characteristics(spark, odd_dir):
    known = scoring.distinct_encounters(spark, odd_dir).where("poor_outcome is not null").toPandas()
    found = {(r.variable_name, r.level): r for r in study.baseline_characteristics_job(spark, odd_dir).collect()}
    for name in ("age", "lactate", "shock_index"):
        groups = [known[known.poor_outcome == y][name].dropna().to_numpy() for y in (0, 1)]
        r = found[name, "all"]
        assert (r.n_0, r.n_1) == tuple(map(len, groups))
        expected = [f(g) for f in (np.mean, lambda g: np.std(g, ddof=1), np.median) for g in groups]
        assert np.allclose([r.mean_0, r.mean_1, r.std_0, r.std_1, r.median_0, r.median_1], expected)
        errors = [g.var(ddof=1) / len(g) for g in groups]
        freedom = sum(errors) ** 2 / sum(e * e / (len(g) - 1) for e, g in zip(errors, groups))
        assert r.p_value == round(t_two_sided((groups[0].mean() - groups[1].mean()) / math.sqrt(sum(errors)), freedom), 4)
    flags = known.groupby(["diabetes", "poor_outcome"]).size().unstack(fill_value=0)
    for level, row in flags.iterrows():
        r = found["diabetes", str(int(level))]
        assert (r.n_0, r.n_1) == tuple(row) and np.allclose([r.share_0, r.share_1], row / flags.sum())
    assert {level for name, level in found if name == "sex"} == {"male", "female"}


def isotonic(points):
    """Blocks of pooled neighbours, from (score, label sum, rows) in order."""
    blocks = []
    for score, total, rows in points:
        blocks.append([total, rows, [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, rows, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2] + scores]
    return [(s, total / rows) for total, rows, scores in blocks for s in scores]


def test_recalibration_is_the_isotonic_fit(spark, sf_small, tmp_path):
    found = study.probability_recalibration_job(spark, sf_small, str(tmp_path / "run")).toPandas()
    assert not found.duplicated(["model_key", "row_id"]).any()
    for _, rows in found.groupby("model_key"):
        validation = rows[rows.split == "validation"]
        points = validation.groupby("predicted_probability").true_label.agg(["sum", "count"])
        scores, rates = zip(*isotonic(list(points.itertuples(name=None))))
        assert np.allclose(rows.calibrated_probability, np.interp(rows.predicted_probability, scores, rates))
        assert math.isclose(validation.calibrated_probability.mean(), validation.true_label.mean())
    assert spark.read.parquet(f"{tmp_path}/run/brier_scores").count() == 12
    assert spark.read.parquet(f"{tmp_path}/run/calibration_maps").select("model_key").distinct().count() == 4


def test_cross_validation_scores_every_encounter_once(spark, sf_mid, tmp_path):
    found = study.cross_validation_job(spark, sf_mid, folds=3, out_dir=str(tmp_path / "run")).toPandas()
    known = scoring.distinct_encounters(spark, sf_mid).where("poor_outcome is not null")
    assert found.row_id.is_unique and len(found) == known.count()
    sizes = found.groupby(["true_label", "fold"]).size().unstack()
    assert sizes.shape == (2, 3) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    summary = spark.read.parquet(f"{tmp_path}/run/summary").first()
    assert summary.mean_auc > 0.7 and spark.read.parquet(f"{tmp_path}/run/fold_metrics").count() == 3


def test_measurement_impact(spark, sf_small):
    found = study.measurement_impact_job(spark, sf_small).toPandas()
    assert len(found) == 4 * 23 and np.allclose(found.full_auc - found.reduced_auc, found.auc_drop)
    for _, rows in found.groupby("model_key"):
        assert rows.full_auc.nunique() == 1 and sorted(rows.impact_rank) == list(range(1, 24))
    assert (found[found.mean_abs_change == 0].auc_drop == 0).all()
    # the logistic model anew, from the tables with one column blanked
    cohort = scoring.distinct_encounters(spark, sf_small).where("poor_outcome is not null")
    specs = study.load_feature_specs(spark.read.parquet(f"{sf_small}/feature_transforms.parquet"))
    intercept, coefs = study.sc.load_logistic(spark.read.parquet(f"{sf_small}/model_coefficients.parquet"))
    scored = {}
    for name, frame in (("full", cohort), ("reduced", cohort.withColumn("lactate", F.lit(None).cast("double")))):
        p = scoring.score_logistic(study.add_features(frame, specs, ["encounter_id", "poor_outcome"]), intercept, coefs, "1", keep=("encounter_id", "poor_outcome"))
        scored[name] = p.orderBy("encounter_id").toPandas()
    y = scored["full"].poor_outcome.to_numpy() == 1
    r = found[(found.model_key == "logistic") & (found.source_column == "lactate")].iloc[0]
    for name, frame in scored.items():
        p = frame.predicted_probability.round(9).to_numpy()
        wins = (p[y][:, None] > p[~y]).mean() + (p[y][:, None] == p[~y]).mean() / 2
        assert r[f"{name}_auc"] == pytest.approx(wins)
    change = (scored["full"].predicted_probability - scored["reduced"].predicted_probability).abs().mean()
    assert r.mean_abs_change == pytest.approx(change)

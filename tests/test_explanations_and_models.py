"""What explanation jobs and trained models must satisfy, checked on whole results."""

from __future__ import annotations

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskspark.operators import ranking
from riskspark.plans import evaluation, explain, preprocessing, profiling, scoring


@pytest.fixture(scope="module")
def explained(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("explained"))
    rows = explain.patient_explanation_job(spark, sf_small, folder).toPandas()
    return rows, spark.read.parquet(f"{folder}/base_values").toPandas().set_index("encounter_id")


def test_attributions_add_up_to_the_model_output(spark, sf_small, explained):
    rows, base = explained
    total = rows.groupby("encounter_id").shap_value.sum() + base.base_value
    assert np.allclose(total, base.model_output.loc[total.index])
    scores = scoring.score_cohort_trees(spark, sf_small).where("model_key = 'gradient_boosting'").toPandas()
    scores = scores.set_index("encounter_id").predicted_probability
    assert set(scores.index) == set(base.index)
    assert np.allclose(1 / (1 + np.exp(-base.model_output)), scores.loc[base.index])


def test_ranks_are_complete_and_ordered(explained):
    rows, _ = explained
    for _, part in rows.groupby("encounter_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, len(part) + 1))
        assert part.abs_shap_value.is_monotonic_decreasing
    assert ((rows.shap_value > 0) == (rows.risk_direction == "increase_risk")).all()


def test_waterfall_steps_join_up(spark, sf_small, explained):
    base = explained[1]
    for limit in (20, 4):
        steps = explain.waterfall_steps(spark, sf_small, limit).toPandas().sort_values(["encounter_id", "step"])
        for encounter, part in steps.groupby("encounter_id"):
            assert len(part) <= limit
            assert math.isclose(part.start_value.iloc[0], base.base_value[encounter], abs_tol=1e-9)
            assert np.allclose(part.start_value.iloc[1:], part.end_value.iloc[:-1])
            assert math.isclose(part.end_value.iloc[-1], base.model_output[encounter], abs_tol=1e-9)


def test_top_drivers_are_the_strongest_of_each_direction(spark, sf_small, explained):
    expected = set()
    for direction, part in explained[0][explained[0].shap_value != 0].groupby("risk_direction"):
        best = part.sort_values("rank").groupby("encounter_id").head(10)
        expected |= {(e, direction.split("_")[0], f) for e, f in zip(best.encounter_id, best.feature_name)}
    found = explain.top_drivers(spark, sf_small).collect()
    assert len(found) == len(expected) and {(r.encounter_id, r.direction, r.feature_name) for r in found} == expected


def test_high_risk_encounters_are_the_highest_scored(spark, sf_small, explained):
    rows, base = explained
    order = base.reset_index().sort_values(["model_output", "encounter_id"], ascending=[False, True]).encounter_id.head(5)
    found = explain.high_risk_explanation_job(spark, sf_small).toPandas()
    ranks = found.drop_duplicates("encounter_id").sort_values("risk_rank")
    assert ranks.encounter_id.tolist() == order.tolist() and ranks.risk_rank.tolist() == [1, 2, 3, 4, 5]
    both = found.merge(rows, on=["encounter_id", "feature_name"])
    assert len(both) == len(found) == rows.encounter_id.isin(order).sum() and np.allclose(both.shap_value_x, both.shap_value_y)


def test_global_importance_and_its_sentence(spark, sf_small, explained):
    found = explain.global_explanation_job(spark, sf_small).toPandas()
    boosting = found[found.model_key == "gradient_boosting"].set_index("feature_name")
    expected = explained[0].groupby("feature_name").abs_shap_value.mean()
    assert np.allclose(boosting.mean_abs_shap, expected.loc[boosting.index])
    assert boosting.sort_values("rank").mean_abs_shap.is_monotonic_decreasing
    for r in explain.importance_sentence(spark, sf_small).collect():
        assert len(r.top_features) == 5 and all(label in r.sentence for label in r.top_features)


def test_reports_state_the_score(spark, sf_small, explained):
    reports = explain.record_reports(spark, sf_small).collect()
    assert sorted(r.encounter_id for r in reports) == sorted(explained[1].index)
    for r in reports:
        assert f"Predicted probability: {r.predicted_probability:.4f}"[:-1] in r.report
        assert f"Risk band: {r.risk_group}" in r.report and r.report.count("risk)") == 10


def test_best_model_leads_the_validation_split(spark, sf_small):
    board = evaluation.model_leaderboard_job(spark, sf_small)
    best = evaluation.best_model(spark, sf_small).collect()
    valid = board.where("split = 'validation'").toPandas()
    leader = valid.sort_values(["auc", "sensitivity", "specificity", "f1", "balanced_summary_score"]).iloc[-1]
    assert len(best) == 1 and (best[0].model_key, best[0].auc) == (leader.model_key, leader.auc)
    with pytest.raises(ValueError, match="validation"):
        ranking.best_model(spark.createDataFrame([("m", "test", 1)], "model_key string, split string, rank_within_split int"))


def test_missing_alerts_follow_the_missing_summary(spark, sf_small):
    summary = {r[0]: r for r in profiling.missing_summary(spark, sf_small).collect()}
    alerts = profiling.missing_alerts(spark, sf_small).collect()
    assert alerts and {r.variable_name for r in alerts} <= set(summary)


def test_resampled_draws_are_balanced_training_rows(spark, sf_mid):
    split = preprocessing.stratified_split(spark, sf_mid).where("split = 'train'").select("encounter_id", "split")
    draws = preprocessing.balanced_resample(spark, sf_mid)
    n = split.count()
    assert draws.count() == n and draws.join(split, "encounter_id", "left_anti").isEmpty()
    assert abs(draws.agg(F.avg("poor_outcome")).first()[0] - 0.5) < 4 * 0.5 / math.sqrt(n)


def test_node_arrays_follow_the_rules_of_expressions(spark, odd_dir, monkeypatch):
    expected = {(r.encounter_id, r.model_key): r.predicted_probability for r in scoring.score_cohort_trees(spark, odd_dir).collect()}
    monkeypatch.setattr(scoring, "EXPRESSION_NODES", 0)
    found = scoring.score_cohort_trees(spark, odd_dir).collect()
    assert len(found) == len(expected)
    assert all(math.isclose(r.predicted_probability, expected[r.encounter_id, r.model_key], abs_tol=1e-12) for r in found)

"""Hand-computed cases and invariants of the operators, on small frames
built here (ties, bin edges, NULL and NaN, one class, unseen categories)."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.functions.categories import binary_flag, canonical_sex
from riskspark.functions.core import round_exact
from riskspark.operators import evaluation as ev
from riskspark.operators import preprocess as pp
from riskspark.operators.ordering import exact_quantiles, global_row_number, running_totals
from riskspark.operators.scoring import Ensemble, Tree, risk_band
from riskspark.operators.treeshap import compile_ensemble, shap_values

LABELS = [0, 0, 1, 0, 1, 0, 1, 1]
SCORES = [0.0, 0.1, 0.2, 0.2, 0.5, 0.5, 0.8, 1.0]


@pytest.fixture
def ties(spark):
    rows = [("m", "s", i, y, p, int(p >= 0.5)) for i, (y, p) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "model_key string, split string, row_id bigint, true_label int, "
                                       "predicted_probability double, predicted_label int")


def test_confusion_and_areas_with_ties(ties):
    m = ev.classification_metrics(ties).collect()[0]
    assert (m.tn, m.fp, m.fn, m.tp) == (3, 1, 1, 3)
    assert m.auc == pytest.approx(0.875)
    ap = ev.average_precision(ties).collect()[0].average_precision
    assert ap == pytest.approx(0.854167, abs=1e-6)
    cal = ev.calibration_metrics(ties).collect()[0]
    assert cal.brier_score == pytest.approx(0.15375)
    assert cal.n_bins_returned == 5


def test_uniform_bins_are_closed_on_the_right(ties):
    bins = [r[0] for r in ties.select(ev.uniform_bin(F.col("predicted_probability"))).collect()]
    assert bins == [0, 0, 1, 1, 4, 4, 7, 9]


def test_net_benefit_at_fixed_thresholds(ties):
    pts = ev.decision_points(ties).where("strategy = 'm'").toPandas()
    by_t = {round(t, 4): nb for t, nb in zip(pts["_t"], pts["net_benefit"])}
    assert by_t[0.2] == pytest.approx(0.4375)
    assert by_t[0.5] == pytest.approx(0.25)


def test_one_class_auc_is_half(spark):
    df = spark.createDataFrame([("m", "s", i, 1, 0.1 * i, 0) for i in range(5)],
                               "model_key string, split string, row_id bigint, true_label int, "
                               "predicted_probability double, predicted_label int")
    assert ev.roc_auc(df).collect()[0].auc == 0.5


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    p = np.round(rng.random(300), 2)
    df = spark.createDataFrame([("m", "s", i, int(a), float(b), 0) for i, (a, b) in enumerate(zip(y, p))],
                               "model_key string, split string, row_id bigint, true_label int, "
                               "predicted_probability double, predicted_label int")
    pos, neg = p[y == 1], p[y == 0]
    pairs = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df).collect()[0].auc == pytest.approx(pairs)


def test_running_totals_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 20, 500)))]
    df = spark.createDataFrame(rows, "g int, v double, id long")
    outs = []
    for n in (1, 3, 7):
        r = global_row_number(df.repartition(n), ["g"], [F.col("v").desc(), "id"], "rn", num_partitions=n)
        outs.append(sorted((x.id, x.rn) for x in r.collect()))
    assert outs[0] == outs[1] == outs[2]
    pdf = df.toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["rn"] = pdf.groupby("g").cumcount() + 1
    assert outs[0] == sorted(zip(pdf["id"], pdf["rn"]))


def test_running_totals_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 1), (None, 2.0, 2), ("a", 3.0, 3)], "g string, v double, id long")
    r = running_totals(df, ["g"], ["id"], ["v"]).collect()
    assert sorted((x.id, x.cum_v) for x in r) == [(1, 1.0), (2, 3.0), (3, 3.0)]


def test_exact_quantiles_interpolate_like_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, None, 10.0, 10.0]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    q = {r.quantile: r.value for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    arr = np.array([v for v in vals if v is not None])
    for k in (0.25, 0.5, 0.75):
        assert q[k] == pytest.approx(float(np.quantile(arr, k)))


def test_median_fill_then_population_scale(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, None)], "x double")
    ((name, fill, center, scale),) = pp.fit_numeric(df, ["x"])
    assert (fill, center, scale) == (2.5, 2.5, pytest.approx(1.0))


def test_mode_ties_go_to_the_smaller_category(spark):
    df = spark.createDataFrame([(v,) for v in ("female", "male", "female", "male", None)], "sex string")
    ((col, fill, cats),) = pp.fit_categories(df, ["sex"])
    assert fill == "female" and cats == ["female", "male"]


def test_all_missing_numeric_feature_is_dropped(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert [f[0] for f in pp.fit_numeric(df, ["a", "b"])] == ["b"]


def test_split_quotas_by_largest_remainder():
    q = pp.split_quotas({0: 96, 1: 4})
    assert q[0][0] + q[1][0] == 20 and q[0][1] + q[1][1] == 20
    assert q[1] == (1, 1)
    with pytest.raises(ValueError):
        pp.split_quotas({0: 10}, 0.5, 0.5)


def test_split_is_disjoint_complete_and_stable(spark):
    rows = [(i, int(i % 17 == 0)) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "encounter_id long, poor_outcome int")
    a = {r.encounter_id: r.split for r in pp.stratified_split(df.repartition(1)).collect()}
    b = {r.encounter_id: r.split for r in pp.stratified_split(df.repartition(5)).collect()}
    assert a == b and len(a) == 400
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validation", "test")}
    assert counts == {"test": 80, "validation": 80, "train": 240}


def test_binary_tokens_and_categories(spark):
    # made-up cell texts for the test
    tokens = ["\tYes\t", "是", "0.5", "2", "否", "0.49", "nan", "1d", "maybe", None]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    assert [r[0] for r in df.select(binary_flag(F.col("t"))).collect()] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    sexes = spark.createDataFrame([(s,) for s in (" Male", "M", "女性", "x", None)], "s string")
    assert [r[0] for r in sexes.select(canonical_sex(F.col("s"))).collect()] == ["male", "male", "female", None, None]


def test_risk_bands_at_the_cuts(spark):
    df = spark.createDataFrame([(0.1999,), (0.2,), (0.5,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_band(F.col("p"))).collect()] == ["low", "medium", "high", None]


def test_exact_rounding_matches_python(spark):
    vals = [0.65065, 0.03125, 2.675, 0.45065, -0.45065, 0.12345, 1.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r[0] for r in df.select(round_exact(F.col("x"), 4)).collect()] == [round(v, 4) for v in vals]


# ------------------------------------------------------------------ TreeSHAP

def _fixture_tree():
    return Tree({0: ("a", 0.5, 1, 2, None, 100.0), 1: (None, None, -1, -1, 0.0, 50.0),
                 2: ("b", 0.5, 3, 4, None, 50.0), 3: (None, None, -1, -1, 0.0, 25.0),
                 4: (None, None, -1, -1, 1.0, 25.0)})


def test_treeshap_fixture_values():
    paths = compile_ensemble(Ensemble("gradient_boosting", [_fixture_tree()]), ["a", "b"])
    phi, base, out = shap_values(paths, np.array([[1.0, 1.0], [0.0, 1.0]]))
    assert base == pytest.approx(0.25)
    assert phi.tolist() == [[0.375, 0.375], [-0.375, 0.125]]


def _random_tree(rng, depth, names):
    nodes, counter = {}, [0]

    def build(d):
        me = counter[0]
        counter[0] += 1
        if d == 0 or rng.random() < 0.2:
            nodes[me] = [None, None, -1, -1, float(rng.normal()), float(rng.integers(1, 50))]
            return me
        nodes[me] = [names[rng.integers(len(names))], float(rng.normal()), 0, 0, None, 0.0]
        left, right = build(d - 1), build(d - 1)
        nodes[me][2], nodes[me][3] = left, right
        nodes[me][5] = nodes[left][5] + nodes[right][5]
        return me

    def fix(n):
        f, t, l, r, v, c = nodes[n]
        if l >= 0:
            fix(l)
            fix(r)
            nodes[n][5] = nodes[l][5] + nodes[r][5]
    build(depth)
    fix(0)
    return Tree({k: tuple(v) for k, v in nodes.items()})


def test_treeshap_equals_brute_force_shapley():
    rng = np.random.default_rng(0)
    names = ["f0", "f1", "f2", "f3"]
    trees = [_random_tree(rng, 5, names) for _ in range(3)]
    X = rng.normal(size=(4, len(names)))
    phi, base, out = shap_values(compile_ensemble(Ensemble("random_forest", trees), names), X)

    def value(tree, x, coalition, node=0):
        f, t, l, r, v, c = tree.nodes[node]
        if l < 0:
            return v
        i = names.index(f)
        if i in coalition:
            return value(tree, x, coalition, l if x[i] <= t else r)
        return (tree.nodes[l][5] * value(tree, x, coalition, l) + tree.nodes[r][5] * value(tree, x, coalition, r)) / c

    def model(x, coalition):
        return float(np.mean([value(t, x, coalition) for t in trees]))

    m = len(names)
    for row in range(len(X)):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            exact = sum(math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                        * (model(X[row], set(s) | {i}) - model(X[row], set(s)))
                        for k in range(m) for s in itertools.combinations(others, k))
            assert phi[row, i] == pytest.approx(exact, abs=1e-12)
        assert base + phi[row].sum() == pytest.approx(model(X[row], set(range(m))))
        assert out[row] == pytest.approx(model(X[row], set(range(m))))


def test_only_trees_that_use_a_changed_column_are_walked_again(monkeypatch):
    from riskspark.operators.flat_trees import FlatTrees

    # two trees with one split each, on columns 0 and 1, and one that is a leaf
    trees = FlatTrees(np.array([0, 3, 6]), np.array([0, -1, -1, 1, -1, -1, -1]), np.array([0.5, 0, 0, 0.2, 0, 0, 0]),
                      np.array([[1, 2], [0, 0], [0, 0], [4, 5], [0, 0], [0, 0], [0, 0]]), np.array([0, 0.1, 0.9, 0, 0.3, 0.8, 0.5]), True)
    rows = np.random.default_rng(3).random((50, 3))
    changes = [{0: 0.9}, {1: 0.1}, {2: 0.4}, {0: 0.1, 1: 0.9}]
    expected = []
    for change in changes:
        other = rows.copy()
        other[:, list(change)] = list(change.values())
        expected.append(trees.probabilities(other))
    walked, values = [], FlatTrees.values
    monkeypatch.setattr(FlatTrees, "values", lambda self, x, roots: walked.append(len(roots)) or values(self, x, roots))
    full, changed = trees.with_changes(rows, changes)
    assert walked == [3, 1, 1, 2]
    assert (full == trees.probabilities(rows)).all() and (changed.T == np.array(expected)).all()

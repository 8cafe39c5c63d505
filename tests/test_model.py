"""Model training checks: stratified split and folds, and the L1 / L2 optimality conditions.

The fitted coefficients must minimise penalty(b) + C * sum_i w_i logloss(y_i, a + b x_i).
At the minimum the weighted gradient g_j = C * sum_i w_i (p_i - y_i) x_ij satisfies
g_j = -sign(b_j) for a selected L1 coefficient and |g_j| <= 1 for a zeroed one; for L2,
g_j = -b_j; the intercept's gradient is 0.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.operators import model as M
from usagelens.plans.model import prepare_training


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    return prepare_training(spark, f"{data_root}/sf0.01")


def _arrays(prep):
    rows = prep.train().collect()
    x = np.array([r["scaled"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.where(y == 1, len(y) / (2 * (y == 1).sum()), len(y) / (2 * (y == 0).sum()))
    return x, y, w


def _gradient(model, x, y, w, c):
    z = x @ model.coefficients.toArray() + model.intercept
    p = 1 / (1 + np.exp(-z))
    g = c * (w * (p - y)) @ x
    g0 = c * np.sum(w * (p - y))
    return g, g0


@pytest.mark.parametrize("c", [0.01, 0.1, 1.0, 100.0])
def test_lasso_optimality(prepared, c):
    model = M.fit_logistic(prepared.train(), c, "l1")
    x, y, w = _arrays(prepared)
    g, g0 = _gradient(model, x, y, w, c)
    b = model.coefficients.toArray()
    assert abs(g0) < 1e-4
    for bj, gj in zip(b, g):
        if bj != 0:
            assert gj == pytest.approx(-np.sign(bj), abs=1e-3)
        else:
            assert abs(gj) <= 1 + 1e-3


@pytest.mark.parametrize("c", [0.001, 0.1, 100.0])
def test_ridge_optimality(prepared, c):
    model = M.fit_logistic(prepared.train(), c, "l2")
    x, y, w = _arrays(prepared)
    g, g0 = _gradient(model, x, y, w, c)
    assert abs(g0) < 1e-4
    assert np.allclose(g, -model.coefficients.toArray(), atol=1e-4)


def test_split_is_stratified_and_sized(prepared):
    t = prepared.table
    n = t.groupBy("label").count().collect()
    sizes = {r["label"]: r["count"] for r in n}
    wanted = M.holdout_counts(sizes, 0.2)
    got = {r["label"]: r["count"] for r in t.where(F.col("split") == "test").groupBy("label").count().collect()}
    assert got == {k: v for k, v in wanted.items() if v}


def test_folds_balance(prepared):
    folds = M.stratified_folds(prepared.train().select("person_id", "label"), 5, 42)
    per = {}
    for r in folds.groupBy("label", "fold").count().collect():
        per.setdefault(r["label"], []).append(r["count"])
    for counts in per.values():
        assert max(counts) - min(counts) <= 1


def test_weights_balance(prepared):
    w = M.balanced_weights(prepared.train().select("person_id", "label"))
    rows = w.collect()
    for label in (0, 1):
        own = [r["weight"] for r in rows if r["label"] == label]
        assert own == pytest.approx([len(rows) / (2 * len(own))] * len(own))


def test_search_picks_the_best_mean_auc(prepared):
    train = prepared.train()
    folds = M.stratified_folds(train.select("person_id", "label"), 3, 42)
    found = {(r["penalty"], r["c"]): r for r in M.cv_grid_search(train, folds, [0.001, 0.1, 100.0]).collect()}
    assert len(found) == 6
    rows = train.join(folds.select("person_id", "fold"), "person_id").collect()
    aucs = []
    for fold in range(3):
        model = M.fit_logistic(train.join(folds.where(f"fold != {fold}").select("person_id"), "person_id"), 0.1, "l2")
        own = [(np.dot(r["scaled"], model.coefficients.toArray()), r["label"]) for r in rows if r["fold"] == fold]
        pairs = [(a > b) + 0.5 * (a == b) for a, x in own for b, y in own if x == 1 and y == 0]
        aucs.append(np.mean(pairs))
    assert found["l2", 0.1]["mean_auc"] == pytest.approx(np.mean(aucs), abs=1e-6)
    for penalty in ("l1", "l2"):
        own = [r for r in found.values() if r["penalty"] == penalty]
        best = max(own, key=lambda r: (r["mean_auc"], -r["c"]))
        assert [r["c"] for r in own if r["is_best"]] == [best["c"]]


def test_scores_and_coefficient_table_by_hand(spark):
    # Two made-up users and three made-up coefficients.
    users = spark.createDataFrame([("a", 1, [1.0, 2.0]), ("b", 0, [0.0, -1.0])], "person_id string, label int, scaled array<double>")
    scored = {r["person_id"]: r for r in M.score(users, [0.5, 1.0], -1.0).collect()}
    assert scored["a"]["probability"] == pytest.approx(1 / (1 + np.exp(-1.5)))
    assert scored["b"]["probability"] == pytest.approx(1 / (1 + np.exp(2.0)))
    assert (scored["a"]["prediction"], scored["b"]["prediction"]) == (1, 0)
    coefs = spark.createDataFrame([("evt_run_block", -0.5, True), ("os_linux", 0.0, False), ("plat_web", 2.0, True), ("intercept", 9.0, True)], "feature string, coef double, selected boolean")
    table = [tuple(r) for r in M.coefficient_table(coefs).orderBy("rank").collect()]
    assert [(r[0], r[1], r[2], r[3], r[5]) for r in table] == [("plat_web", "web", 2.0, True, 1), ("evt_run_block", "run block", -0.5, True, 2), ("os_linux", "linux", 0.0, False, 3)]
    assert [r[4] for r in table] == pytest.approx([np.exp(2.0), np.exp(-0.5), 1.0])


def test_scaling_uses_population_std(prepared):
    train = np.array([r["scaled"] for r in prepared.train().collect()])
    nonconstant = np.array(prepared.std) > 0
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(train.std(axis=0)[nonconstant], 1, atol=1e-9)

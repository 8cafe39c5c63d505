"""Metric fixtures: AUC, ROC, confusion matrix, per-class report and the split sizes."""

import math

import pytest

from usagelens.operators import evaluation as V
from usagelens.operators.model import select_model, holdout_counts


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("p1", 0, 0.1, 0), ("p2", 0, 0.4, 0), ("p3", 1, 0.4, 0), ("p4", 1, 0.8, 1)]
    return spark.createDataFrame(rows, "person_id string, label int, probability double, prediction int")


def test_auc_counts_ties_half(scored):
    assert V.roc_auc(scored).first()["auc"] == pytest.approx(0.875)


def test_auc_many_buckets_matches_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"u{i}", rnd.randint(0, 1), round(rnd.random(), 2), 0) for i in range(400)]
    df = spark.createDataFrame(rows, "person_id string, label int, probability double, prediction int")
    pos = [p for _, y, p, _ in rows if y == 1]
    neg = [p for _, y, p, _ in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert V.roc_auc(df).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([("a", 1, 0.3, 0)], "person_id string, label int, probability double, prediction int")
    assert V.roc_auc(df).first()["auc"] is None


def test_roc_curve(scored):
    pts = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in V.roc_curve(scored).collect())
    assert pts == [(0.1, 1.0, 1.0), (0.4, 0.5, 1.0), (0.8, 0.0, 0.5), (math.inf, 0.0, 0.0)]


def test_confusion(scored):
    cm = V.confusion_matrix(scored).first().asDict()
    assert cm == {"tn": 2, "fp": 0, "fn": 1, "tp": 1}


def test_report_on_published_counts(spark):
    cm = spark.createDataFrame([(662, 236, 8, 49)], "tn long, fp long, fn long, tp long")
    rep = {r["class"]: r for r in V.classification_report(cm).collect()}
    assert round(rep["1"]["recall"], 2) == 0.86
    assert round(rep["1"]["precision"], 2) == 0.17
    assert round(rep["accuracy"]["f1"], 2) == 0.74
    assert rep["accuracy"]["support"] == 955
    assert rep["macro avg"]["precision"] == pytest.approx((rep["0"]["precision"] + rep["1"]["precision"]) / 2)


def test_report_undefined_ratios_are_zero(spark):
    cm = spark.createDataFrame([(5, 0, 0, 0)], "tn long, fp long, fn long, tp long")
    rep = {r["class"]: r for r in V.classification_report(cm).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0


def test_split_sizes_match_published_counts():
    assert holdout_counts({0: 4774 - 283, 1: 283}, 0.2) == {0: 898, 1: 57}
    assert sum(holdout_counts({0: 4774 - 283, 1: 283}, 0.2).values()) == 955


def test_select_model_prefers_l1_on_ties(spark):
    aucs = spark.createDataFrame([("l1", 0.7), ("l2", 0.7)], "model string, auc double")
    got = {r["model"]: (r["is_best"], r["meets_target"]) for r in select_model(aucs).collect()}
    assert got == {"l1": (True, True), "l2": (False, True)}

"""Metrics of scored users: exact ROC AUC and curve, confusion matrix, per-class report.

AUC and the ROC curve need a running count of negatives and positives over the scores in
order. Scores are first reduced to (score, positives, negatives) and the running totals
are distributed (``ranking.running_totals``), so no single task sorts all users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.ranking import running_totals


def _by_score(scored: DataFrame, col: str = "probability", groups: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*groups, F.col(col).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def grouped_auc(scored: DataFrame, groups: Sequence[str], col: str = "probability") -> DataFrame:
    """Per group: share of (positive, negative) pairs ordered correctly, ties half; null if a class is absent."""
    ordered = running_totals(_by_score(scored, col, groups), groups, "score", ["neg"])
    wins = ordered.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("w"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("w") / (F.col("p") * F.col("n")))
    return wins.select(*groups, auc.alias("auc"))


def roc_auc(scored: DataFrame, col: str = "probability") -> DataFrame:
    """AUC over all scored users."""
    return grouped_auc(scored, [], col)


def roc_curve(scored: DataFrame, col: str = "probability") -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score, plus the (+inf, 0, 0) start."""
    grouped = _by_score(scored, col).withColumn("_desc", -F.col("score"))
    ordered = running_totals(grouped, [], "_desc", ["pos", "neg"])
    totals = grouped.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    p = totals.select("p").scalar()
    n = totals.select("n").scalar()
    points = ordered.select(
        F.col("score").alias("threshold"),
        F.try_divide((F.col("before_neg") + F.col("neg")).cast("double"), n).alias("fpr"),
        F.try_divide((F.col("before_pos") + F.col("pos")).cast("double"), p).alias("tpr"),
    )
    start = scored.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return start.unionByName(points)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def classification_report(cm: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    acc = ratio(tp + tn, total)

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("class"), pr.alias("precision"), rc.alias("recall"), f.alias("f1"), sup.cast("long").alias("support"))

    f0, f1_ = f1(p0, r0), f1(p1, r1)
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row(
            "weighted avg",
            ratio(p0 * s0 + p1 * s1, total),
            ratio(r0 * s0 + r1 * s1, total),
            ratio(f0 * s0 + f1_ * s1, total),
            total,
        ),
    )
    return cm.select(F.explode(rows).alias("r")).select("r.*")

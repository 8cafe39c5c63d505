"""Return-model training: stratified split and folds, class weights, scaling, L1 / L2 fits.

The objective of a fit at inverse strength C with balanced class weights w_i is

    penalty(b) + C * sum_i w_i * logloss(y_i, a + b . x_i)

with penalty ``sum |b|`` (L1) or ``0.5 * sum b^2`` (L2) and an unpenalised intercept a.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT
from usagelens.operators.evaluation import grouped_auc
from usagelens.operators.newton import FitTask, LogisticFit, fit_all
from usagelens.operators.ranking import global_rank, seeded_hash


def holdout_counts(n_by_label: dict[int, int], test: float) -> dict[int, int]:
    """Test rows per class: ceil(test * n) in total, shared by largest remainder.

    Each class first gets floor(test * n_class); the rows still missing go to the classes
    with the largest fractional remainders, ties to the positive class.
    """
    frac = Fraction(str(test))
    n = sum(n_by_label.values())
    total = math.ceil(frac * n)
    shares = {c: frac * k for c, k in n_by_label.items()}
    out = {c: math.floor(s) for c, s in shares.items()}
    order = sorted(shares, key=lambda c: (-(shares[c] - math.floor(shares[c])), -c))
    i = 0
    while sum(out.values()) < total and order:
        out[order[i % len(order)]] += 1
        i += 1
    return out


def stratified_split(enc: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Train / test labels keeping class proportions; which users is fixed by the seed.

    Users are ranked within their class by a seeded hash (exact, distributed ranks); the
    first ``holdout_counts`` of each class are test. Only the two class sizes reach the
    driver.
    """
    sizes = {int(r["label"]): int(r["n"]) for r in enc.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = holdout_counts(sizes, test)
    h = enc.select("person_id", "label", seeded_hash(seed, "person_id").alias("_h"))
    ranked = global_rank(h, ["label"], "_h", ["person_id"], name="_r")
    cut = F.lit(None).cast("long")
    for label, k in wanted.items():
        cut = F.when(F.col("label") == label, F.lit(k)).otherwise(cut)
    return ranked.select(
        "person_id", "label", F.when(F.col("_r") < cut, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 by position within the class in seeded-hash order (sizes differ by <= 1)."""
    h = train.select("person_id", "label", seeded_hash(seed + 1, "person_id").alias("_h"))
    ranked = global_rank(h, ["label"], "_h", ["person_id"], name="_r")
    return ranked.select("person_id", "label", (F.col("_r") % k).cast("int").alias("fold"))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """``n / (2 * n_label)`` over the given rows."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n_label"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return rows.join(counts, "label").select(
        "person_id", "label", (total / (2.0 * F.col("_n_label"))).cast("double").alias("weight")
    )


def scaling_stats(train: DataFrame, col: str = "features") -> DataFrame:
    """Per-feature training mean and population std, as two arrays in feature order."""
    long = train.select(F.posexplode(col).alias("pos", "x"))
    stats = long.groupBy("pos").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return stats.agg(F.sort_array(F.collect_list(F.struct("pos", "mean", "std"))).alias("s")).select(
        F.transform("s", lambda e: e["mean"]).alias("mean"), F.transform("s", lambda e: e["std"]).alias("std")
    )


def standardize(df: DataFrame, stats: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / std per feature; a constant feature (std 0) is only centred."""
    with_stats = df.withColumn("_mean", stats.select("mean").scalar()).withColumn(
        "_std", stats.select("std").scalar()
    )
    mean, std = F.col("_mean"), F.col("_std")
    scaled = F.transform(
        col,
        lambda x, i: F.when(std[i] == 0, x - mean[i]).otherwise((x - mean[i]) / std[i]),
    )
    return with_stats.withColumn(out, scaled).drop("_mean", "_std")


def fit_logistic(rows: DataFrame, c: float, penalty: str) -> LogisticFit:
    """Class-weighted logistic regression with penalty ``l1`` or ``l2`` at strength C."""
    return fit_all(rows.withColumn("fold", F.lit(0)), [FitTask(penalty, c)])[0]


def coefficients_frame(model: LogisticFit, features: Sequence[str]) -> DataFrame:
    """One row per feature plus ``intercept``: coef and selected (coef != 0)."""
    spark = SparkSession.getActiveSession()
    coefs = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(list(features) + ["intercept"], coefs + [float(model.intercept)]))
    df = spark.createDataFrame(rows, "feature string, coef double")
    return df.select("feature", "coef", (F.col("coef") != 0).alias("selected"))


def score(rows: DataFrame, coefs: Sequence[float], intercept: float, col: str = "scaled") -> DataFrame:
    """Probability of the positive class and a 0.5-threshold prediction, as expressions."""
    b = F.array(*[F.lit(float(v)) for v in coefs])
    dot = F.aggregate(F.zip_with(F.col(col), b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    p = 1.0 / (1.0 + F.exp(-(F.lit(float(intercept)) + dot)))
    return rows.select(
        "person_id", "label", p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).alias("prediction")
    )


def score_model(rows: DataFrame, model: LogisticFit, col: str = "scaled") -> DataFrame:
    return score(rows, model.coefficients.toArray().tolist(), model.intercept, col)


def cv_grid_search(
    train: DataFrame,
    folds: DataFrame,
    grid: Sequence[float],
    penalties: Sequence[str] = ("l1", "l2"),
) -> DataFrame:
    """Mean held-out-fold AUC for every (penalty, C); the best C per penalty is flagged.

    ``train`` has person_id, label and scaled features. All models are fitted together; class
    weights are those of each fit's own training rows. Every held-out row is then scored by
    the models that haven't seen it, and one job ranks all scores. Ties go to the smaller C.
    """
    data = train.join(folds.select("person_id", "fold"), "person_id").select("label", "scaled", "fold").cache()
    held = sorted(r["fold"] for r in data.select("fold").distinct().collect())
    tasks = [FitTask(p, float(c), f) for p in penalties for c in grid for f in held]
    fits = fit_all(data, tasks)
    rows = [(*t, m.coefficients.toArray().tolist(), m.intercept) for t, m in zip(tasks, fits, strict=True)]
    models = train.sparkSession.createDataFrame(rows, "penalty string, c double, fold int, coefs array<double>, intercept double")
    product = F.aggregate(F.zip_with("scaled", "coefs", lambda x, b: x * b), F.col("intercept"), lambda total, x: total + x)
    scored = data.join(F.broadcast(models), "fold").select("penalty", "c", "fold", "label", product.alias("probability"))
    mean = grouped_auc(scored, ["penalty", "c", "fold"]).groupBy("penalty", "c").agg(F.avg("auc").alias("mean_auc")).toArrow()
    data.unpersist()
    mean = train.sparkSession.createDataFrame(mean)
    best = mean.groupBy("penalty").agg(F.min_by("c", F.struct(-F.col("mean_auc"), F.col("c"))).alias("_best"))
    return mean.join(best, "penalty").select("penalty", "c", "mean_auc", (F.col("c") == F.col("_best")).alias("is_best"))


def coefficient_table(coefs: DataFrame) -> DataFrame:
    """Coefficients without the intercept, by magnitude, with readable labels."""
    feats = coefs.where(F.col("feature") != "intercept")
    label = F.regexp_replace(F.regexp_replace(F.col("feature"), "^(evt_|plat_|os_)", ""), "_", " ")
    w = Window.orderBy(F.abs(F.col("coef")).desc(), F.col("feature").asc())
    return feats.select(
        "feature",
        label.alias("label"),
        "coef",
        (F.col("coef") != 0).alias("selected"),
        F.exp("coef").alias("odds_multiplier"),
        F.row_number().over(w).alias("rank"),
    )


def select_model(aucs: DataFrame, target: float = DEFAULT.auc_target) -> DataFrame:
    """is_best for the higher test AUC (l1 on ties); meets_target when AUC > target."""
    best = aucs.select(
        F.max_by("model", F.struct(F.coalesce(F.col("auc"), F.lit(-1.0)), (F.col("model") == "l1"))).alias("_b")
    ).scalar()
    return aucs.select(
        "model", "auc", (F.col("model") == best).alias("is_best"), F.coalesce(F.col("auc") > target, F.lit(False)).alias("meets_target")
    )


__all__ = [
    "balanced_weights",
    "coefficient_table",
    "coefficients_frame",
    "cv_grid_search",
    "fit_logistic",
    "scaling_stats",
    "score",
    "score_model",
    "select_model",
    "standardize",
    "stratified_folds",
    "stratified_split",
    "holdout_counts",
]

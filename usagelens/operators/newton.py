"""Many penalised logistic regressions at once, by Newton steps over shared passes.

A model search fits the same rows with different penalties, strengths and held-out folds.
Here one pass over the rows sums loss, gradient and curvature of all models; the steps are
then solved on these small sums. Ten to twenty passes fit the whole search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FitTask(NamedTuple):
    """One model: ``l1`` or ``l2`` penalty, strength C, and the fold that it doesn't see (-1: none)."""

    penalty: str
    c: float
    held_out: int = -1


@dataclass(frozen=True)
class LogisticFit:
    coefficients: DenseVector
    intercept: float


def _sums(betas: np.ndarray, held_out: np.ndarray, weights: np.ndarray) -> Callable:
    """For each partition and model: loss, gradient and curvature in one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = betas.shape[1]
        total = np.zeros((len(betas), 1 + width + width * width))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1), np.ones(batch.num_rows)])
            y, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            z = x @ betas.T
            w = weights[:, y].T * (fold[:, None] != held_out)
            p = 0.5 * (1 + np.tanh(z / 2))
            total[:, 0] += (w * (np.logaddexp(0, z) - y[:, None] * z)).sum(0)
            total[:, 1 : 1 + width] += (w * (p - y[:, None])).T @ x
            total[:, 1 + width :] += (w * p * (1 - p)).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(betas)), pa.int32()), pa.array(list(total))], ["model", "sums"])

    return run


def _step(beta: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, lasso: np.ndarray) -> np.ndarray:
    """Minimise each model's quadratic approximation plus its penalty; the intercept is free."""
    width = beta.shape[1]
    ridge = np.where(np.arange(width) < width - 1, 1.0, 0.0)
    curvature = curvature + 1e-9 * np.eye(width)
    step = np.zeros_like(beta)
    for i in np.flatnonzero(~lasso):
        step[i] = np.linalg.solve(curvature[i] + np.diag(ridge), -gradient[i] - ridge * beta[i])
    own = np.flatnonzero(lasso)
    h, g, b, d = curvature[own], gradient[own], beta[own], np.zeros((len(own), width))
    for _ in range(2000):
        before = d.copy()
        for j in range(width):
            slope = g[:, j] + (h[:, j] * d).sum(1) - h[:, j, j] * d[:, j]
            target = b[:, j] * h[:, j, j] - slope  # curvature times the unpenalised new weight
            d[:, j] = np.sign(target) * np.maximum(np.abs(target) - ridge[j], 0) / h[:, j, j] - b[:, j]
        if np.abs(d - before).max(initial=0) < 1e-11:
            break
    step[own] = d
    return step


def fit_all(rows: DataFrame, tasks: Sequence[FitTask], passes: int = 100, tolerance: float = 1e-7) -> list[LogisticFit]:
    """Fit every task on rows (scaled, label, fold), with class weights balanced on its own rows.

    Only sums reach the driver, whose size depends on the models and features alone. A step
    that raises the objective is halved; a model is done when its step is below ``tolerance``.
    """
    data = rows.select("scaled", F.col("label").cast("int").alias("label"), F.col("fold").cast("int").alias("fold"))
    width = data.select(F.max(F.size("scaled"))).first()[0] + 1
    sizes = {(r["fold"], r["label"]): r["count"] for r in data.groupBy("fold", "label").count().collect()}
    held = np.array([t.held_out for t in tasks])
    seen = np.array([[sum(n for (fold, y), n in sizes.items() if fold != t.held_out and y == label) for label in (0, 1)] for t in tasks])
    weights = seen.sum(1, keepdims=True) / (2.0 * np.maximum(seen, 1))
    strength = np.array([t.c for t in tasks])
    lasso = np.array([t.penalty == "l1" for t in tasks])

    beta, step = np.zeros((len(tasks), width)), np.zeros((len(tasks), width))
    best = np.full(len(tasks), np.inf)
    active = np.arange(len(tasks))
    for _ in range(passes):
        trial = beta[active] + step[active]
        partial = data.mapInArrow(_sums(trial, held[active], weights[active]), "model int, sums array<double>")
        table = partial.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("value")).toArrow()
        sums = np.zeros((len(active), 1 + width + width * width))
        sums[table["model"].to_numpy(), table["pos"].to_numpy()] = table["value"].to_numpy()
        sums *= strength[active, None]
        size = np.where(lasso[active], np.abs(trial[:, :-1]).sum(1), 0.5 * (trial[:, :-1] ** 2).sum(1))
        objective = sums[:, 0] + size
        better = objective <= best[active] + 1e-12 * np.abs(objective)
        step[active[~better]] /= 2
        own = active[better]
        beta[own], best[own] = trial[better], objective[better]
        step[own] = _step(beta[own], sums[better, 1 : 1 + width], sums[better, 1 + width :].reshape(-1, width, width), lasso[own])
        active = active[np.abs(step[active]).max(1) > tolerance]
        if not len(active):
            break
    return [LogisticFit(DenseVector(b[:-1]), float(b[-1])) for b in beta]

"""Toxicity scores by logistic regression over hashed word n-grams, trained with FTRL-proximal.

A document's features are its distinct words, word pairs and pairs with one word between,
hashed into a fixed number of weights. FTRL-proximal gives each weight its own learning rate
and keeps weights without steady evidence at exactly zero, so the model is a short list that
every task can hold. A feature counts by how far its toxic documents exceed or fall short of
their usual share, so that rare words of a less common language aren't lost among the many
features that a toxic text has by chance. The model is fitted on a bounded sample of labelled
documents and scores all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import read_table
from usagelens.llm.words import ALPHANUMERIC, Words, mix, pieces, split_words

WEIGHTS = 1 << 20
TRAINING_DOCUMENTS = 12_000  # at most, taken by a hash of the id
EVIDENCE = 1.5  # about as many standard deviations from the usual share; features below it are left out
EPOCHS = 12
RATE = 0.5
SMOOTHING = 1.0
L1 = 2.0


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, neighbouring pairs and skip-pairs, and the text of each."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    parts, owners = [words.hash], [text]
    for gap, factor in ((1, 0x2545F4914F6CDD1D), (2, 0x5851F42D4C957F2D)):
        pair = mix(words.hash[:-gap] * np.uint64(factor) + words.hash[gap:])
        inside = text[:-gap] == text[gap:]
        parts.append(pair[inside])
        owners.append(text[:-gap][inside])
    return (np.concatenate(parts) % np.uint64(WEIGHTS)).astype(np.int64), np.concatenate(owners)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    feature, text = _features(split_words(texts, ALPHANUMERIC))
    pairs = np.unique(text * WEIGHTS + feature)
    return np.split((pairs % WEIGHTS).astype(np.int32), np.searchsorted(pairs, np.arange(1, len(texts)) * WEIGHTS))


def _evidence(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How far each feature's number of toxic documents is from the expected one; 0 where that is little."""
    sizes = [len(own) for own in sets]
    features = np.concatenate(sets)
    expected = np.bincount(features, minlength=WEIGHTS) * labels.mean()
    found = np.bincount(features, np.repeat(labels, sizes), WEIGHTS)
    evidence = np.abs(found - expected) / np.sqrt(expected + 1)
    return np.where(evidence >= EVIDENCE, evidence, 0)


def fit(sets: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights, and the intercept."""
    values = _evidence(sets, labels) / 3  # of a feature in a document that has it
    sets = [own[values[own] > 0] for own in sets]
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    def weights(own: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[own]) - L1, 0) * -np.sign(z[own])
        return pull * RATE / (SMOOTHING + np.sqrt(n[own]))

    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(EPOCHS):
        for i in order.permutation(len(sets)):
            own = sets[i]
            w = weights(own)
            slope = (1 / (1 + np.exp(-np.clip(bias + w @ values[own], -30, 30))) - labels[i]) * values[own]
            step = (np.sqrt(n[own] + slope**2) - np.sqrt(n[own])) / RATE
            z[own] += slope - step * w
            n[own] += slope**2
    kept = np.flatnonzero(np.abs(z) > L1)
    return kept, weights(kept) * values[kept], bias


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sets, labels = [], [], []
    for piece in pieces(batches, "text"):
        ids += piece.column(0).to_pylist()
        sets += _sets(piece.column(1))
        labels += piece.column(2).to_pylist()
    if sets:
        order = np.argsort(ids, kind="stable")  # the same model, however rows arrive
        feature, weight, bias = fit([sets[i] for i in order], np.array(labels, float)[order])
        yield pa.RecordBatch.from_arrays([pa.array([-1, *feature], pa.int64()), pa.array([bias, *weight])], ["feature", "weight"])


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict[int, float]:
    """Weights by feature number, with the intercept at -1, from labelled rows (doc_id, toxic)."""
    sample = (
        labels.where("toxic is not null")
        .select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic")
        .limit(most)
    )
    rows = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), F.expr("doc_id = labelled"))
    model = rows.select("doc_id", "text", "toxic").repartition(1).mapInArrow(_fit, "feature long, weight double").toArrow()
    return dict(zip(*model.to_pydict().values(), strict=True))


def _score(model: dict[int, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(WEIGHTS)
        weights[[k for k in model if k >= 0]] = [w for k, w in model.items() if k >= 0]
        for piece in pieces(batches, "text"):
            feature, text = _features(split_words(piece.column(1), ALPHANUMERIC))
            weighty = np.flatnonzero(weights[feature])
            pairs = np.unique(text[weighty] * WEIGHTS + feature[weighty])
            sums = np.bincount(pairs // WEIGHTS, weights[pairs % WEIGHTS], piece.num_rows) + model.get(-1, -30.0)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["doc_id", "score"]
            )

    return run


def toxicity(documents: DataFrame, model: dict[int, float]) -> DataFrame:
    """Rows (doc_id, score) for every document; 1 is toxic.

    Whole texts are scored. A null text or one without words gets the score of the intercept,
    the share of toxic documents; a model without rows to learn from scores all near 0.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity(documents, train(documents, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", F.expr("cast(score >= 0.5 as int)").alias("predicted")
    )

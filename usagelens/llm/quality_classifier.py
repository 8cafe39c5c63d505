"""Document quality by co-training a text view and a metadata view.

One classifier sees what a text consists of, the other its page metadata: source, language,
length and layout. Both start from labelled documents. In each round, the documents one view is
surest about become training rows of the other. Each view is then calibrated on labelled rows
that it wasn't fitted on, and the calibrated views together score every document.

All documents take part: their measures are written once, as a table of numbers, and each step
of a fit is a Spark pass over it that returns sums. Only labelled rows are sampled, to a bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import Workspace, read_table
from usagelens.llm.words import NOT_SPACE, mix, per_text, pieces, repeated_words, split_words, text_buffer

VIEWS = ("content", "metadata")
LABELLED_DOCUMENTS = 10_000  # at most, taken by a hash of the id
ROUNDS = 4
STEPS = 4  # Newton steps in a round, each a pass over the measures of all documents
CONFIDENT = 0.05  # share of the unlabelled documents that each view adds in a round, for good and for bad ones
SURE = 3.0  # least log-odds of such a document, 95 %
TAUGHT = 0.1  # weight of all documents that the other view labelled, against the labelled ones
KEPT_SCORE = 0.2  # below one half, since leaving out a good document is the worse mistake
NAME_BUCKETS = 32  # for sources, and for languages

_ASCII_KINDS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "digits": "0123456789",
    "ends": ".,;:",
    "calls": "!?",
    "symbols": "#*$%&|<>",
    "others": "\"'()[]{}+-/=@\\^_`~",
}
_KINDS = {name: np.isin(np.arange(256), list(x.encode())).astype(np.uint8) for name, x in _ASCII_KINDS.items()}
#: Characters and words of plain prose that every text is measured with, so that the shares of
#: a text of a few words say little.
PROSE = {"letters": 37, "capitals": 1, "ends": 2}
PROSE_WORDS = 8
_LINE_ENDS = (np.arange(256) == 10).astype(np.uint8)


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, word lengths and repetition of each text."""
    buffer, offsets = text_buffer(texts)
    words = split_words(texts)
    n = words.counts() + PROSE_WORDS
    solid = per_text(NOT_SPACE[buffer].view(np.uint8), offsets) + sum(PROSE.values())
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    shares = [(per_text(k[buffer], offsets) + PROSE.get(name, 0)) / solid for name, k in _KINDS.items()]
    variety, repeated = (distinct + PROSE_WORDS) / n, repeated_words(words, 3) / n
    return np.column_stack([*shares, *(np.sqrt(x) for x in shares), np.log(solid / n), variety, np.log(distinct + PROSE_WORDS), repeated])


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Source and language by hash, length, and the number and length of lines."""
    buffer, offsets = text_buffer(batch.column(1))
    size = np.diff(offsets)
    lines = per_text(_LINE_ENDS[buffer], offsets) + 1
    columns = [np.log(size + 100), np.log(lines), np.log(size / lines + 100)]
    for name in (2, 3):
        names = split_words(batch.column(name), np.ones(256, bool))  # a whole name is one word
        bucket = np.zeros(batch.num_rows, np.int64)
        bucket[words_of(names)] = (mix(names.hash) % np.uint64(NAME_BUCKETS)).astype(np.int64)
        columns += list((bucket[:, None] == np.arange(NAME_BUCKETS)).T.astype(float))
    return np.column_stack(columns)


def words_of(words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), words.counts())


@dataclass
class Logistic:
    """Ridge logistic regression on standardised columns; the last weight is the intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, mean: np.ndarray | None = None, scale: np.ndarray | None = None) -> Logistic:
        """Newton steps to convergence; columns are standardised by the given figures or by their own."""
        mean, scale = x.mean(0) if mean is None else mean, x.std(0) if scale is None else scale
        model = cls(mean, scale + 1e-9, np.zeros(x.shape[1] + 1))
        for _ in range(25):
            new = model.moved(model.slopes(x, y))
            done, model = np.abs(new.weights - model.weights).max() < 1e-6, new
            if done:
                break
        return model

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self._columns(x) @ self.weights

    def slopes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient and curvature of the log-likelihood in one array; those of several rows add up."""
        z = self._columns(x)
        p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
        return np.concatenate([z.T @ (y - p), ((z * (p * (1 - p) + 1e-6)[:, None]).T @ z).ravel()])

    def moved(self, slopes: np.ndarray) -> Logistic:
        """The model after one Newton step."""
        n = len(self.weights)
        penalty = np.append(np.ones(n - 1), 1e-3)
        step = np.linalg.solve(slopes[n:].reshape(n, n) + np.diag(penalty), slopes[:n] - penalty * self.weights)
        return Logistic(self.mean, self.scale, self.weights + step / max(1, np.abs(step).max()))  # longer steps may overshoot

    def calibrated(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        """The model with margins that are log-odds on these rows."""
        own = Logistic.fit(self.margin(x)[:, None], y)
        factor = own.weights[0] / own.scale[0]
        weights = self.weights * factor
        weights[-1] += own.weights[1] - own.mean[0] * factor
        return Logistic(self.mean, self.scale, weights)


@dataclass
class CoTrained:
    """Both views, calibrated, and the log-odds of a good document."""

    views: list[Logistic]
    prior: float

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        evidence = [v.margin(x) - self.prior for v, x in zip(self.views, views, strict=True)]
        return 1 / (1 + np.exp(-np.clip(self.prior + sum(evidence), -30, 30)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        rows = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in (text_view(piece.column(1)), metadata_view(piece))]
        yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(4), *rows], ["doc_id", "quality", *VIEWS])


def _arrays(table: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.stack(table.column(x).to_numpy(zero_copy_only=False)).astype(float) for x in VIEWS]


def _summed(rows: DataFrame, measure: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """Add up the array that ``measure`` makes of both views, over all rows; None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_arrays(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    sums = rows.select(*VIEWS).mapInArrow(run, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("value"))
    table = sums.toArrow().sort_by("pos")
    return table.column("value").to_numpy() if table.num_rows else None


def _margins(models: list[Logistic]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(m.margin(x)) for m, x in zip(models, _arrays(batch), strict=True)], VIEWS)

    return run


def _confident(open_rows: DataFrame, models: list[Logistic], share: float) -> list[tuple[float, float]]:
    """For each view, the margins up to which and from which it is sure: ``share`` of all rows on either side."""
    cuts = open_rows.select(*VIEWS).mapInArrow(_margins(models), ", ".join(f"{x} double" for x in VIEWS)).agg(
        *(F.percentile_approx(x, [share, 1 - share], 1000) for x in VIEWS)
    )
    return [(min(low, -SURE), max(high, SURE)) for low, high in cuts.first()]


def _lesson(teachers: list[Logistic], pupils: list[Logistic], sure: list[tuple[float, float]]) -> Callable:
    """Slopes of both views on the rows that the other view is sure about, and the number of those rows."""

    def measure(views: list[np.ndarray]) -> np.ndarray:
        found = []
        for pupil, teacher in ((0, 1), (1, 0)):
            margin = teachers[teacher].margin(views[teacher])
            low, high = sure[teacher]
            known = np.flatnonzero((margin <= low) | (margin >= high))
            found += [pupils[pupil].slopes(views[pupil][known], (margin[known] > 0).astype(float)), [len(known)]]
        return np.concatenate(found)

    return measure


def co_train(labelled: pa.Table, open_rows: DataFrame) -> CoTrained | None:
    """Fit both views on labelled rows and on what each view is sure about in all other rows.

    Three of four labelled rows teach, the rest calibrate. None without labels of both kinds.
    """
    views, labels = (_arrays(labelled), labelled.column("quality").to_numpy()) if labelled.num_rows else ([], np.empty(0))
    if len(np.unique(labels)) < 2:
        return None
    held = np.arange(len(labels)) % 4 == 0
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        own = held = np.ones(len(labels), bool)
    else:
        own = ~held
    moments = lambda x: np.concatenate([[len(x[0])], *(m for v in x for m in (v.sum(0), (v**2).sum(0)))])
    others = _summed(open_rows, moments)
    total = moments(views) + (0 if others is None else others)
    figures, at = [], 1
    for x in views:
        mean, square = total[at : at + x.shape[1]] / total[0], total[at + x.shape[1] : at + 2 * x.shape[1]] / total[0]
        figures.append((mean, np.sqrt(np.maximum(square - mean**2, 0))))
        at += 2 * x.shape[1]
    models = [Logistic.fit(x[own], labels[own], *f) for x, f in zip(views, figures, strict=True)]
    for done in range(ROUNDS if others is not None else 0):
        teachers = [m.calibrated(x[held], labels[held]) for m, x in zip(models, views, strict=True)]
        sure = _confident(open_rows, teachers, CONFIDENT * (done + 1))
        for _ in range(STEPS):
            sums = _summed(open_rows, _lesson(teachers, models, sure))
            moved, at = [], 0
            for model, x in zip(models, views, strict=True):
                n = len(model.weights) * (len(model.weights) + 1)
                weight = min(1, TAUGHT * own.sum() / max(sums[at + n], 1))
                moved.append(model.moved(model.slopes(x[own], labels[own]) + weight * sums[at : at + n]))
                at += n + 1
            models = moved
    good = labels[held].mean()
    return CoTrained([m.calibrated(x[held], labels[held]) for m, x in zip(models, views, strict=True)], float(np.log(good / (1 - good))))


def _columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), "text", *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("source", "lang"))
    )


def train(documents: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Co-train on a bounded sample of labelled rows (doc_id, quality) and on all other documents."""
    sample = (
        labels.where("quality is not null")
        .select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(LABELLED_DOCUMENTS)
    )
    rows = _columns(documents).join(F.broadcast(sample), F.expr("doc_id = labelled"), "left")
    rows = rows.select("doc_id", "text", "source", "lang", F.coalesce("quality", F.lit(-1)).alias("quality"))
    schema = "doc_id long, quality int, " + ", ".join(f"{x} array<float>" for x in VIEWS)
    measured = Workspace(documents.sparkSession, "quality_classifier").keep(rows.mapInArrow(_measured, schema), "views")
    labelled = measured.where("quality >= 0").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return co_train(labelled, measured.where("quality < 0"))


def _scores(model: CoTrained | None, batch: pa.RecordBatch) -> np.ndarray:
    if model is None:
        return np.ones(batch.num_rows)
    return model.score([text_view(batch.column(1)), metadata_view(batch)])


def _score(model: CoTrained | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(_scores(model, piece))], ["doc_id", "score"])

    return run


def quality_scores(documents: DataFrame, model: CoTrained | None) -> DataFrame:
    """Rows (doc_id, score, kept) for every document; score is the probability of good quality.

    Whole texts count; null texts, sources and languages count as empty. Documents with a score
    of ``KEPT_SCORE`` or more are kept. Without a model, which needs labels of both kinds, all score 1.
    """
    scores = _columns(documents).mapInArrow(_score(model), "doc_id long, score double")
    return scores.withColumn("kept", F.col("score") >= KEPT_SCORE)


def good_documents(documents: DataFrame, model: CoTrained | None) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            own = pa.RecordBatch.from_arrays([piece.column(piece.schema.get_field_index(x)) for x in names], names)
            yield piece.filter(pa.array(_scores(model, own) >= KEPT_SCORE))

    names = ["doc_id", "text", "source", "lang"]
    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    documents = read_table(spark, data_dir, "documents")
    return quality_scores(documents, train(documents, read_table(spark, data_dir, "labels")))

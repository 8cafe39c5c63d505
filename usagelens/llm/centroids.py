"""K-means over integer vectors, exact, with most distances ruled out by Ptolemy's inequality.

For a vector x, a centroid c and two fixed pivots p and q, Ptolemy's inequality gives
``d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)``. Distances from vectors to the
pivots never change, so they are computed once and written beside the vectors. In each round
only centroids whose bound doesn't exceed the best distance so far are measured, exactly.

Every pass over the vectors is a Spark stage that returns sums by cluster; only those and the
centroids themselves reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import Workspace, read_table

SCALE = 64  # a component x counts as floor(SCALE * x)
LARGEST = 2**27  # components are cut here, so that squared distances fit 64 bits
PAIRS = 3  # pivot pairs that bound the distance to a centroid
#: Of the larger product in a bound; covers the rounding of cached distances to single precision.
MARGIN = 2.0**-21


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of integers."""
    apart = x - y
    return np.einsum("...i,...i->...", apart, apart)


@dataclass
class Pivots:
    """Fixed vectors, each paired with the pivot farthest from it."""

    at: np.ndarray

    def distances(self, x: np.ndarray) -> np.ndarray:
        """From each row of ``x`` to each pivot."""
        return np.stack([np.sqrt(squared(x, p).astype(float)) for p in self.at], 1)

    def bounds(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bounds for the distance of each vector to each centroid, from the vectors' pivot distances."""
        between, own = self.distances(self.at), self.distances(centroids)
        partner = between.argmax(1)
        out = np.zeros((len(cached), len(centroids)))
        for c, near in enumerate(own.argsort(1, kind="stable")[:, :PAIRS]):
            for p in near:
                q = partner[p]
                if between[p, q]:
                    one, two = cached[:, p] * own[c, q], cached[:, q] * own[c, p]
                    bound = (np.abs(one - two) - MARGIN * np.maximum(one, two)) / (between[p, q] * (1 + MARGIN))
                    np.maximum(out[:, c], bound, out=out[:, c])
        return out


def nearest(x: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    cluster = bounds.argmin(1)
    best = squared(x, centroids[cluster])
    least = bounds**2 * (1 - MARGIN)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= best) & (cluster != c))
        distance = squared(x[rows], centroid)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, distance[closer]
    return cluster, best


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _whole(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * x), -LARGEST, LARGEST).astype(np.int64)


def _prepared(pivots: Pivots) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(_matrix(batch.column(1), pivots.at.shape[1], float))
            rows = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), v.shape[1]) for v in (x.astype(np.int32), pivots.distances(x).astype(np.float32))]
            lists = [r.cast(pa.list_(r.type.value_type)) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["vec_id", "vector", "cached"])

    return run


def _assigned(batches: Iterator[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(1), centroids.shape[1], np.int64)
            bounds = pivots.bounds(_matrix(batch.column(2), len(pivots.at), float), centroids)
            yield batch.column(0), x, *nearest(x, bounds, centroids)


def _sums(pivots: Pivots, centroids: np.ndarray) -> Callable:
    """Sums of each component by cluster over a task's vectors; the place after the last holds their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((k, width + 1), np.int64)
        for _, x, cluster, _ in _assigned(batches, pivots, centroids):
            for c in range(k):
                own = x[cluster == c]
                total[c, :width] += own.sum(0)
                total[c, width] += len(own)
        cluster, place = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (cluster, place, total)], ["cluster", "place", "total"])

    return run


def _labelled(pivots: Pivots, centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, pivots: Pivots, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; without vectors they stay."""
    sums = vectors.mapInArrow(_sums(pivots, centroids), "cluster int, place int, total long")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, place, value in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(28,0)"))).collect():
        total[cluster, place] = int(value)
    return np.array([[x // own[-1] for x in own[:-1]] if own[-1] else old for own, old in zip(total, centroids, strict=True)], np.int64)


def centroid_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the vectors (vec_id, embedding) around centroids that move ``rounds`` times.

    Vectors need exactly ``dimensions`` components, all present and finite; others are left
    out. Components count as ``floor(64 * x)``. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``, in that order; fewer vectors give fewer clusters. A
    vector goes to the nearest centroid, of equally near ones to the first. Repeated rows and
    rows without an id count like others, but a null id comes last for a first centroid.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all vectors; null beyond 64 bits) and centroid_sha256 (of the
    centroid's components, joined by commas).
    """
    work = Workspace(vectors.sparkSession, "centroids")
    usable = F.expr(f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "embedding").limit(clusters)
    centroids = _whole(np.array([r["embedding"] for r in first.collect()], float).reshape(-1, dimensions))
    if not len(centroids):
        return rows.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    pivots = Pivots(centroids)
    kept = work.keep(rows.mapInArrow(_prepared(pivots), "vec_id long, vector array<int>, cached array<float>"), "vectors")
    for _ in range(rounds):
        centroids = _moved(kept, pivots, centroids)
    labelled = work.keep(kept.mapInArrow(_labelled(pivots, centroids), "vec_id long, cluster int, distance long"), "clusters")

    inertia = {c: int(d) for c, d in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)"))).collect()}
    within = lambda x: x if x < 2**63 else None
    facts = [(c, within(d), within(sum(inertia.values())), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, d in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    named = vectors.sparkSession.createDataFrame(facts, schema)
    return labelled.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings table."""
    return centroid_clusters(read_table(spark, data_dir, "embeddings"))

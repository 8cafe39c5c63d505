"""Clusters against plain rounds of k-means, and pivot bounds against true distances."""

from hashlib import sha256

import numpy as np

from usagelens.llm import centroids


def _plain(ids, x, k, rounds):
    first = sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    at = x[first]
    distances = lambda: ((x[:, None] - at[None]) ** 2).sum(2)
    for _ in range(rounds):
        cluster = distances().argmin(1)
        at = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(at)])
    return distances().argmin(1), distances().min(1), at


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    made = rng.normal(0, 2, (5, 4))[rng.integers(0, 5, 300)] + rng.normal(0, 0.3, (300, 4))
    made[200:260] = made[7]  # many equal vectors, as near to one centroid as to another
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(made)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 0.0, 0.0]), (904, [float("nan")] * 4), (905, [float("-inf"), 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = {r["vec_id"]: r for r in centroids.centroid_clusters(df, 6, 3, 4).collect()}
    cluster, distance, at = _plain(range(300), np.floor(64 * made).astype(np.int64), 6, 3)
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == {i: (cluster[i], distance[i]) for i in range(300)}
    assert {r["inertia"] for r in found.values()} == {distance.sum()}
    assert found[7]["cluster_inertia"] == distance[cluster == cluster[7]].sum()
    assert found[7]["centroid_sha256"] == sha256(",".join(map(str, at[cluster[7]])).encode()).hexdigest()


def test_odd_tables_of_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.centroid_clusters(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [1e30, 0.0]), (1, [1e30, 0.0]), (None, [-1e30, 0.5])], schema)
    found = sorted(tuple(r)[1:3] for r in centroids.centroid_clusters(few, 2, 0, 2).collect())
    assert found == [(0, 0), (0, 0), (0, 2**56 + 32**2)]  # both first centroids are the repeated row


def test_bounds_hold_and_rule_out_far_centroids():
    rng = np.random.default_rng(2)
    groups = rng.integers(-3000, 3000, (12, 64))
    x = groups[rng.integers(0, 12, 2000)] + rng.integers(-60, 60, (2000, 64))
    at = groups + rng.integers(-9, 9, groups.shape)
    pivots = centroids.Pivots(groups)
    bounds = pivots.bounds(pivots.distances(x).astype(np.float32), at)
    true = np.sqrt(((x[:, None] - at[None]) ** 2).sum(2))
    assert (bounds <= true).all()
    assert (bounds <= true.min(1)[:, None]).mean() < 0.1  # hardly more than the nearest one is measured
    cluster, distance = centroids.nearest(x, bounds, at)
    assert (cluster == true.argmin(1)).all() and (distance == ((x - at[cluster]) ** 2).sum(1)).all()

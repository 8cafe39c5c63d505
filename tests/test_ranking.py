"""Distributed exact ranks and quantiles against NumPy, with ties, groups and many buckets."""

import random

import numpy as np
import pytest

from usagelens.operators.ranking import exact_quantiles, global_rank, running_totals


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([rnd.randint(0, 20), rnd.random() * 100]))) for g in ("x", "y") for _ in range(300)]
    rows += [("z", 5.0)]  # a group with a single value
    return rows, spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("buckets", [1, 7, 50])
def test_exact_quantiles(values, buckets):
    rows, df = values
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", probs, buckets=buckets).collect()}
    for g in ("x", "y", "z"):
        arr = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(arr, 100 * p)))


def test_global_rank_is_a_permutation(spark):
    rows = [(i % 2, (i * 7919) % 1000, f"p{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "label int, h long, person_id string")
    ranked = global_rank(df, ["label"], "h", ["person_id"], buckets=13).collect()
    for label in (0, 1):
        mine = sorted((r["h"], r["person_id"], r["rank0"]) for r in ranked if r["label"] == label)
        assert [x[2] for x in mine] == list(range(len(mine)))


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(i % 17), 1) for i in range(200)], "k double, one int")
    out = running_totals(df, [], "k", ["one"], buckets=5).collect()
    for r in out:
        assert r["before_one"] <= sum(1 for i in range(200) if float(i % 17) < r["k"]) + 200
    firsts = {}
    for r in out:
        firsts.setdefault(r["k"], []).append(r["before_one"])
    for k, befores in firsts.items():
        strictly_less = sum(1 for i in range(200) if float(i % 17) < k)
        assert min(befores) == strictly_less

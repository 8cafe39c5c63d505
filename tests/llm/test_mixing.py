"""Mixes of sources against targets that are worked out step by step."""

import re

import numpy as np

from usagelens.llm import mixing


def _targets(sizes, weights, repeats):
    """Share by weight; stop at the limit and share the excess again until none is above."""
    full, total = set(), sum(sizes)
    while True:
        rest = total - sum(repeats * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        found = [repeats * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, x in enumerate(found) if x > repeats * sizes[i]}
        if not above:
            return found
        full |= above


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(3)
    rows = []
    for name, documents in (("a", 3), ("b", 400), ("c", 1), ("é", 90), ("z", 2000), ("", 5), (None, 60)):
        rows += [(len(rows) + i, "word " * int(rng.integers(0, 60)), name, i) for i in range(documents)]
    rows += [(None, "same row twice", "z", 0)] * 2 + [(9999, None, "z", 0), (10_000, " \t\n", "nothing", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix(df).collect()
    assert len(found) == len(rows)
    text = {r[0]: (r[1] or "", r[2]) for r in rows}
    own: dict = {}
    for r in found:
        words, source = text[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", words)) and 0 <= r["taken"] <= 3 * r["size"]
        own.setdefault(source, []).append(r)
    names = sorted(own, key=lambda x: (x is None, x or ""))
    sizes = [sum(r["size"] for r in own[n]) for n in names]
    targets = _targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))], 3)
    assert any(t == 3 * s > 0 for t, s in zip(targets, sizes, strict=True))
    for name, size, target in zip(names, sizes, targets, strict=True):
        assert {r["source_size"] for r in own[name]} == {size}
        assert np.allclose([r["target"] for r in own[name]], target)
        assert abs(sum(r["taken"] for r in own[name]) - target) <= 1
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    assert sorted(mixing.mix(df.repartition(7)).collect(), key=key) == sorted(found, key=key)


def test_equal_rows_share_what_is_left(spark):
    df = spark.createDataFrame([(1, "four words are here", "a")] * 300 + [(2, "one two", "b")] * 300, "doc_id long, text string, source string")
    found = mixing.mix(df, (1, 1)).groupBy("doc_id").sum("taken").collect()
    assert {r[0]: r[1] for r in found} == {1: 900, 2: 900}


def test_no_documents_or_no_words(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert mixing.mix(df.limit(0)).count() == 0
    assert {(r["target"], r["taken"]) for r in mixing.mix(df).collect()} == {(0.0, 0)}

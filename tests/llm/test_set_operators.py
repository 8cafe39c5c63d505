"""Operators over pairs of documents, and URL lists, against brute force on small rows."""

import datetime as dt
import re

import numpy as np

from tests.llm.conftest import TEXTS
from usagelens.llm import contamination, near_duplicates, url_lists
from usagelens.llm.components import components
from usagelens.llm.tables import Workspace, join_once, split_skewed_joins


def _groups(texts, size, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k in range(i):
            if a and sets[k] and 100 * len(a & sets[k]) >= percent * len(a | sets[k]) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_equal_brute_force(spark, documents):
    rng = np.random.default_rng(2)
    bases = [[f"w{x}" for x in rng.integers(0, 5000, n)] for n in (30, 80, 200)]
    texts = []
    for i in range(240):  # copies with more and more changed words, in chains and around a centre
        words = list(bases[i % 3])
        for at in rng.integers(0, len(words), rng.integers(0, 1 + len(words) // 20)):
            words[at] = f"x{rng.integers(0, 9)}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for df, own in ((rows, texts), (documents, TEXTS)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(df, 3, 85).collect()}
        assert found == {i: (n, g, g == i) for i, (n, g) in enumerate(_groups(own, 3, 85))}
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_a_hot_key_is_joined_in_several_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        split_skewed_joins(spark)
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 40_000, numPartitions=16).selectExpr("if(id % 4 > 0, 0, id) as key", "id")
        joined = join_once(rows, rows.groupBy("key").count(), "key").groupBy("key").agg({"id": "count", "count": "max"})
        found = {r[0]: (r[1], r[2]) for r in joined.collect()}
        assert found[0] == (30_001, 30_001) and found[4] == (1, 1) and len(found) == 10_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id * 7 % 61 as a", "(id + 1) * 7 % 61 as b").union(spark.createDataFrame([(99, 98), (98, 99), (70, 70)], "a long, b long"))
    found = {r["id"]: r["component"] for r in components(Workspace(spark, "test"), chain, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, 98: 98, 99: 98}


def test_benchmark_items_inside_long_documents(spark, documents):
    rng = np.random.default_rng(4)
    words = lambda n: [f"v{x}" for x in rng.integers(0, 3000, n)]
    items = [words(n) for n in (6, 12, 25, 40, 70)]
    texts, expected = [], set()
    for i in range(60):
        own, item = words(int(rng.integers(20, 3000))), items[i % 5]
        if i % 3 == 0:
            at = int(rng.integers(0, len(own)))
            own[at:at] = [w.upper() + "," for w in item]
            expected.add((i, i % 5))
        elif i % 3 == 1:
            own += item[: len(item) // 2]
        texts.append(" ".join(own))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.benchmark_leaks(rows, benchmark).collect()} == expected
    left = {r["doc_id"] for r in contamination.without_benchmark(rows, benchmark).collect()}
    assert left == set(range(60)) - {d for d, _ in expected}
    assert contamination.benchmark_leaks(documents, benchmark.limit(0)).count() == 0
    assert contamination.without_benchmark(documents, benchmark).columns == documents.columns


def test_short_items_and_texts_without_spaces(spark):
    items = ["yes", "forty two apples", "中文短句", "今天天气很好，我们去公园散步吧", "..."]
    texts = ["Yes, I ate forty-two apples.", "他说：今天天气很好，我们去公园散步吧。", "中文的短句", "这是中文短句吗", "forty apples or two", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.benchmark_leaks(rows, benchmark).collect()} == {(0, 0), (0, 1), (1, 3), (3, 2)}
    only_yes = benchmark.where("item_id = 0")
    assert contamination.without_benchmark(rows, only_yes).count() == len(texts)  # one word makes no text unfit
    assert contamination.without_benchmark(rows, benchmark).count() == 4


def test_url_lists_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = [
        ("bad", "spam.example", day(2), True), ("bad", "spam.example", day(2), True), ("bad", "spam.example", day(5), False),
        ("bad", "spam.example", day(8), True), ("ads", "shop.example/ads", day(1), True), ("ads", "x.example", day(3), True),
        ("ads", "x.example", day(3), False), ("ads", None, day(1), True), ("ads", "", day(1), True),
        ("own", "https://Files.example/", day(1), True), ("own", "http://shop.example/New/", day(1), True),
    ]
    asked = [
        ("http://www.Spam.example:80/a", day(1), []), ("http://www.spam.example/a", day(2), ["bad"]), ("https://u@spam.example", day(5), []),
        ("spam.example./x?y", day(9), ["bad"]), ("http://notspam.example/", day(9), []), ("http://shop.example/ads/1?q", day(9), ["ads"]),
        ("http://shop.example/adsense", day(9), []), ("http://x.example/", day(9), []), (None, day(9), []), ("", day(9), []), ("http://spam.example", None, []),
        ("http://shop.example/Ads/1", day(9), []), ("http://files.example/a", day(9), ["own"]), ("http://shop.example/New/a", day(9), ["own"]),
        ("http://shop.example/new/a", day(9), []), ("files.example:8080/a", day(9), ["own"]),
    ]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(asked)], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, active boolean")
    found = {r["page_id"]: r["lists"] for r in url_lists.blocked_captures(captures, listed).collect()}
    assert found == {i: lists for i, (_, _, lists) in enumerate(asked)}

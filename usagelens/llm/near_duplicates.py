"""Near-duplicate documents by SetSketch registers over word shingles.

Every document becomes a set of hashed word shingles and a SetSketch: for each register, the
smallest of exponentially distributed hash values, truncated to a power of a base near one.
Registers of a union are the larger ones of both sides, and two documents agree in a register
about as often as their sets overlap.

1. Documents with the same set are one class; only the class's smallest id goes on.
2. Bands of registers put classes into buckets. In a first pass each bucket's members are
   compared with its smallest id, and linked classes merge.
3. Buckets that still hold several merged groups are compared in full, in blocks, but for
   pairs inside one group, so a large group of near copies costs few comparisons.

A comparison first weighs the likelihood of the required similarity, given both sketches and
set sizes, and then counts the common shingles of both whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import components
from usagelens.llm.tables import Workspace, join_once, read_table, split_skewed_joins
from usagelens.llm.words import pieces, shingles, split_words

BASE = 1.001  # ratio of neighbouring register values
RATE = 20.0  # rate of the exponential hash values
BAND_ROWS = 5
MISSED = 1e-7  # chance that two sets that are just as similar as required share no band
LEAST_PERCENT = 60  # lower similarities take too many bands
HASH_BYTES = 5  # of each shingle, for the comparison of whole sets
BLOCK_SHINGLES = 1_000_000  # in one block of a large bucket
BLOCK_DOCUMENTS = 1000
#: A pair is left out when some lower similarity is more likely than the required one by exp(DOUBT).
DOUBT = 14.0

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def bands_for(percent: int) -> int:
    """Bands of registers needed to find pairs that overlap by ``percent``."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100")
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** BAND_ROWS)))


def sketch(hashes: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """SetSketch registers of each set; an empty set has zeros."""
    filled = np.flatnonzero(np.diff(first) > 0)
    out = np.zeros((len(first) - 1, registers), ">u2")
    if len(filled):
        at = first[:-1][filled]
        least = np.stack([np.minimum.reduceat(hashes * f, at) for f in _FACTORS[:registers]], axis=1)
        value = -np.log1p(-(least.astype(np.float64) + 1) / (2.0**64 + 2.0**12)) / RATE
        out[filled] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535)
    return out


def plausible(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each of the other sketches may belong to a set that is as similar as required."""
    share = size / (size + sizes)
    most = np.minimum(size, sizes) / np.maximum(size, sizes)
    above, below = (own > others).sum(1), (own < others).sum(1)
    same = own.shape[-1] - above - below

    def likelihood(j: np.ndarray) -> np.ndarray:
        chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        more, less = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return above * np.log(more) + below * np.log(less) + same * np.log(np.clip(1 - more - less, 1e-9, 1))

    best = np.max([likelihood(np.full(len(sizes), similarity * x)) for x in np.linspace(0.02, 1, 50)], axis=0)
    return (most >= similarity) & (likelihood(np.full(len(sizes), similarity)) >= best - DOUBT)


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """For each piece of the input: the piece, and its documents' distinct sorted shingle hashes."""
    for piece in pieces(batches, "text"):
        hashes, first = shingles(split_words(piece.column(piece.schema.get_field_index("text"))), size, short=True)
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield piece, sets


def _signatures(size: int, registers: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _sets(batches, size):
            counts = np.array([len(s) for s in sets], np.int64)
            first = np.concatenate([[0], np.cumsum(counts)])
            flat = np.concatenate(sets)
            sketches = sketch(flat, first, registers)
            mark = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                lambda s: s.sum(dtype=np.uint64), lambda s: (s * (s >> np.uint64(31))).sum(dtype=np.uint64))]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(counts), *map(pa.array, mark), pa.array([r.tobytes() for r in sketches], pa.binary())],
                ["doc_id", "n_shingles", "mark_1", "mark_2", "registers"],
            )

    return run


def _packed_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _sets(batches, size):
            packed = [np.sort(s & np.uint64(2 ** (8 * HASH_BYTES) - 1)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(2), pa.array(packed, pa.binary())], ["id", "registers", "hashes"]
            )

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``task`` from a partition sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if rest and rest[-1].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.Table.from_batches(rest)


def _compare(percent: int):
    """Links between the asking and the asked rows of each task, one for each pair of row and group."""

    def unpack(x: bytes) -> np.ndarray:
        out = np.zeros((len(x) // HASH_BYTES, 8), np.uint8)
        out[:, :HASH_BYTES] = np.frombuffer(x, np.uint8).reshape(-1, HASH_BYTES)
        return out.view(np.uint64).ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for table in _groups(batches):
            asks, ids, merged = (table.column(c).to_numpy() for c in ("asks", "id", "merged"))
            asked = np.flatnonzero(table.column("asked").to_numpy())
            registers = np.stack([np.frombuffer(x, ">u2") for x in table.column("registers").to_pylist()]).astype(np.uint16)
            packed = table.column("hashes").to_pylist()
            sizes = np.array([len(x) // HASH_BYTES for x in packed])
            sets: dict[int, np.ndarray] = {}
            for i in np.flatnonzero(asks):
                other = asked[merged[asked] != merged[i]]
                other = other[plausible(registers[i], sizes[i], registers[other], sizes[other], percent / 100)] if len(other) else other
                linked: set[int] = set()
                for k in other:
                    if merged[k] in linked:
                        continue
                    for x in (i, k):
                        if x not in sets:
                            sets[x] = unpack(packed[x])
                    both = np.sort(np.concatenate([sets[i], sets[k]]))
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (len(both) - common):
                        linked.add(merged[k])
                        found.append((ids[i], ids[k]))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    return run


def _links(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the rows (task, id, merged, asks, asked) of each task on their whole sets."""
    rows = tasks.join(sets, "id").select("task", "id", "merged", "asks", "asked", "registers", "hashes")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(percent), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words
    than a shingle counts as one shingle; a null or blank text has none and is alone. Takes
    ``doc_id`` (unique, not null) and ``text``; other columns are ignored. Returns one row for
    each document: doc_id, n_shingles, component_id (the smallest id in reach over links) and
    kept (whether the document is that one).
    """
    bands = bands_for(percent)
    split_skewed_joins(documents.sparkSession)
    work = Workspace(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = work.keep(
        texts.mapInArrow(_signatures(shingle_words, BAND_ROWS * bands), "doc_id long, n_shingles long, mark_1 long, mark_2 long, registers binary"),
        "signatures",
    )
    classes = work.keep(
        signed.where("n_shingles > 0")
        .groupBy("mark_1", "mark_2", "n_shingles")
        .agg(F.min(F.struct("doc_id", "registers")).alias("least"))
        .select("mark_1", "mark_2", "n_shingles", F.col("least.doc_id").alias("id"), "least.registers"),
        "classes",
    )

    band = lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS)))
    banded = classes.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)).alias("bucket"), "id", "n_shingles"
    )
    crowded = banded.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("n"), F.sum("n_shingles").alias("volume")).where("n > 1")
    members = work.keep(join_once(banded, crowded, "bucket").select("bucket", "center", "n", "volume", "id", "n_shingles"), "members")

    involved = members.select("id").distinct().join(classes.select("id", "registers"), "id")
    sets = work.keep(
        involved.join(texts.withColumnRenamed("doc_id", "id"), "id")
        .select("id", "text", "registers")
        .mapInArrow(_packed_sets(shingle_words), "id long, registers binary, hashes binary"),
        "sets",
    )

    blocks = lambda volume, n: F.greatest(F.lit(1), F.ceil(F.col(volume) / BLOCK_SHINGLES), F.ceil(F.col(n) / BLOCK_DOCUMENTS))
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), n)

    star = members.where("id != center").select("center", "id", "n_shingles").distinct()
    sizes = star.groupBy("center").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"))
    parts = blocks("volume", "n")
    sized = join_once(star, sizes, "center")
    asked = sized.select(F.xxhash64("center", spread(parts, 1)).alias("task"), "id", F.col("id").alias("merged"), F.lit(False).alias("asks"), F.lit(True).alias("asked"))
    asking = (
        sizes.select("center", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        .select(F.xxhash64("center", "part").alias("task"), F.col("center").alias("id"), F.col("center").alias("merged"), F.lit(True).alias("asks"), F.lit(False).alias("asked"))
    )
    links = work.keep(_links(asked.union(asking), sets, percent), "links")
    groups = work.keep(components(work, links, "a", "b"), "groups")

    # Buckets of three or more that hold several groups: members outside the centre's group ask all others.
    merged = members.where("n > 2").join(groups, "id", "left").withColumn("merged", F.coalesce("component", "id")).drop("component")
    inside = merged.groupBy("bucket", "merged").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"), F.expr("bool_or(id = center)").alias("main"))
    open_buckets = (
        inside.groupBy("bucket")
        .agg(F.expr("max(merged) filter (where main)").alias("main"), F.expr("sum(n) filter (where not main)").alias("n_outside"),
             F.expr("sum(volume) filter (where not main)").alias("outside_volume"))
        .where("n_outside > 0")
    )
    rest = join_once(merged, open_buckets, "bucket").where("id != center").withColumn("outside", F.expr("merged != main"))
    grid = rest.withColumn("across", F.ceil(F.col("volume") / BLOCK_SHINGLES))
    rest = work.keep(grid.withColumn("down", blocks("outside_volume", "n_outside")), "rest")
    data = rest.select(
        "bucket", "id", "merged", spread(F.col("across"), 1).alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("down") - 1)).alias("y"),
        F.lit(False).alias("asks"), F.lit(True).alias("asked"),
    )
    ask = rest.where("outside").select(
        "bucket", "id", "merged", F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)).alias("x"), spread(F.col("down"), 2).alias("y"),
        F.lit(True).alias("asks"), F.lit(False).alias("asked"),
    )
    tasks = data.union(ask).groupBy(F.xxhash64("bucket", "x", "y").alias("task"), "id", "merged").agg(F.max("asks").alias("asks"), F.max("asked").alias("asked"))
    more = _links(tasks, sets, percent)
    final = components(work, groups.toDF("a", "b").union(more), "a", "b")

    named = classes.select("mark_1", "mark_2", "n_shingles", "id").join(final, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return (
        signed.select("doc_id", "n_shingles", "mark_1", "mark_2")
        .join(named.select("mark_1", "mark_2", "n_shingles", "component_id"), ["mark_1", "mark_2", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies of the documents table by three-word shingles that overlap by 85 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)

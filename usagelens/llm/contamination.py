"""Benchmark items that occur inside corpus documents, by size-partitioned MinHash search.

A short test item inside a long document hardly shows in the similarity of the two, so items
are partitioned by size, and for each size class documents are cut into overlapping windows
of a matching length. A copied item then makes up a fair part of some window, and the two
share at least one of many minimum hashes. Candidates are confirmed on exact shingle sets.
Items too short for a shingle are looked up as whole word sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import read_table
from usagelens.llm.words import ALPHANUMERIC, Words, pieces, shingles, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
LEAST_WORDS = 3  # of an item that makes a document unfit for training; shorter ones stand in clean texts too
#: A window that holds 80 % of an item agrees with it in a minimum with a probability of 0.19
#: or more, so all of these functions miss it with a probability of 5e-8.
FUNCTIONS = 80
#: Item text searched for in one pass over the documents; longer benchmarks take more passes.
PASS_BYTES = 4_000_000

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)


@dataclass
class SizeClass:
    """Items of ``block / 2`` to ``block`` shingles, and their minima under each function, sorted."""

    block: int
    minima: list[np.ndarray]
    items: list[np.ndarray]


@dataclass
class ItemIndex:
    """Items by size; ``short`` has the sorted hashes and the items of each number of words below a shingle."""

    ids: list
    sets: list[np.ndarray]
    classes: list[SizeClass]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, characters=True)


def index_items(ids: list, texts: pa.Array, least_words: int = 1) -> ItemIndex:
    words = _words(texts)
    counts, short = words.counts(), {}
    for size in range(least_words, SHINGLE_WORDS):
        if (items := np.flatnonzero(counts == size)).size:
            own, at = shingles(words, size)
            order = own[at[items]].argsort()
            short[size] = own[at[items]][order], items[order]
    hashes, first = shingles(words, SHINGLE_WORDS)
    lengths = np.diff(first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    classes = []
    log_size = np.where(lengths > 0, np.log2(np.maximum(lengths, 1)).astype(int), -1)
    for c in np.unique(log_size[log_size >= 0]):
        members = np.flatnonzero(log_size == c)
        minima = np.array([[(sets[i] * f).min() for i in members] for f in _FACTORS])
        order = minima.argsort(axis=1)
        classes.append(SizeClass(2 ** (int(c) + 1), list(np.take_along_axis(minima, order, 1)), [members[o] for o in order]))
    return ItemIndex(ids, sets, classes, short)


def _candidates(hashes: np.ndarray, first: np.ndarray, of: SizeClass) -> set[tuple[int, int]]:
    """Pairs (document, item) where a window of the document shares a minimum with the item."""
    lengths = np.diff(first)
    blocks = -(-lengths // of.block)
    document = np.repeat(np.arange(len(lengths)), blocks)
    if not len(document):
        return set()
    rank = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = first[document] + rank * of.block
    joined = np.flatnonzero(document[1:] == document[:-1])  # a window is a block with the next one
    found = set()
    for factor, minima, items in zip(_FACTORS, of.minima, of.items, strict=True):
        windows = np.minimum.reduceat(hashes * factor, start)
        windows[joined] = np.minimum(windows[joined], windows[joined + 1])
        at = np.searchsorted(minima, windows)
        for w in np.flatnonzero(minima[np.minimum(at, len(minima) - 1)] == windows):
            same = slice(at[w], np.searchsorted(minima, windows[w], side="right"))
            found.update((int(document[w]), int(i)) for i in items[same])
    return found


def _short_items(words: Words, index: ItemIndex) -> set[tuple[int, int]]:
    """Pairs (document, item) where an item's few words stand in a row in the document."""
    found = set()
    for size, (known, items) in index.short.items():
        hashes, first = shingles(words, size)
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
        at = np.flatnonzero(low < high)
        document = np.searchsorted(first, at, side="right") - 1
        for d, a, b in set(zip(document.tolist(), low[at].tolist(), high[at].tolist(), strict=True)):
            found.update((d, int(i)) for i in items[a:b])
    return found


def find_items(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float]]:
    """Rows (text, item, containment) for every item that a text contains, by position."""
    words = _words(texts)
    hashes, first = shingles(words, SHINGLE_WORDS)
    pairs = sorted(set().union(*(_candidates(hashes, first, c) for c in index.classes)))
    found, at, own = [(d, i, 1.0) for d, i in sorted(_short_items(words, index))], -1, None
    for document, item in pairs:
        if document != at:
            at, own = document, np.unique(hashes[first[document] : first[document + 1]])
        share = float(np.isin(index.sets[item], own, assume_unique=True).mean())
        if share >= CONTAINMENT:
            found.append((document, item, share))
    return found


def _passes(benchmark: DataFrame, least_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes over all items, each over a part of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // PASS_BYTES)
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()
        yield index_items(part.column(0).to_pylist(), part.column(1).combine_chunks(), least_words)


def _leaks(index: ItemIndex) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = find_items(index, piece.column(1))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0).take(pa.array([d for d, _, _ in found], pa.int64())),
                    pa.array([index.ids[i] for _, i, _ in found], pa.int64()),
                    pa.array([share for _, _, share in found], pa.float64()),
                ],
                ["doc_id", "item_id", "containment"],
            )

    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, containment) for each benchmark item found inside a document.

    An item is found where the document holds 80 % or more of its distinct five-word shingles.
    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case;
    each character of a script without spaces, such as Chinese, is a word. An item of fewer than
    five words is found where all of them stand in a row. Null texts and items without words
    match nothing; repeated items are each reported. Takes doc_id and text, item_id and text; ignores other columns.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, containment double"
    found = documents.sparkSession.createDataFrame([], schema)
    for index in _passes(benchmark):
        found = found.union(texts.mapInArrow(_leaks(index), schema))
    return found


def _clean(index: ItemIndex, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            keep = np.ones(piece.num_rows, bool)
            keep[[d for d, _, _ in find_items(index, piece.column(piece.schema.get_field_index(text)))]] = False
            yield piece.filter(pa.array(keep))

    return run


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item of ``LEAST_WORDS`` words or more, with all their columns."""
    for index in _passes(benchmark, LEAST_WORDS):
        documents = documents.mapInArrow(_clean(index, "text"), documents.schema)
    return documents


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

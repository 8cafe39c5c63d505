"""Quality rules as a short-circuit cascade.

Each rule looks at the documents that all earlier rules kept. On a sample, every rule's time
for a document and its share of rejected documents are measured; rules then run in order of
rejections per second. The order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import read_table
from usagelens.llm.words import NOT_SPACE, mix, per_text, pieces, repeated_words, split_words, text_buffer

SAMPLE_DOCUMENTS = 2000  # about so many are timed, taken by a hash of the id
BLOCK_WORDS = 1000  # variety is measured over so many words at a time, as it falls with length
LEAST_DISTINCT = 0.05  # share of distinct words

_STARTS = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character
_WORD_STARTS = (_STARTS & NOT_SPACE).astype(np.uint8)
_table = lambda characters: np.isin(np.arange(256), list(characters.encode())).astype(np.uint8)
_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS + _table("abcdefghijklmnopqrstuvwxyz")
_LETTERS[128:] = _STARTS[128:]


def _count(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    buffer, offsets = text_buffer(texts)
    return per_text(table[buffer], offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        out[i] = len(lines) - len(set(lines))
    return out


def _odd_word_length(texts: pa.Array) -> np.ndarray:
    words = np.maximum(_count(texts, _WORD_STARTS), 1) / np.maximum(split_words(texts).counts(), 1)
    return (words < 2) | (words > 20)


def _many_symbols(texts: pa.Array) -> np.ndarray:
    return _count(texts, _SYMBOLS) > 0.1 * _count(texts, _WORD_STARTS)


def _few_letters(texts: pa.Array) -> np.ndarray:
    return _count(texts, _LETTERS) < 0.6 * _count(texts, _WORD_STARTS)


def _shouting(texts: pa.Array) -> np.ndarray:
    return _count(texts, _CAPITALS) > 0.5 * _count(texts, _LETTERS)


def _same_lines(texts: pa.Array) -> np.ndarray:
    return repeated_lines(texts) > 0.5 * (_count(texts, _table("\n")) + 1)


def _few_distinct_words(texts: pa.Array) -> np.ndarray:
    """Whether a text's blocks have few distinct words on average."""
    words = split_words(texts)
    counts = words.counts()
    text = np.repeat(np.arange(len(counts)), counts)
    block = (np.arange(len(text)) - words.first[:-1][text]) // BLOCK_WORDS + words.first[:-1][text]  # no two texts share one
    _, first_use = np.unique(words.hash + mix(block.astype(np.uint64)), return_index=True)
    return np.bincount(text[first_use], minlength=len(counts)) < LEAST_DISTINCT * counts


#: Name of each rule, and which of some texts it rejects.
RULES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "odd_word_length": _odd_word_length,
    "many_symbols": _many_symbols,
    "few_letters": _few_letters,
    "shouting": _shouting,
    "same_lines": _same_lines,
    "few_distinct_words": _few_distinct_words,
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        rows = []
        for name, rejects in RULES.items():
            began = time.perf_counter()
            rejected = int(rejects(piece.column(0)).sum())
            rows.append((name, time.perf_counter() - began, rejected))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["rule", "seconds", "rejected"])


def cheapest_order(documents: DataFrame) -> list[str]:
    """Rules by rejected documents per second on a sample, most first."""
    share = max(1, documents.count() // SAMPLE_DOCUMENTS)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    costs = sample.mapInArrow(_measure, "rule string, seconds double, rejected long").groupBy("rule").sum("seconds", "rejected").collect()
    rate = {rule: rejected / max(seconds, 1e-9) for rule, seconds, rejected in costs}
    return sorted(RULES, key=lambda rule: -rate.get(rule, 0))


def _verdicts(order: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = piece.column(1)
            words = split_words(texts, fold=False)
            n, repeats = words.counts(), repeated_words(words, 3)
            failed = (n < 50) | (100 * repeats > 50 * n)
            left = np.flatnonzero(~failed)
            for rule in order:
                if len(left):
                    left = left[~RULES[rule](texts.take(pa.array(left)))]
            kept = np.zeros(len(n), bool)
            kept[left] = True
            columns = [n, _count(texts, _WORD_STARTS), _count(texts, _SYMBOLS), repeated_lines(texts), repeats, failed, kept]
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, columns)], _NAMES)

    return run


_NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Measures and a verdict for every document, over its whole text.

    Words are runs without ASCII white space. n_dup_lines counts lines with a word that equal
    an earlier one, n_repeat_words the words in three-word windows that occur twice or more.
    base_failed: fewer than 50 words, or more than half of them repeated; other documents are
    kept if every rule of ``RULES`` keeps them. A null or blank text has no words and fails.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, " + ", ".join(f"{x} long" for x in _NAMES[1:6]) + ", base_failed boolean, kept boolean"
    return texts.mapInArrow(_verdicts(cheapest_order(texts)), schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts for the documents table."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))

"""Which tokens of two vocabularies cover the same bytes of a text, by sparse matrix products.

Tokens of each vocabulary form an incidence matrix: a row for each token, a column for each
byte, in compressed rows. The product of one with the other's transpose has an entry for each
pair of tokens that share bytes. Places where tokens of both end cut a text into groups; how
many pairs share a group follows from the incidence of tokens and groups.

Products run over stretches of a text that end with a group, so memory doesn't grow with its
length. Counts of linked pairs are summed over the corpus in Spark and joined back.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from usagelens.llm.tables import Workspace, read_table
from usagelens.llm.words import pieces

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on longer runs of white space; texts with one take the slower library.
LONG_BLANK = 50_000
PIECE_BYTES = 1 << 19  # of text encoded at a time
STRETCH = 1 << 17  # bytes in one product
#: A table of so many pairs of ids may be sent to all executors (about 100 MB); a larger one is shuffled.
BROADCAST_PAIRS = 2_000_000


@dataclass
class SparseRows:
    """A sparse matrix in compressed rows: row i has the entries from ``start[i]`` up to ``start[i + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> SparseRows:
        """Row i has ones in the next ``sizes[i]`` columns."""
        start = np.concatenate([[0], np.cumsum(sizes)])
        return cls(start, np.arange(start[-1]), np.ones(start[-1], np.int64), int(start[-1]))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))

    def transposed(self) -> SparseRows:
        order = self.column.argsort(kind="stable")
        start = np.searchsorted(self.column[order], np.arange(self.width + 1))
        return SparseRows(start, self.rows()[order], self.value[order], len(self.start) - 1)

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Gustavson's product: row i is the sum of the other's rows named by the entries of row i."""
        sizes = np.diff(other.start)[self.column]
        entry = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + other.start[self.column][entry]
        place = self.rows()[entry] * other.width + other.column[at]
        value = self.value[entry] * other.value[at]
        if (place[1:] < place[:-1]).any():
            order = place.argsort(kind="stable")
            place, value = place[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
        value = np.add.reduceat(value, new) if len(new) else value
        row, column = np.divmod(place[new], max(other.width, 1))
        return SparseRows(np.searchsorted(row, np.arange(len(self.start))), column, value, other.width)


def _runs(group: np.ndarray, groups: int) -> SparseRows:
    """Incidence of tokens and their groups."""
    return SparseRows(np.arange(len(group) + 1), group, np.ones(len(group), np.int64), groups)


class Vocabulary:
    """Token ids of texts, and the bytes of each id."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[np.ndarray]]):
        self.encode = encode
        self.sizes = np.array([len(t) for t in tokens])
        self._tokens = np.array([*tokens, None], object)[:-1]
        # The decimal digits of each id, without zeros in front, and a place for a separator.
        digits = [[ord(x) for x in f"{i:>5}"] for i in range(len(tokens))]
        self.digits = np.array(digits, np.uint8) * (np.array(digits) != 32)

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids].tolist())


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE file of the tokenizers library; texts are encoded after a space."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Such files write each byte as a printable character: itself, or the next one from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in printable]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ids = spec["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token.encode() if token in special else bytes(byte[x] for x in token)
    ranks = {tokens[i]: i for token, i in ids.items() if token not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    blank = re.compile(rf"\s{{{LONG_BLANK}}}")

    def encode(texts: list[str]) -> list[np.ndarray]:
        slow = lambda text: len(text) >= LONG_BLANK and blank.search(text)
        return [np.array(library.encode(" " + t, add_special_tokens=False).ids) if slow(t) else fast.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]

    return Vocabulary(tokens, encode)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model, which puts a space before each text itself."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    return Vocabulary(tokens, lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)])


@dataclass
class Alignment:
    """Tokens of several texts in both vocabularies, and how they meet.

    ``text_a`` and ``group_a`` name the text and group of each token in ``a``, likewise for
    ``b``; groups are numbered over all texts, and ``text_of`` names each one's text. A link is
    a pair of places in ``a`` and ``b`` whose tokens share bytes.
    """

    a: np.ndarray
    b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    text_of: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    def shared_groups(self) -> np.ndarray:
        """For each token in ``a``, the tokens in ``b`` of its group.

        The product of both group incidences would list those pairs, by the square of a group's
        size; multiplied with a column of ones from the right, it counts them.
        """
        n = len(self.text_of)
        ones = SparseRows(np.arange(len(self.b) + 1), np.zeros(len(self.b), np.int64), np.ones(len(self.b), np.int64), 1)
        return (_runs(self.group_a, n) @ (_runs(self.group_b, n).transposed() @ ones)).value


def align(texts: list[str | None], one: Vocabulary, two: Vocabulary) -> Alignment:
    """Align the tokens of each text. Texts that either vocabulary doesn't restore have no tokens."""
    filled = [i for i, t in enumerate(texts) if t]
    both = zip(filled, one.encode([texts[i] for i in filled]), two.encode([texts[i] for i in filled]), strict=True)
    whole = [(i, a, b) for i, a, b in both if one.joined(a) == two.joined(b) == b" " + texts[i].encode()]
    flat = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
    a, b = flat(x for _, x, _ in whole), flat(x for _, _, x in whole)
    of = np.array([i for i, _, _ in whole], np.int64)
    text_a, text_b = np.repeat(of, [len(x) for _, x, _ in whole]), np.repeat(of, [len(x) for _, _, x in whole])
    end_a, end_b = np.cumsum(one.sizes[a]), np.cumsum(two.sizes[b])
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    last_a, last_b = np.searchsorted(end_a, shared) + 1, np.searchsorted(end_b, shared) + 1
    group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
    # Stretches end with the first group that passes a multiple of their length.
    cuts = np.unique(np.searchsorted(shared, np.arange(STRETCH, end_a[-1] if len(a) else 0, STRETCH)))
    cuts = np.unique([*cuts, len(shared) - 1]) if len(a) else cuts
    links, from_a, from_b = [], 0, 0
    for to_a, to_b in zip(last_a[cuts], last_b[cuts], strict=True):
        product = SparseRows.of_runs(one.sizes[a[from_a:to_a]]) @ SparseRows.of_runs(two.sizes[b[from_b:to_b]]).transposed()
        links.append((product.rows() + from_a, product.column + from_b))
        from_a, from_b = to_a, to_b
    return Alignment(a, b, text_a, text_b, group_a, group_b, text_a[last_a - 1], flat(x for x, _ in links), flat(x for _, x in links))


def _vocabularies(folder: str | None) -> tuple[Vocabulary, Vocabulary]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_vocabulary(os.path.join(folder, BYTE_VOCABULARY)), piece_vocabulary(os.path.join(folder, PIECE_VOCABULARY))


def _aligned(batches: Iterator[pa.RecordBatch], folder: str | None) -> Iterator[tuple[pa.Array, Alignment, tuple[Vocabulary, Vocabulary]]]:
    own = _vocabularies(folder)
    for piece in pieces(batches, "text", PIECE_BYTES):
        yield piece.column(0), align(piece.column(1).to_pylist(), *own), own


def _lists(values: np.ndarray, owner: np.ndarray, owners: int) -> pa.ListArray:
    """Values as one list for each owner; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(owners + 1)).astype(np.int32)), pa.array(values))


def token_groups(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Rows (doc_id, group, a, b): the ids in both vocabularies that make up the same bytes.

    Groups are as small as possible and numbered from 0 in each document. ``folder`` holds the
    vocabulary files on every executor; by default TOKENIZER_DIR does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, _ in _aligned(batches, folder):
            n = len(found.text_of)
            number = np.arange(n) - np.searchsorted(found.text_of, found.text_of)
            lists = [_lists(x.astype(np.int32), group, n) for x, group in ((found.a, found.group_a), (found.b, found.group_b))]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found.text_of)), pa.array(number), *lists], ["doc_id", "group", "a", "b"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, group long, a array<int>, b array<int>")


def group_digests(found: Alignment, texts: int, one: Vocabulary, two: Vocabulary) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3`` with decimal ids; '' without tokens."""
    n = len(found.text_of)
    many_a, many_b = np.bincount(found.group_a, minlength=n), np.bincount(found.group_b, minlength=n)
    before_a, before_b = np.cumsum(many_a), np.cumsum(many_b) - many_b
    written = np.zeros((len(found.a) + len(found.b), 6), np.uint8)
    place_a = np.arange(len(found.a)) + before_b[found.group_a]
    place_b = np.arange(len(found.b)) + before_a[found.group_b]
    written[place_a, :5], written[place_b, :5] = one.digits[found.a], two.digits[found.b]
    written[:, 5] = ord(",")
    written[place_a[before_a - 1], 5] = ord("|")
    written[place_b[before_b + many_b - 1], 5] = ord(";")
    sizes = np.zeros(texts + 1, np.int64)
    filled = written != 0
    length = filled.sum(1)
    for place, text in ((place_a, found.text_a), (place_b, found.text_b)):
        sizes[1:] += np.bincount(text, length[place], texts).astype(np.int64)
    ends, data = np.cumsum(sizes), written[filled].tobytes()
    return [sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]


def _summaries(folder: str | None) -> Callable:
    """A row for each document: counts, the digest of its groups, and its distinct linked id pairs with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, (one, two) in _aligned(batches, folder):
            n = len(ids)
            text = found.text_a[found.link_a]
            pair = (found.b[found.link_b] << 32) + found.a[found.link_a]
            order = np.lexsort((pair, text))
            text, pair = text[order], pair[order]
            new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])[: len(pair)])
            times = np.diff([*new, len(pair)]).astype(np.int32)
            shared = np.bincount(found.text_a, found.shared_groups(), n).astype(np.int64)
            counts = [np.bincount(x, minlength=n) for x in (found.text_a, found.text_b, found.text_of, text)]
            columns = [*map(pa.array, (*counts, shared, group_digests(found, n, one, two))), _lists(pair[new], text[new], n), _lists(times, text[new], n)]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])

    return run


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]


def alignment_report(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies line up in each document, and how usual their links are.

    Two tokens are linked where they share bytes. The count of an id pair is the number of its
    links in all documents. Returns for each document (doc_id, text): doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_shared (pairs within a group), n_best (links whose count is
    the highest of their second id), count_sum (over links) and groups_sha256. Texts that are
    null, empty or not restored by both vocabularies have zeros and an empty digest. Repeated
    rows count as often as they occur.
    """
    work = Workspace(documents.sparkSession, "token_alignment")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = f"doc_id long, {', '.join(f'{x} long' for x in _COUNTS)}, groups_sha256 string, pairs array<long>, times array<int>"
    rows = work.keep(texts.mapInArrow(_summaries(folder), schema).withColumn("row", F.monotonically_increasing_id()), "documents")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    most = F.expr("max(count) over (partition by shiftright(pair, 32))")
    counts = work.keep(links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", F.col("count") == most), "pairs")
    usual = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = links.join(usual, "pair").groupBy("row").agg(F.sum(F.expr("if(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * count")).alias("count_sum"))
    filled = (F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").select("doc_id", *_COUNTS, *filled, "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of the documents table."""
    return alignment_report(read_table(spark, data_dir, "documents"))

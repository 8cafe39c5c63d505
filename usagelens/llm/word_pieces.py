"""Byte-pair encoding by speculation: propose tokens greedily, verify them, merge only the rest.

The longest tokens from left to right are most often what the merge rules give, and they are
exactly that if every adjacent pair of them survives merging on its own. Verified pairs are
remembered, so most new words need no merging at all. Words are encoded once for each task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.tables import read_table
from usagelens.llm.words import pieces, text_buffer

#: Encoded words that a Python process remembers; beyond it, it starts anew.
KNOWN_WORDS = 1_000_000
LONG_WORD = 300  # symbols
VOCABULARY = "word_bpe_49k.json"


class PairEncoder:
    """Encodes and decodes as the tokenizers library does, for BPE files that drop white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = np.empty(library.get_vocab_size(), object)
        for token, i in library.get_vocab().items():
            self.tokens[i] = token
        self._symbols = [self._parts(t) for t in self.tokens]
        self._fits: dict[int, bool] = {}
        self._known: dict[bytes, bytes] = {}

    def _parts(self, token: str) -> list[str]:
        """The symbols that merging starts from: characters, the last one with the word's end."""
        if self.end and token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def merge(self, symbols: list[str]) -> list[int]:
        """Apply merge rules, the first rule and then the leftmost place first."""
        none = len(self.ranks)
        rank = self.ranks.get
        if len(symbols) > LONG_WORD:
            return self._merge_long(symbols)
        symbols = list(symbols)
        ranks = [rank(p, none) for p in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), none)
        return [self.ids[s] for s in symbols]

    def _merge_long(self, symbols: list[str]) -> list[int]:
        """The same with a heap of places, so that time stays near linear."""
        parts: list[str | None] = list(symbols)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def place(i: int) -> Iterator[tuple[int, int, str, str]]:
            if i >= 0 and after[i] < len(parts) and (pair := (parts[i], parts[after[i]])) in self.ranks:
                yield self.ranks[pair], i, *pair

        heap = [x for i in range(len(parts)) for x in place(i)]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            k = after[i]
            if parts[i] != left or k >= len(parts) or parts[k] != right:
                continue  # merged meanwhile
            parts[i], parts[k], after[i] = left + right, None, after[k]
            if after[k] < len(parts):
                before[after[k]] = i
            for x in (*place(before[i]), *place(i)):
                heappush(heap, x)
        return [self.ids[s] for s in parts if s is not None]

    def _propose(self, word: str) -> list[int]:
        """The longest tokens from left to right."""
        found, at, whole = [], 0, word + self.end
        while at < len(word):
            token = self.ids.get(whole[at:]) if len(whole) - at <= self.longest else None
            if token is not None:
                return [*found, token]
            to = min(len(word) - 1, at + self.longest)
            while to > at + 1 and word[at:to] not in self.ids:
                to -= 1
            found.append(self.ids[word[at : max(to, at + 1)]])
            at = max(to, at + 1)
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words that are split and normalised already."""
        proposed = [self._propose(w) for w in words]
        sizes = np.array([len(x) for x in proposed])
        flat = np.fromiter((t for x in proposed for t in x), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        fits = np.fromiter(map(self._pair_fits, pairs.tolist()), bool, len(pairs))
        for i in np.unique(owner[inside[~fits[which]]]):
            proposed[i] = self.merge(self._parts(words[i] + self.end))
        return proposed

    def _pair_fits(self, pair: int) -> bool:
        fits = self._fits.get(pair)
        if fits is None:
            if len(self._fits) > 2 * KNOWN_WORDS:
                self._fits.clear()
            left, right = divmod(pair, len(self.tokens))
            fits = self._fits[pair] = self.merge(self._symbols[left] + self._symbols[right]) == [left, right]
        return fits

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode runs without white space, and remember their ids as bytes."""
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        layout: list[tuple[bytes, list[int | slice]]] = []
        words: list[str] = []
        for chunk in chunks:
            text = chunk.decode()
            parts: list[int | slice] = []
            for piece in self._special.split(text) if self._special and "<" in text else (text,):
                if piece in self.special:
                    parts.append(self.special[piece])
                elif piece:
                    at = len(words)
                    words += [w for w, _ in self._split(self._normalize(piece))]
                    parts.append(slice(at, len(words)))
            layout.append((chunk, parts))
        distinct = list(dict.fromkeys(words))
        tokens = dict(zip(distinct, self.encode_words(distinct), strict=True)) if words else {}
        encoded = [tokens[w] for w in words]
        for chunk, parts in layout:
            ids = [t for p in parts for x in ([[p]] if isinstance(p, int) else encoded[p]) for t in x]
            self._known[chunk] = np.array(ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        buffer, offsets = text_buffer(texts)
        data = buffer.tobytes()
        chunks = [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        new = {c for x in chunks for c in x if c not in self._known}
        if new:
            if len(self._known) + len(new) > KNOWN_WORDS:
                new = {c for x in chunks for c in x}
                self._known.clear()
            self._learn(new)
        known = self._known
        return [np.frombuffer(b"".join([known[c] for c in x]), np.uint32) for x in chunks]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids].tolist())


@cache
def encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of each whole text; a null or blank text has none.

    ``folder`` holds the vocabulary file on every executor; by default TOKENIZER_DIR does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_path(folder)).encode
        for piece in pieces(batches, "text"):
            ids = encode(piece.column(1))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat)], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Rows (doc_id, text) from rows (doc_id, ids): tokens with spaces between."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(vocabulary_path(folder)).decode
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.array(batch.column(1)[row].values if batch.column(1)[row].is_valid else [], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([decode(ids)])], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def _digests(folder: str | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary_path(folder))
        for piece in pieces(batches, "text"):
            rows = [(len(x), sha256(x.tobytes()).hexdigest(), sha256(own.decode(x).encode()).hexdigest()) for x in own.encode(piece.column(1))]
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the tokens of each document, and of the text that they decode to."""
    texts = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_digests(None), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

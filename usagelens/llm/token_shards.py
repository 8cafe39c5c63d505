"""Token ids of a corpus in compressed shards that answer queries without being unpacked.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of bits for each
bit of an id, the highest first, and after each plane the ids with a 0 bit move before those
with a 1 bit. Counting bits up to a place (rank) and finding the n-th bit (select) lead through
the planes, so one file gives single tokens, counts of a token in a range, and its places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from usagelens.llm.tables import Workspace, read_table
from usagelens.llm.words import pieces, text_buffer

SHARD_TOKENS = 2_000_000  # a shard ends with the document that reaches this size
END_OF_DOCUMENT = 1
KNOWN_WORDS = 1_500_000  # encoded words that a Python process remembers
VOCABULARY = "word_bpe_49k.json"

# Letters that have one normal form and one lower case, and signs after them: most runs of a text.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

_BLOCK = 4096  # bytes of a plane that are packed together
_BITS = 8 * _BLOCK


class WaveletMatrix:
    """Ids of a shard; places count from 0.

    The file holds the number of ids and planes, a directory with the 1 bits before every block
    and the byte where its packed form ends, and the blocks. Rank and select take the counts from
    the directory and unpack one block of each plane.
    """

    def __init__(self, data: bytes):
        self.data, self.size = data, int.from_bytes(data[:8], "little")
        self.width, blocks = data[8], -(-self.size // _BITS)
        ones, ends = self.width * (blocks + 1), self.width * blocks
        self.ones = np.frombuffer(data, "<u8", ones, 9).astype(np.int64).reshape(self.width, -1)
        body = 9 + 8 * (ones + ends)
        self.ends = np.concatenate([[body], body + np.frombuffer(data, "<u8", ends, 9 + 8 * ones).astype(np.int64)])
        self.zeros = [self.size - int(n) for n in self.ones[:, -1]]
        self._unpacker = zstandard.ZstdDecompressor()
        self._last: dict[int, tuple[int, np.ndarray]] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        packer, packed, counts = zstandard.ZstdCompressor(level=1, write_content_size=True), [], []
        for bit in reversed(range(width)):
            ones = (rest >> bit & 1).astype(bool)
            plane = np.packbits(ones)
            rest = np.concatenate([np.compress(~ones, rest), np.compress(ones, rest)])
            blocks = [plane[at : at + _BLOCK] for at in range(0, len(plane), _BLOCK)]
            counts += np.cumsum([0, *(np.bitwise_count(x).sum(dtype=np.int64) for x in blocks)]).tolist()
            packed += [packer.compress(x) for x in blocks]
        directory = np.concatenate([counts, np.cumsum([len(x) for x in packed])]).astype("<u8")
        return cls(b"".join([len(ids).to_bytes(8, "little"), bytes([width]), directory.tobytes(), *packed]))

    def _unpack(self, level: int, block: int) -> bytes:
        at = level * (self.ones.shape[1] - 1) + block
        return self._unpacker.decompress(self.data[self.ends[at] : self.ends[at + 1]])

    def _block(self, level: int, block: int) -> np.ndarray:
        if self._last.get(level, (-1,))[0] != block:
            self._last[level] = block, np.frombuffer(self._unpack(level, block), np.uint8)
        return self._last[level][1]

    def _rank(self, level: int, to: int) -> int:
        """1 bits of a plane before ``to``."""
        block, rest = divmod(to, _BITS)
        count = int(self.ones[level, block])
        if rest:
            plane = self._block(level, block)
            count += int(np.bitwise_count(plane[: rest // 8]).sum(dtype=np.int64))
            count += (int(plane[rest // 8]) >> (8 - rest % 8)).bit_count() if rest % 8 else 0
        return count

    def _select(self, level: int, bit: int, n: int) -> int:
        """The place of the n-th (from 0) such bit of a plane."""
        before = self.ones[level]
        if not bit:
            before = np.minimum(np.arange(len(before)) * _BITS, self.size) - before
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self._block(level, block))
        return block * _BITS + int(np.flatnonzero(bits == bit)[n - before[block]])

    def __getitem__(self, at: int) -> int:
        token = 0
        for level in range(self.width):
            block, rest = divmod(at, _BITS)
            bit = int(self._block(level, block)[rest // 8]) >> (7 - rest % 8) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> self.width:
            return 0, 0
        for level in range(self.width):
            a, b = self._rank(level, start), self._rank(level, end)
            one = token >> (self.width - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from start up to end."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def occurrences(self, token: int) -> Iterator[int]:
        """All places of a token, in order."""
        first, last = self._range(token, 0, self.size)
        for at in range(first, last):
            for level in reversed(range(self.width)):
                one = token >> (self.width - 1 - level) & 1
                at = self._select(level, one, at - self.zeros[level] if one else at)
            yield at

    def ids(self) -> np.ndarray:
        """All ids at once, from the last plane up."""
        out = np.zeros(self.size, np.uint16 if self.width <= 16 else np.uint32)
        for bit, level in enumerate(reversed(range(self.width))):
            plane = b"".join(self._unpack(level, block) for block in range(self.ones.shape[1] - 1))
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size).view(bool)
            whole, zeros = np.empty_like(out), self.zeros[level]
            whole[np.flatnonzero(~ones)] = out[:zeros]
            whole[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << bit)
            out = whole
        return out.astype(np.uint32)


class _Encoder:
    """The library's ids of whole texts, from those of their runs between white space."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.border_id, border = min(self.library.get_added_tokens_decoder().items())
        self.border = border.content
        # The same merges for lower-case words, without the patterns that normalise and split a text.
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = None
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.library.get_vocab().items() if token.endswith(self.library.model.end_of_word_suffix)]] = True

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode many runs in one text, with a special token between them."""
        for at in range(0, len(chunks), 2000):
            some = chunks[at : at + 2000]
            text = self.border.join([c.decode() for c in some])
            ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            self.known.update(zip(some, _cut(ids, np.append(np.flatnonzero(ids == self.border_id), len(ids)), 1), strict=True))

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of lower-case words; the last token of each tells that it ends."""
        for at in range(0, len(words), 10000):
            ids = np.array(self.merges.encode_batch_fast([" ".join(words[at : at + 10000])], add_special_tokens=False)[0].ids, np.uint32)
            yield from _cut(ids, np.flatnonzero(self.ends_word[ids]) + 1)

    def _learn_all(self, new: set[bytes]) -> None:
        plain: list[bytes] = []
        words: list[str] = []
        signs: list[bytes] = []
        other = set()
        for chunk in new:
            if found := _PLAIN.fullmatch(chunk.decode()):
                plain.append(chunk)
                words.append(found[1].lower())
                signs.append(found[2].encode())
            else:
                other.add(chunk)
        other |= {x for x in set(signs) if x and x not in self.known}
        border = self.border.encode()
        self._learn([c for c in other if border not in c])
        for chunk in (c for c in other if border in c):
            self.known[chunk] = np.array(self.library.encode(chunk.decode(), add_special_tokens=False).ids, np.uint32).tobytes()
        ids = {word: self.known.get(word.encode()) for word in words}
        fresh = [word for word, own in ids.items() if own is None]
        ids.update(zip(fresh, self._words(fresh), strict=True))
        for chunk, word, after in zip(plain, words, signs, strict=True):
            self.known[chunk] = ids[word] + self.known[after] if after else ids[word]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        buffer, offsets = text_buffer(texts)
        data = buffer.tobytes()
        chunks = [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        every = set().union(*chunks)
        new = every.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = every
        self._learn_all(new)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        return [b"".join([*map(self.known.__getitem__, x), end]) for x in chunks]


def _cut(ids: np.ndarray, ends: np.ndarray, between: int = 0) -> list[bytes]:
    """The ids up to each end as bytes; ``between`` ids after each end belong to nothing."""
    data, stops = ids.tobytes(), (4 * ends).tolist()
    return [data[a:b] for a, b in zip([0, *(e + 4 * between for e in stops)], stops)]


@cache
def _encoder(path: str) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    return _Encoder(path)


def write_shards(documents: DataFrame, path: str, folder: str | None = None) -> None:
    """Write the ids of all documents, each with an end id, in shards in ascending doc_id order.

    Rows of the table at ``path``: part (parts of the corpus in order), before (ids of the part
    before the shard), doc_ids and sizes (of its documents), n_tokens, and matrix (the shard's
    file). A null text has only the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def packed() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), np.uint32)
            row = [part, before, doc_ids, [len(x) // 4 for x in ids], len(flat), WaveletMatrix.build(flat).data]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _ARROW, strict=True)], _COLUMNS)

        size = 0
        for piece in pieces(batches, "text"):
            for doc_id, own in zip(piece.column(0).to_pylist(), encode(piece.column(1)), strict=True):
                doc_ids.append(doc_id)
                ids.append(own)
                size += len(own) // 4
                if size >= SHARD_TOKENS:
                    yield packed()
                    doc_ids, ids, size, before = [], [], 0, before + size
        if doc_ids:
            yield packed()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SCHEMA).write.option("compression", "none").parquet(path)


_COLUMNS = ["part", "before", "doc_ids", "sizes", "n_tokens", "matrix"]
_SCHEMA = "part int, before long, doc_ids array<long>, sizes array<long>, n_tokens long, matrix binary"
_ARROW = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, doc_ids, sizes, matrix = (batch.column(i)[row] for i in range(4))
            ids = WaveletMatrix(matrix.as_py()).ids()
            ends = np.cumsum(sizes.values.to_numpy())
            starts = ends - sizes.values.to_numpy()
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(starts + part.as_py()), sizes.values, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of every document in the shards at ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its
    ids as little-endian 32-bit numbers.
    """
    shards = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each part that was written, so this ordering and broadcast are as small as the plan.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = "coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0)"
    placed = shards.join(F.broadcast(parts.select("part", F.expr(earlier).alias("earlier"))), "part")
    return placed.select(F.expr("earlier + before"), "doc_ids", "sizes", "matrix").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token shards and describe each document as read back."""
    path = f"{Workspace(spark, 'token_shards').folder}/shards"
    write_shards(read_table(spark, data_dir, "documents"), path)
    return read_shards(spark, path)

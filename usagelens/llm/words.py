"""Words of many texts at once, as NumPy arrays over Arrow's text buffer.

A batch of texts lies in one byte buffer. Word borders and 64-bit word hashes are found
for the whole buffer with array operations, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_LAG_CODES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes that are part of a word: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that are part of a word: ASCII letters and digits, and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: First bytes and ranges of second bytes of characters in scripts without spaces: Thai and Lao,
#: Burmese, Khmer, Japanese and Chinese (the last two in several ranges).
UNSPACED = ((0xE0, 0xB8, 0xBB), (0xE1, 0x80, 0x82), (0xE1, 0x9E, 0x9F), (0xE3, 0x81, 0xBF), *((x, 0x80, 0xBF) for x in range(0xE4, 0xEA)), (0xF0, 0xA0, 0xBF))

_SPAN = 1 << 18  # bytes hashed at a time, so that the working arrays stay in the CPU's cache
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 2 * _SPAN)), np.uint64)
        steps[0], steps[1] = _BASE, _BASE_INVERSE
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``start`` and ``end`` are byte positions in ``buffer``; the words of text ``i`` are
    those from ``first[i]`` up to ``first[i + 1]``.
    """

    buffer: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text array and the offsets of its texts; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _unspaced(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces start and end."""
    wide = np.flatnonzero(buffer >= 0xE0)
    first, second = buffer[wide], buffer[np.minimum(wide + 1, len(buffer) - 1)]
    alone = np.zeros(len(wide), bool)
    for lead, low, high in UNSPACED if len(wide) else ():
        alone |= (first == lead) & (second >= low) & (second <= high)
    return wide[alone], wide[alone] + np.where(first[alone] < 0xF0, 3, 4)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: bool = True, characters: bool = False) -> Words:
    """Find and hash the words of every text; with ``fold``, A-Z hash like a-z.

    With ``characters``, each character of a script without spaces is a word of its own.
    """
    codes = _FOLDED_CODES if fold else _BYTE_CODES
    buffer, offsets = text_buffer(texts)
    inside = word_bytes[buffer]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = inside[filled]
    before = filled[1:] - 1
    closes[before] = inside[before]
    if characters:
        begins, ends = _unspaced(buffer)
        borders = np.concatenate([begins, ends])
        after, before = borders[borders < len(buffer)], borders[borders > 0] - 1
        opens[after], closes[before] = inside[after], inside[before]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(start, start[at] + _SPAN)))
        low, high = start[at], end[to - 1]
        up, down = _powers_to(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[buffer[low:high]] * up[: high - low], out=sums[1:])
        hashes[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * down[start[at:to] - low]
        at = to
    return Words(buffer, offsets, start, end, mix(hashes), np.searchsorted(start, offsets))


def shingles(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows of each text, and where each text's windows begin.

    With ``short``, a text of fewer words has one window: its whole word sequence.
    """
    counts = words.counts()
    windows = np.maximum(counts - size + 1, 0)
    if short:
        windows[(counts > 0) & (counts < size)] = 1
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(windows, out=first[1:])
    whole = max(len(words.hash) - size + 1, 0)
    sums = np.zeros(len(words.hash), np.uint64)
    for lag in range(size):
        sums[:whole] += words.hash[lag : lag + whole] * _LAG_CODES[lag]
    if short:
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = words.hash[words.first[i] : words.first[i + 1]]
            sums[words.first[i]] = np.append(own, np.uint64(len(own))).dot(_LAG_CODES[: len(own) + 1])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], windows)
    return mix(sums[at]), first


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's part, which begins at ``first``."""
    out = np.zeros(len(first) - 1, np.int64)
    filled = np.diff(first) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled], dtype=np.int64)
    return out


def repeated_words(words: Words, size: int) -> np.ndarray:
    """How many words of each text lie in a ``size``-word window that the text holds twice or more."""
    hashes, first = shingles(words, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, which, times = np.unique(hashes + mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    at = again + (words.first[:-1] - first[:-1])[text[again]]
    covered = np.zeros(len(words.hash), np.uint8)
    for lag in range(size):
        covered[at + lag] = 1
    return per_text(covered, words.first)


def pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most_bytes`` of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to

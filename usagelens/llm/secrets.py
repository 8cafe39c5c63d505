"""Secrets in texts: assignments and keys by pattern, and encoded keys by their structure.

Long base64 or hex runs are common in clean text, so a run counts as a key only when its
decoded bytes hold up: DER values whose nested lengths add up exactly, an OpenSSH key whose
fields fill the blob, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import read_table
from usagelens.llm.words import pieces


class Span(NamedTuple):
    """Code points from start up to end of a text."""

    start: int
    kind: int
    end: int


#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
ASSIGN, ACCESS, HEX, TOKEN, KEY = range(5)

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Three dotted parts; the next match may begin with the second, and no part is tried from within.
_PARTS = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)\.(?=[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
_HEADER = re.compile(r"\beyJ")
#: Between base64 lines: a line break, also an escaped one as in JSON, and indentation.
_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
_LINES = re.compile(rf"[A-Za-z0-9+/]++(?:{_BREAK.pattern}[A-Za-z0-9+/]++)*")
#: Base64 of DER sequences, of OpenSSH's private keys, and of whole PEM texts.
_KEY_STARTS = re.compile(r"M[CEFGHI](?=[A-Za-z0-9+/]{40})|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi")
LARGEST_KEY = 1 << 14  # bytes; the longest RSA keys in use take two thirds of it
SHORTEST_HEADER = 14  # characters of {"alg":""}
_PEM_END = re.compile(r"=*(?:\s|\\+[rn])*-----END [A-Z0-9 ]+-----")

_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def _der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 0 < width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` starts with; 0 if a field goes beyond the end."""

    def after(at: int, fields: int) -> int:
        while fields and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at : at + 4]), fields - 1
        return len(data) + 1 if fields else at

    at = after(15, 3)  # cipher, key derivation and its options
    end = after(at + 4, int.from_bytes(data[at : at + 4]) + 1)  # public keys and the private part
    if data[19:].startswith((b"aes128-gcm@", b"aes256-gcm@", b"chacha20-poly1305@")):
        end += 16  # the authentication tag
    return end if end <= len(data) else 0


def _starts_like_key(data: bytes) -> bool:
    """Whether a value inside the outer one starts as in a private key: with a version or a sequence."""
    inner = data[2 + (data[1] & 0x7F if data[1] & 0x80 else 0) :]
    return data.startswith(b"openssh-k") or inner.startswith((b"\x02\x01", b"\x30"))


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with: DER (plain, wrapped, encrypted) or OpenSSH; else 0."""
    if data.startswith(b"openssh-key-v1\0"):
        return _openssh_size(data)
    if len(data) < 4 or data[0] != _SEQUENCE:
        return 0
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    size = 2 + width + (int.from_bytes(data[2 : 2 + width]) if width else data[1])
    outer = _der_values(data[:size])
    inner = _der_values(outer[0][1]) if outer else None
    if not inner:
        return 0
    tags = [tag for tag, _ in inner]
    if tags[0] == _INTEGER and len(inner[0][1]) == 1:  # a version, then the key
        wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and _der_values(inner[1][1]) is not None
        found = wrapped or tags[1:2] == [_OCTETS] or (len(tags) >= 6 and set(tags) <= {_INTEGER, _SEQUENCE})
    else:
        found = tags == [_SEQUENCE, _OCTETS] and _der_values(inner[0][1]) is not None
    return size if found else 0


def is_token_header(text: str, start: int, end: int) -> bool:
    """Whether a stretch of the text, the first part of a dotted token, is a JSON header that names an algorithm.

    Longer and longer beginnings are read, so that what isn't JSON costs little however long it is.
    """
    size = 256
    while True:
        part = text[start : min(start + size, end)]
        part = part[: len(part) - (len(part) % 4 == 1)]
        json_text = base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)).decode("utf-8", "replace")
        try:
            header = json.loads(json_text)
            return start + size >= end and isinstance(header, dict) and isinstance(header.get("alg"), str)
        except json.JSONDecodeError as error:
            cut_short = error.pos >= len(json_text) - 6 or error.msg.startswith("Unterminated")
            if start + size >= end or not cut_short:
                return False
        except RecursionError:
            return False
        size *= 4


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Where signed tokens start and end; a header may begin within its part, after a hyphen."""
    reached = 0
    for parts in _PARTS.finditer(text):
        for m in _HEADER.finditer(text, max(parts.start(), reached), parts.end(1)):
            if parts.end(1) - m.start() >= SHORTEST_HEADER and is_token_header(text, m.start(), parts.end(1)):
                reached = parts.end(2)
                yield m.start(), reached
                break


class _Code:
    """Base64 characters of several lines in a row, and their places in the text."""

    def __init__(self, text: str, start: int, end: int):
        self.places, self.begins, lines, at = [], [], [], start
        size = 0
        for m in [*_BREAK.finditer(text, start, end), None]:
            stop = m.start() if m else end
            self.places.append(at)
            self.begins.append(size)
            lines.append(text[at:stop])
            size += stop - at
            at = m.end() if m else end
        self.code = "".join(lines)

    def index(self, place: int) -> int:
        line = bisect_right(self.places, place) - 1
        return self.begins[line] + place - self.places[line]

    def place(self, index: int) -> int:
        line = bisect_right(self.begins, index) - 1
        return self.places[line] + index - self.begins[line]

    def data(self, index: int, size: int) -> bytes:
        """Up to ``size`` bytes from a character on."""
        part = self.code[index : index + -(-size * 4 // 3)]
        part = part[: len(part) - (len(part) % 4 == 1)]
        return base64.b64decode(part + "=" * (-len(part) % 4))


def _pem_key_end(data: bytes) -> int:
    """How far PEM text reaches, up to the end of its last private key; 0 without one."""
    text, end = data.decode("latin-1"), 0
    for _, end in _encoded_keys(text):
        pass
    closing = _PEM_END.match(text, end)
    return closing.end() if end and closing else end


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 private keys start and end, wherever in a run of base64 lines they begin."""
    at = 0
    while first := _KEY_STARTS.search(text, at):
        at = _LINES.match(text, first.start()).end()
        code, reached = _Code(text, first.start(), at), 0
        without_key = set()  # shifts at which the rest of the lines is PEM text without a key
        for m in _KEY_STARTS.finditer(text, first.start(), at):
            index = code.index(m.start())
            if index < reached:
                continue
            if m[0].startswith("LS0"):
                size = 0 if index % 4 in without_key else _pem_key_end(code.data(index, len(code.code)))
                if not size:
                    without_key.add(index % 4)
            else:
                size = private_key_size(code.data(index, LARGEST_KEY)) if _starts_like_key(code.data(index, 9)) else 0
            if size:
                reached = index + -(-size * 4 // 3)
                yield m.start(), code.place(reached - 1) + 1


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and kind; spans of different kinds may overlap."""
    found = []
    if _ASSIGN_NAMES.search(text):
        found += [Span(m.start(), ASSIGN, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), ACCESS, m.end()) for m in _ACCESS.finditer(text)]
    for m in _HEX.finditer(text):
        found.append(Span(m.start(), HEX, m.end()))
        if len(m[0]) % 2 == 0 and private_key_size(bytes.fromhex(m[0])):
            found.append(Span(m.start(), KEY, m.end()))
    if "eyJ" in text:
        found += [Span(start, TOKEN, end) for start, end in _signed_tokens(text)]
    found += [Span(start, KEY, end) for start, end in _encoded_keys(text)]
    return sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        rows = []
        for text in piece.column(1).to_pylist():
            spans = find_secrets(text or "")
            base = [s for s in spans if s.kind <= HEX]
            counts = [sum(s.kind == k for s in base) for k in (ASSIGN, ACCESS, HEX)]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, columns)], _NAMES)


_NAMES = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]


def secret_report(documents: DataFrame) -> DataFrame:
    """Secrets of every document as counts and as a list of ``kind:start:end``.

    Takes doc_id and text; a null text holds no secret and has an empty list. ``base_sha256``
    is the digest of the list of assignments, access keys and hex runs alone.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, schema)


def mask(text: str) -> str:
    """The text with each stretch of secrets replaced by the name of its first kind."""
    out, at = [], 0
    for span in find_secrets(text):
        if span.end <= at:
            continue
        if span.start >= at:
            out += [text[at : span.start], f"<{KINDS[span.kind]}>"]
        at = span.end
    return "".join([*out, text[at:]])


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, and secrets masked in ``text``.

    An ``n_chars`` column is set to the new length where the text changed.
    """
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            columns = dict(zip(names, piece.columns, strict=True))
            old = columns["text"].to_pylist()
            new = [x and mask(x) for x in old]
            columns["text"] = pa.array(new, columns["text"].type)
            if "n_chars" in columns:
                sizes = zip(columns["n_chars"].to_pylist(), old, new, strict=True)
                columns["n_chars"] = pa.array([n if a == b else len(b) for n, a, b in sizes], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table."""
    return secret_report(read_table(spark, data_dir, "documents"))

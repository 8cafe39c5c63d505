"""Token alignment against a plain walk over both token sequences."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import TEXTS
from usagelens.llm import token_alignment as alignment

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up for the test: texts that a vocabulary changes, names of special tokens, long runs.
ODD = [*TEXTS, "▁x a", "ﬁ  ①", "<|endoftext|> <s> <0x41>", " " * 60_000 + "x", "x" * 3000, "one two three", "one two three"]


def _plain(texts):
    library = Tokenizer.from_file(f"{FOLDER}/{alignment.BYTE_VOCABULARY}")
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=f"{FOLDER}/{alignment.PIECE_VOCABULARY}")
    piece_bytes = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        encoded = library.encode(" " + (text or ""), add_special_tokens=False)
        own, other = encoded.ids if text else [], model.encode(text) if text else []
        if b"".join(map(piece_bytes, other)) != f" {text}".encode():
            own, other = [], []
        data = [library.decode([i]).encode() for i in own]
        if b"".join(data) != f" {text}".encode():  # parts of a character: take their number of bytes from the whole
            names = [library.id_to_token(i) for i in own]
            data = [b"?" * len(n) for n in names]
        ends_a, ends_b = np.cumsum([len(x) for x in data]).tolist(), np.cumsum([len(piece_bytes(i)) for i in other]).tolist()
        links, groups, a, b, group = [], [], 0, 0, ([], [])
        while a < len(own) and b < len(other):
            links.append((own[a], other[b]))
            here = ends_a[a], ends_b[b]
            if here[0] <= here[1]:
                group[0].append(str(own[a]))
                a += 1
            if here[1] <= here[0]:
                group[1].append(str(other[b]))
                b += 1
            if here[0] == here[1]:
                groups.append(group)
                group = ([], [])
        counts.update(links)
        digest = sha256(";".join(",".join(x) + "|" + ",".join(y) for x, y in groups).encode()).hexdigest() if own else ""
        rows.append((len(own), len(other), len(groups), links, sum(len(x) * len(y) for x, y in groups), digest))
    best: Counter = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(a, b, g, len(x), s, sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), d) for a, b, g, x, s, d in rows]


@pytest.mark.parametrize("most", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, most):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, row int")
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.alignment_report(df).collect()}
    assert found == dict(enumerate(_plain(ODD)))
    assert alignment.alignment_report(df.limit(0)).count() == 0


def test_links_across_stretches(monkeypatch):
    vocabularies = alignment._vocabularies(FOLDER)
    text = [" ".join(f"w{i * i % 991}ing" for i in range(3000)), None, "ab"]
    whole = alignment.align(text, *vocabularies)
    monkeypatch.setattr(alignment, "STRETCH", 50)
    parts = alignment.align(text, *vocabularies)
    assert (whole.link_a == parts.link_a).all() and (whole.link_b == parts.link_b).all()


def test_groups_hold_the_tokens_of_both_sides(spark):
    df = spark.createDataFrame([(4, "Tokenization differs: naïve 漢字"), (5, None)], "doc_id long, text string")
    rows = alignment.token_groups(df).orderBy("group").collect()
    one, two = alignment._vocabularies(FOLDER)
    assert [r["group"] for r in rows] == list(range(len(rows))) and {r["doc_id"] for r in rows} == {4}
    assert all(one.joined(np.array(r["a"])) == two.joined(np.array(r["b"])) for r in rows)
    assert b"".join(one.joined(np.array(r["a"])) for r in rows).decode() == " Tokenization differs: naïve 漢字"


def test_sparse_product():
    rng = np.random.default_rng(6)
    one, two = rng.integers(0, 3, (7, 5)) * rng.integers(0, 2, (7, 5)), rng.integers(0, 2, (5, 9))

    def sparse(x):
        row, column = np.nonzero(x)
        return alignment.SparseRows(np.searchsorted(row, np.arange(len(x) + 1)), column, x[row, column], x.shape[1])

    def dense(x):
        out = np.zeros((len(x.start) - 1, x.width), int)
        out[x.rows(), x.column] = x.value
        return out

    assert (dense(sparse(one) @ sparse(two)) == one @ two).all()
    assert (dense(sparse(one).transposed()) == one.T).all()

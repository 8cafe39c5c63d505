"""Operators on single documents against plain Python, on odd texts and on generated ones."""

import base64
import hashlib
import os
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import TEXTS
from usagelens.llm import licenses, quality_classifier, quality_rules, secrets, token_shards, toxicity, word_pieces
from usagelens.llm.words import repeated_words, split_words

VOCABULARY = word_pieces.vocabulary_path()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_word_counts_and_hashes():
    words = split_words(pa.array(TEXTS))
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert words.counts().tolist() == [len(x) for x in split]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    flat = [w.translate(lower) for x in split for w in x]
    assert len(set(zip(flat, words.hash.tolist(), strict=True))) == len(set(flat)) == len(set(words.hash.tolist()))
    assert repeated_words(split_words(pa.array(["a b c d a b c", "a a a a", "a b"])), 3).tolist() == [6, 4, 0]


def test_quality_measures(documents):
    found = _by_id(quality_rules.quality_verdicts(documents))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality_rules.quality_verdicts(documents.limit(0)).count() == 0
    assert quality_rules.repeated_lines(pa.array(["a\nb\na\n\n\na", None])).tolist() == [2, 0]


def test_long_texts_get_the_verdict_of_their_parts(documents):
    rng = np.random.default_rng(8)
    prose = [" ".join(f"w{x}" for x in rng.integers(0, 15_000, n)) for n in (300, 5000, 1_000_000)]
    monotone = " ".join(f"w{x}" for x in rng.integers(0, 30, 20_000))
    assert [bool(quality_rules.RULES["few_distinct_words"](pa.array([t]))[0]) for t in (*prose, monotone)] == [False, False, False, True]
    together = quality_rules.RULES["few_distinct_words"](pa.array([*prose, monotone, None]))
    assert together.tolist() == [False, False, False, True, False]


def test_license_phrases(documents):
    found = _by_id(licenses.license_scan(documents))
    last = found[len(TEXTS) - 1]
    assert (last["n_words"], last["n_base"], last["first_word"], last["last_word"]) == (14, 5, 0, 11)
    assert last["base_labels"] == "cc-by,gpl,reserved"
    assert [found[i]["n_words"] for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert found[5]["first_word"] is None and found[5]["labels"] == ""


def test_license_notice_with_an_added_word(spark):
    text = "Licensed under the famous Apache License, Version 2.0. Apache version."
    rows = spark.createDataFrame([(1, text), (2, "apache license of a kind")], "doc_id long, text string")
    found = _by_id(licenses.license_scan(rows))
    assert found[1]["labels"] == "apache" and found[1]["score"] >= 0.75
    assert found[2]["labels"] == "" and found[2]["n_base"] == 0


def test_license_wordings_get_their_own_labels(spark):
    wordings = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by,cc-by-sa",
        "Apache License 2.0": "apache",
        "This file is available under the MIT License.": "mit",
        "It may be used, as it is released under the terms of the BSD license.": "bsd",
        "Mozilla Public License, version 2.0": "mpl",
        "GNU General Public License, version 2.0": "gpl",
        "Licensed under the GNU Lesser General Public License, version 2.0": "gpl,lgpl",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "A driving license is provided on request. Version 2.0 of the form is available under the counter.": "",
        "The Apache people met at MIT; the software is free of charge for any person in the public domain of ideas.": "",
    }
    texts = [*wordings, *(text for _, text in licenses.NOTICES)]
    found = _by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {text: found[i]["labels"] for i, text in enumerate(wordings)} == wordings
    # Every notice has its own label and no other but that of the family whose name it holds.
    family = {"cc-by-nc": {"cc-by"}, "cc-by-nd": {"cc-by"}, "cc-by-sa": {"cc-by"}, "lgpl": {"gpl"}, "agpl": {"gpl"}}
    for i, (label, text) in enumerate(licenses.NOTICES, len(wordings)):
        labels = set(found[i]["labels"].split(","))
        assert label in labels and labels <= {label} | family.get(label, set()), text


def test_license_phrases_equal_plain_python(spark):
    # Made-up texts of few words, so that phrases occur often, overlap and break off.
    words, random = "cc by general public license all rights reserved CC-BY é".split(), np.random.default_rng(3)
    texts = [" ".join(random.choice(words, random.integers(0, 60))) for _ in range(200)]
    found = _by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected = len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
        assert tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == expected


def test_license_phrases_of_repeated_rows(documents):
    once, twice = (_by_id(licenses.license_scan(rows)) for rows in (documents, documents.union(documents)))
    assert once == twice


def test_repeated_word_pairs_are_no_license_notice(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    far = " and so on" * 20
    texts = [
        "2.0, 2.0, 2.0, 2.0, 2.0",
        "1 0 1 0 1 0 1 0 1 0 1 0",
        "4.0 4.0 4.0 4.0 4.0",
        "the Apache License and" + " 2.0" * 40 + " license version",
        f"2.0 2.0 2.0 {notice} 2.0 2.0 2.0{far}",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(licenses.license_scan(rows))
    assert [found[i]["labels"] for i in range(5)] == ["", "", "", "", "apache"]
    assert max(found[i]["score"] for i in range(4)) == 0 and found[4]["score"] == 1


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def test_secrets_by_structure():
    # All credentials here are made up for the test.
    numbers = b"".join(_der(2, bytes([1 + i]) * 60) for i in range(8))
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + numbers)).decode()
    head = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    kinds = lambda text: [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in secrets.find_secrets(text)]
    lines = "\n".join(re.findall(".{1,64}", key))
    assert kinds(f"x {lines}\nThe end") == [("key", lines.rstrip("="))]
    assert kinds("x " + key[:40] + "A" + key[41:90] + " y") == []
    assert kinds(f"{head}.e30.abc é") == [("token", f"{head}.e30.abc")]
    assert kinds("eyJub3BlIjoxfQ.e30.abc") == []
    assert kinds("secret=token:abcdefgh") == []  # the short match takes the second name with it
    assert kinds('é API_KEY: "abc123"') == [("assign", 'API_KEY: "abc123')]
    assert secrets.mask("a password=abcdefgh b") == "a <assign> b"


def test_private_keys_however_their_lines_are_joined():
    # All keys here are made up for the test.
    field = lambda body: len(body).to_bytes(4) + body
    der = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([1 + i]) * 60) for i in range(8)))
    openssh = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"k" * 136)
    for data in (der, openssh):
        lines = re.findall(".{1,64}", base64.b64encode(data).decode())
        for joint in ("\n", "\r\n", "\n    ", "\n\t", "\\n", "\\r\\n", "\\\\n"):
            key = joint.join(lines)
            text = f"-----BEGIN PRIVATE KEY-----{joint}{key}{joint}-----END PRIVATE KEY-----"
            assert secrets.mask(text) == text.replace(key.rstrip("="), "<key>")
            assert secrets.mask(f"{key.rstrip('=')}{joint}The end") == f"<key>{joint}The end"
            whole = base64.b64encode(text.encode()).decode()
            assert secrets.mask(f"tls.key: {whole}\n  type: x") == f"tls.key: <key>{whole[len(whole.rstrip('=')):]}\n  type: x"
        assert secrets.private_key_size(data + b"more") == len(data)
        assert secrets.private_key_size(data[:-1]) == 0
    certificate = "-----BEGIN CERTIFICATE-----\n" + base64.b64encode(_der(0x30, _der(0x30, b"c" * 90))).decode()
    assert secrets.find_secrets(base64.b64encode(certificate.encode()).decode()) == []


def test_keys_after_a_false_start_and_very_long_runs():
    # All credentials here are made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([1 + i]) * 60) for i in range(8)))).decode().rstrip("=")
    head = base64.urlsafe_b64encode(b'{"typ":"JWT","alg":"HS256"}').decode().rstrip("=")
    kinds = lambda text: [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in secrets.find_secrets(text)]
    for before in ("MIIC" + "A" * 60, "MG" + "x" * 43 + "\n" + "word"):
        assert kinds(f"{before}\n{key}\n{key}.") == [("key", key), ("key", key)]
    assert kinds(f"id-{head}.e30.x v1.{head}.e30.") == [("token", f"{head}.e30.x"), ("token", f"{head}.e30.")]
    wide = base64.urlsafe_b64encode(b'{"x5c":"' + b"c" * 5000 + b'","alg":"none"}').decode().rstrip("=")
    assert kinds(f"{wide}.e30.") == [("token", f"{wide}.e30.")]
    began = time.perf_counter()
    for text in ("eyJ-", "eyJ-.", "-eyJhIjox", "MIIC", "MC" + "A" * 60 + "\n", "LS0tLS1CRUdJTi", "token  "):
        assert not kinds(text * (1_000_000 // len(text)))
    assert time.perf_counter() - began < 60


def _plain_spans(text):
    """Assignments, access keys and hex runs, character by character."""
    spans, names = [], ("password", "passwd", "secret", "token", "apikey", "api_key")
    run = lambda at, of: next((i for i in range(at, len(text)) if text[i] not in of), len(text))
    letters = "abcdefghijklmnopqrstuvwxyz"
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    at = 0
    while at < len(text):
        name = next((n for n in names if low.startswith(n, at)), None)
        to = at + len(name or "")
        to += text[to : to + 1] in ("'", '"')
        to = run(to, " ")
        if name and text[to : to + 1] in (":", "="):
            to = run(to + 1, " ")
            to += text[to : to + 1] in ("'", '"')
            end = run(to, letters + letters.upper() + "0123456789+/_.=-")
            if end > to:
                if end - to >= 6:
                    spans.append((at, 0, end))
                at = end
                continue
        at += 1
    for kind, start, of, least in ((1, "AKIA", letters.upper() + "0123456789", 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = run(at, of) if text.startswith(start, at) else at
            if end - at >= least:
                spans.append((at, kind, end))
            at = max(end, at + 1)
    return sorted(spans)


def test_base_spans_equal_a_plain_scan():
    # Made-up pieces of credentials, joined at random.
    parts = ["password", "PASSWD", "api_key", "ApiKey", "token", "secret", "=", ":", " ", '"', "'", "abc", "x1", "\n", "é", "AKIA", "ABCD1234", "deadbeef", "0123", "K", "."]
    rng = np.random.default_rng(9)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 25)))
        assert [tuple(s) for s in secrets.find_secrets(text) if s.kind <= secrets.HEX] == _plain_spans(text)


def test_secret_report_and_masking(spark, documents):
    found = _by_id(secrets.secret_report(documents))
    assert found[0]["spans"] == "" and found[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    hidden = documents.sparkSession.createDataFrame([(1, "token=abcdef", 12), (2, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secrets.without_secrets(hidden).orderBy("doc_id").collect()] == [(1, "<assign>", 8), (2, None, None)]


def test_tokens_match_the_library(documents):
    library = Tokenizer.from_file(VOCABULARY)
    rng = np.random.default_rng(5)
    letters = list("abcdeinorst'éñ1!. \xa0İ")
    made = ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(3000)] + ["<|endoftext|>x <|startoftext|>", "we'll DON'T"]
    encoder = word_pieces.encoder(VOCABULARY)
    for text, ids in zip(TEXTS + made, encoder.encode(pa.array(TEXTS + made)), strict=True):
        own = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == own
        assert encoder.decode(ids) == library.decode(own, skip_special_tokens=False)
    encoded = word_pieces.encode_documents(documents)
    decoded = _by_id(word_pieces.decode_documents(encoded))
    assert decoded[5]["text"].replace(" ", "") == TEXTS[5].replace(" ", "</w>") + "</w>"


def test_wavelet_matrix():
    for size, most in ((0, 5), (1, 1), (9, 3), (3000, 50_000), (5000, 7), (1000, 70_000), (32_768, 9), (100_000, 500)):
        ids = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
        matrix = token_shards.WaveletMatrix(token_shards.WaveletMatrix.build(ids).data)
        assert matrix.ids().tolist() == ids.tolist()
        for token in (*map(int, ids[:3]), most + 9):
            assert list(matrix.occurrences(token)) == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token, size // 3, size // 2) == (ids[size // 3 : size // 2] == token).sum()
        assert [matrix[i] for i in range(0, size, 97)] == ids[::97].tolist()


def test_single_answers_unpack_one_block_of_each_plane(monkeypatch):
    ids = np.random.default_rng(1).integers(0, 50_000, 1_000_000).astype(np.uint32)
    matrix, unpacked = token_shards.WaveletMatrix(token_shards.WaveletMatrix.build(ids).data), []
    unpack = token_shards.WaveletMatrix._unpack
    monkeypatch.setattr(token_shards.WaveletMatrix, "_unpack", lambda self, *at: unpacked.append(at) or unpack(self, *at))
    assert matrix[654_321] == ids[654_321] and len(unpacked) == matrix.width == 16
    unpacked.clear()
    assert matrix.count(77, 1000, 900_000) == (ids[1000:900_000] == 77).sum() and len(unpacked) <= 2 * matrix.width


def test_token_shards(spark, documents, tmp_path):
    token_shards.write_shards(documents, str(tmp_path / "shards"))
    found = _by_id(token_shards.read_shards(spark, str(tmp_path / "shards")))
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        assert tuple(found[i]) == (i, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    return read("documents"), read("labels")


def _auc(rows):
    scores, labels = (np.array(x) for x in zip(*rows, strict=True))
    wins = (scores[labels == 1][:, None] > scores[labels == 0]).mean() + 0.5 * (scores[labels == 1][:, None] == scores[labels == 0]).mean()
    return wins


def test_toxicity_on_held_out_documents(corpus, documents):
    texts, labels = corpus
    held = toxicity.is_held_out(labels["doc_id"])
    model = toxicity.train(texts, labels.where(~held))
    assert len(model) < 20_000
    scored = toxicity.toxicity(texts.where("lang = 'en'"), model).join(labels.where(held), "doc_id")
    assert _auc([(r["score"], r["toxic"]) for r in scored.collect()]) > 0.97
    scored = toxicity.toxicity(texts, model).join(labels.where(held), "doc_id").join(texts.select("doc_id", "lang"), "doc_id").collect()
    recall = lambda rows: np.mean([r["score"] >= 0.5 for r in rows if r["toxic"] == 1])
    assert recall([r for r in scored if r["lang"] == "en"]) > 0.8
    assert recall([r for r in scored if r["lang"] != "en"]) > 0.5
    assert np.mean([r["score"] >= 0.5 for r in scored if r["toxic"] == 0]) < 0.01
    odd = _by_id(toxicity.toxicity(documents, model))
    assert len(odd) == len(TEXTS) and odd[0]["score"] == odd[1]["score"] < 0.5
    assert toxicity.toxicity(documents, toxicity.train(texts, labels.limit(0))).where("score > 0.5").count() == 0


def test_quality_on_held_out_documents(corpus, documents):
    texts, labels = corpus
    held = toxicity.is_held_out(labels["doc_id"])
    model = quality_classifier.train(texts, labels.where(~held))
    scored = quality_classifier.quality_scores(texts, model).join(labels.where(held), "doc_id").collect()
    assert _auc([(r["score"], r["quality"]) for r in scored]) > 0.99
    good = [r for r in scored if r["quality"] == 1]
    assert sum(not r["kept"] for r in good) <= 0.005 * len(good)
    assert quality_classifier.quality_scores(documents, model).count() == len(TEXTS)
    assert quality_classifier.good_documents(documents, None).count() == len(TEXTS)
    assert quality_classifier.train(documents, labels.limit(0)) is None


def test_shard_encoder_agrees_with_the_library_and_encodes_a_word_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    encode, library, learned = token_shards._Encoder(path), Tokenizer.from_file(path), []
    words = encode._words
    monkeypatch.setattr(encode, "_words", lambda found: learned.extend(found) or words(found))
    # Made up for the test: signs after words, letters with several forms, and a special token.
    texts = ["canción canción... a1b (x) <|endoftext|> é İ K ſ", "Canción, it's ÀÉ×ß! don't''", "", None, "CANCIÓN!? 中文 ''s .,!"]
    for text in texts:
        ids = np.frombuffer(encode(pa.array([text], pa.string()))[0], np.uint32).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, token_shards.END_OF_DOCUMENT]
    assert learned.count("canción") == 1

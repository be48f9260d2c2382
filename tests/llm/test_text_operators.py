"""Operators on single texts against plain versions, on made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopper_insights.llm import byte_pairs, fingerprints, license_rules, license_scan, packing, quality_rules

SPACE = r"[^\x20\x09-\x0D]+"


def made_up(letters: str, count: int, longest: int = 60) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choice(letters) for _ in range(pick.randint(0, longest))) for _ in range(count)]


def coded(texts):
    return [None if t is None else t.encode() for t in texts]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, "a b " * 60, 5), (1, "a b " * 60, 5), (2, None, 5), (3, "", None), (None, "x", 1), (4, "wörd " * 5000, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long")


def test_repetition_counts():
    texts = [None, "", " a b a b a b a\n\na b\na b", *made_up("ab  \n|é", 1500, 80)]
    counts = quality_rules.repetition(coded(texts), 8)
    for i, text in enumerate(texts):
        words = re.findall(SPACE, text or "")
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        longest = max((n for n in range(1, len(words)) if len({tuple(words[j : j + n]) for j in range(len(words) - n + 1)}) < len(words) - n + 1), default=0)
        found = [int(counts[name][i]) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), longest]


def test_byte_pairs_equal_the_library(tokenizers):
    path = os.path.join(tokenizers, byte_pairs.VOCABULARY_FILE)
    pairs, library = byte_pairs.BytePairs(path), Tokenizer.from_file(path)
    texts = ["", "<|endoftext|>a", "a" * 2000, "-" * 500, "日本語𝔘", *made_up("ab et<|>'sdl \n\t0129éüñ日😀-=.́", 3000), *made_up("aehintorsd", 3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text).tolist() == ids
        assert pairs.decode(np.array(ids, np.int64)) == text


def test_packing_words_equal_the_library(tokenizers):
    path = os.path.join(tokenizers, packing.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    texts = ["<|endoftext|> A<|STARTOFTEXT|>b", "İİΣ", *made_up("ab eT<|>'sdÉ́ \n\t012é\xa0üñΣσ日😀-=.", 3000)]
    for text, ids in zip(texts, packing.encoder(path)(coded(texts))):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [7, 8, 100])
def test_best_fit_takes_the_tightest_window(capacity):
    lengths = np.sort(np.random.default_rng(1).integers(1, capacity + 1, 400))[::-1]
    _, offsets = packing.best_fit(lengths, capacity)
    rooms: list[int] = []
    for size, offset in zip(lengths, offsets):
        room = min((r for r in rooms if r >= size), default=capacity)
        if room in rooms:
            rooms.remove(room)
        assert capacity - offset == room
        rooms.append(room - size)


def test_windows_hold_every_token_once(tokenizers, odd_docs):
    rows = packing.pack(odd_docs, os.path.join(tokenizers, packing.VOCABULARY_FILE), capacity=64, with_ids=True).collect()
    windows: dict[int, list] = {}
    for row in rows:
        assert len(row["ids"]) == row["length"]
        windows.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r["length"] for r in rows if r["doc_id"] == 4) == next(r["doc_tokens"] for r in rows if r["doc_id"] == 4)
    assert sorted(r["length"] for r in rows if r["doc_id"] in (2, 3)) == [1, 1]


def test_ids_packed_together_take_less_than_a_share(spark, tokenizers, monkeypatch):
    """Windows as large as this hold everything that is packed together."""
    monkeypatch.setattr(packing, "SHARE_BYTES", 100_000)
    docs = spark.createDataFrame(list(enumerate(made_up("abcd efgh", 2000, 200))), "doc_id long, text string")
    rows = packing.pack(docs, os.path.join(tokenizers, packing.VOCABULARY_FILE), capacity=1 << 20, with_ids=True).collect()
    together = Counter()
    for row in rows:
        together[row["sequence_id"]] += 4 * len(row["ids"])
    assert len(rows) == 2000 and max(together.values()) < 100_000


def test_licences():
    pick = random.Random(1)
    words = ["MIT", "license", "License,", "apache", "general", "public", "é", "gnu", "rights reserved", "mit\x00license", "version 3"]
    for _ in range(2000):
        text = " ".join(pick.choice(words) for _ in range(pick.randint(0, 12)))
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = [(label, i) for label, p in license_scan.PHRASES.items() for i in range(len(plain)) if tuple(plain[i : i + len(p)]) == p]
        found = license_scan.scan(text.encode())
        assert found["n_words"] == len(plain) and found["n_base"] == len(at)
        assert found["first_word"] == min((i for _, i in at), default=None)
        assert found["base_labels"] == ",".join(sorted({label for label, _ in at}))
    notice = license_scan.scan(b"This work is licensed under the GNU General Public License, version 3.")
    assert notice["labels"] == "gpl,gpl-3.0" and len(notice["detections"]) == 1
    assert license_scan.scan(None)["labels"] == "" and license_scan.scan(b"mit der Lizenz")["score"] == 0


def wordings(parts) -> set[str]:
    """All texts that a parsed pattern of plain words, choices and optional parts matches."""
    found = {""}
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            more = {chr(value)}
        elif name == "IN":
            more = {chr(c) for k, v in value for c in ([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1))}
        elif name == "BRANCH":
            more = set().union(*map(wordings, value[1]))
        elif name == "SUBPATTERN":
            more = wordings(value[-1])
        else:
            assert name == "MAX_REPEAT" and value[:2] == (0, 1)
            more = {""} | wordings(value[2])
        found = {a + b for a in found for b in more}
    return found


def test_every_licence_name_is_found():
    rows = [[part.strip() for part in line.split(" | ", 2)] for line in license_rules.NAMES.strip().splitlines()]
    names = [(label, keyword, name) for label, keyword, pattern in rows for name in wordings(re._parser.parse(pattern))]
    notices = [(label, keyword, text) for label, keyword, pattern, _ in license_rules.NOTICES for text in wordings(re._parser.parse(pattern))]
    for label, keyword, text in names + notices:
        assert f" {keyword}" in f" {text}", label
    for text in [f"released under the {name} license" for _, _, name in names] + [text for _, _, text in notices]:
        assert license_scan.scan(text.encode())["detections"], text


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the GPL v3.", "gpl-3.0"),
        ("Distributed under CC BY-SA 4.0", "cc-by-sa"),
        ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"),
        ("Expat license", "mit"),
        ("PSF license", "python"),
        ("Internet Systems Consortium license", "isc"),
        ("Library General Public License", "gpl,lgpl"),
        ("Unauthorized copying of this file is not allowed", "proprietary"),
        ("It can be used with PostgreSQL.", ""),
        ("It is used by Ruby every day, and published by Elastic.", ""),
        ("Available under Vim and provided with PHP and Python", ""),
        ("See the license. Ruby is a language.", ""),
        ("Apache and MIT run the project", ""),
        ("Released under the Ruby license", "ruby"),
        ("GNU General Public License v2 or later", "gpl,gpl-2.0"),
        ("Apache License, Version 2.0 and GPL version 2", "apache,apache-2.0,gpl-2.0"),
        ("Choose MIT, BSD-2-Clause or the Apache 2.0 license.", "apache-2.0,bsd-2,mit"),
        ("Dual licensed under the MIT and GPL licenses", "gpl,mit"),
    ],
)
def test_licences_named_in_few_words(text, labels):
    assert license_scan.scan(text.encode())["labels"] == labels


def test_fingerprints_of_edits(spark):
    texts = {i: f"line {i} of a text\n" * (i % 4) + " ".join(f"word {i * j} and {j}" for j in range(3 * i)) for i in range(30)}
    rows = fingerprints.compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == 30
    for row in rows:
        text, cut = texts[row["doc_id"]], len(texts[row["doc_id"]]) // 3
        edited = text[: len(text) - cut] + texts[(row["doc_id"] - 1) % 30][:cut]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(text)
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (edited == text) == (row["near_edited"] == 1)
        assert row["n_chars"] < 120 or row["near_edited"] > row["near_next"]


def test_changed_paragraphs_of_long_texts(spark):
    pick = random.Random(6)
    texts = ["".join(f"line {pick.randint(0, 10**6)}\n" for _ in range(n)) for n in (100_000, 50_000)] + ["a\nb\na\n" * 3, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprints.compare_with_next(docs).collect():
        text, cut = texts[row["doc_id"]], len(texts[row["doc_id"]]) // 3
        edited = text[: len(text) - cut] + texts[row["doc_id"] - 1][:cut]
        lines = set(edited.split("\n"))
        assert row["edited_paragraphs"] == [i for i, line in enumerate(text.split("\n")) if line not in lines]


def test_odd_rows_and_empty_tables(spark, tokenizers, odd_docs):
    vocabulary = os.path.join(tokenizers, byte_pairs.VOCABULARY_FILE)
    for run in (
        quality_rules.judge_repetition,
        license_scan.scan_licenses,
        fingerprints.compare_with_next,
        lambda docs: byte_pairs.round_trip(docs, vocabulary),
    ):
        assert len(run(odd_docs).collect()) == odd_docs.count()
        assert run(odd_docs.limit(0)).collect() == []

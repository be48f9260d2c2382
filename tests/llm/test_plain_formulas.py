"""The fast ways of scoring texts give what the plain formulas give."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shopper_insights.llm import language_id, quality_classifier, samples, simhash, toxicity


def made_up(pick: random.Random, count: int) -> str:
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(count))


def test_byte_network_equals_plain_convolution():
    draw = np.random.default_rng(3)
    filters = [draw.normal(size=(w, language_id.DEPTH, language_id.FILTERS)) for w in language_id.WIDTHS]
    out = draw.normal(size=(language_id.FILTERS * len(filters), 3))
    network = language_id.Network(["a", "b", "c"], draw.normal(size=(256, language_id.DEPTH)), filters, out, draw.normal(size=3))
    rows = draw.integers(0, 256, (5, language_id.WINDOW), np.uint8)
    found = language_id.probabilities(network, language_id.pair_tables(network), rows)
    for row, mine in zip(rows, found):
        most = []
        for part in filters:
            for f in range(language_id.FILTERS):
                sums = [
                    sum(network.bytes[row[i + k]] @ part[k, :, f] for k in range(len(part)))
                    for i in range(language_id.WINDOW - len(part) + 1)
                ]
                most.append(max(0, *sums))
        total = np.exp(np.array(most) @ out + network.bias)
        assert np.allclose(mine, total / total.sum())


def test_quality_is_the_logistic_of_a_sparse_dot_product(spark):
    pick = random.Random(4)
    texts = [made_up(pick, n) for n in (1, 2, 30)] + ["", None, "again " * 5]
    model = np.random.default_rng(5).normal(size=quality_classifier.BINS + 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        grams = quality_classifier.features(quality_classifier.joined([(text or "").encode()]))
        total = model[-1] + sum(model[b] * w for b, w in zip(grams.bin, grams.weight))
        assert found[i] == pytest.approx(1 / (1 + np.exp(-total)))


def test_follow_the_regularised_leader_step_by_step(monkeypatch):
    """One pass over two texts, weight by weight, with the closed form of the regularised leader."""
    monkeypatch.setattr(quality_classifier, "EPOCHS", 1)
    texts, labels = [b"good words here", b"BAD!! words"], [1, 0]
    found = quality_classifier.train(texts, labels)
    pull, squares, weights = {}, {}, {}
    for i in np.random.default_rng(7).permutation(2):
        grams = quality_classifier.features(quality_classifier.joined([texts[i]]))
        values = {quality_classifier.BINS: 1.0}
        for b, w in zip(grams.bin, grams.weight):
            values[b] = values.get(b, 0) + w
        score = 1 / (1 + np.exp(-sum(weights.get(b, 0) * v for b, v in values.items())))
        for b, v in values.items():
            slope, before = (score - labels[i]) * v, squares.get(b, 0)
            squares[b] = before + slope**2
            pull[b] = pull.get(b, 0) + slope - (squares[b] ** 0.5 - before**0.5) * weights.get(b, 0)
            far = max(abs(pull[b]) - 0.02, 0)
            weights[b] = -np.sign(pull[b]) * far / (1 + squares[b] ** 0.5 + 0.02)
    assert {b for b in weights if weights[b]} == set(np.flatnonzero(found))
    assert all(found[b] == pytest.approx(w, rel=1e-5) for b, w in weights.items())


def test_fingerprint_bits_are_majorities_of_shingle_hashes():
    pick = random.Random(6)
    for count in (0, 1, 2, 3, 4, 50):
        text = made_up(pick, count).replace("a", "A")
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) == expected


def test_long_texts_are_tagged_as_one_chain():
    draw = np.random.default_rng(8)
    texts = toxicity.joined([made_up(random.Random(n), n).encode() for n in (700, 3, 64, 65, 130)], lower=True)
    words = toxicity.spans(texts, toxicity.WORD_BYTES)
    scores, steps = draw.normal(size=len(words.text)), np.array([[0.8, -0.6], [-0.5, 0.9]])
    whole, _ = toxicity.marginals(scores, steps, words.text, np.arange(len(scores)) - np.searchsorted(words.text, words.text))
    assert np.abs(toxicity.tagged(words, scores, steps) - whole).max() < 1e-3


def test_samples_take_a_stretch_of_long_texts(spark):
    text = "".join(chr(97 + i % 26) for i in range(1000))
    rows = [(i, text if i % 2 else text[:50], i % 3) for i in range(60)] + [(None, text, 1), (99, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    found = samples.labelled_sample(docs, docs, "kind", [0, 1], 15, length=100).collect()
    assert sorted(r["label"] for r in found if r["text"]) in ([0] * 15 + [1] * 15, [0] * 15 + [1] * 14)
    assert {len(r["text"]) for r in found} == {50, 100} and all(r["text"] in text for r in found)
    assert len({r["text"] for r in found if len(r["text"]) == 100}) > 5

"""Operators that compare texts or learn from them, on made-up corpora with planted cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shopper_insights.llm import language_id, quality_classifier, simhash, toxicity
from shopper_insights.llm.components import connected


def words(pick: random.Random, letters: str, count: int) -> list[str]:
    return ["".join(pick.choice(letters) for _ in range(pick.randint(2, 8))) for _ in range(count)]


@pytest.mark.parametrize("block", [20_000, 5])
def test_near_fingerprints_are_all_connected(spark, block):
    random_bits = np.random.default_rng(0)
    prints = [int(b) for b in random_bits.integers(-(2**63), 2**63 - 1, 150)]
    for start in prints[:25]:
        for _ in range(10):
            for bit in random_bits.choice(63, random_bits.integers(1, 4), replace=False):
                start ^= 1 << int(bit)
            prints.append(start)
    prints = np.unique(np.array(prints))
    label = np.arange(len(prints))
    for i in range(len(prints)):
        near = np.bitwise_count((prints ^ prints[i]).view(np.uint64)) <= 3
        label[np.isin(label, label[near])] = label[near].min()
    groups = {int(g): set(prints[label == g].tolist()) for g in np.unique(label) if (label == g).sum() > 1}
    table = spark.createDataFrame([(int(p),) for p in prints], "simhash long")
    found: dict[int, set] = {}
    for row in connected(simhash.near_links(table, 3, block)).collect():
        found.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_copies_share_a_component(spark):
    pick = random.Random(2)
    text = " ".join(words(pick, "abcdefgh", 400))
    rows = [(5, text), (3, text.upper()), (9, " ".join(words(pick, "abcdefgh", 400))), (7, None), (6, " "), (None, text)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, None: 3, 9: 9, 7: 6, 6: 6}
    assert {r["fingerprint"] for r in found if r["doc_id"] in (6, 7)} == {"0" * 16}


def test_models_learn_from_labels():
    pick = random.Random(6)
    plain = [" ".join(words(pick, "abcdefgh", 80)) for _ in range(200)]
    shouting = [t.upper().replace(" ", "!! ") for t in plain[:100]]
    model = quality_classifier.train([t.encode() for t in plain[:60] + shouting[:60]], [1] * 60 + [0] * 60)
    found = quality_classifier.features(quality_classifier.joined([t.encode() for t in plain[100:] + shouting[60:]]))
    score = np.bincount(found.text, model[found.bin] * found.weight) + model[-1]
    assert (score[:100] > 0).all() and (score[100:] < 0).all()

    # Made-up insults mark the toxic texts.
    toxic = [" ".join(t.split()[:40] + ["zzfool", "zzrogue", "zzknave"] + t.split()[40:]) for t in plain[:100]]
    tagger = toxicity.train([t.encode() for t in toxic[:60] + plain[100:160]], [1] * 60 + [0] * 60)
    texts = toxicity.joined([t.encode() for t in toxic[60:] + plain[160:]], lower=True)
    spans = toxicity.spans(texts, toxicity.WORD_BYTES)
    marked, _ = toxicity.marginals(tagger.words[toxicity.word_features(texts, spans)].sum(axis=0), tagger.steps, *toxicity.chains(spans))
    score = tagger.text @ toxicity.text_features(marked, spans.text, 80)
    assert (score[:40] > 0).mean() > 0.95 and (score[40:] < 0).mean() > 0.95


def test_marginals_equal_a_sum_over_all_taggings():
    scores, steps = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.2, -0.4], [-0.3, 0.6]])
    total = np.zeros(5)
    for code in range(16):
        tags = [code >> i & 1 for i in range(4)]
        weight = np.exp(scores @ tags + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
        total += weight * np.array([*tags, 1])
    toxic, _ = toxicity.marginals(scores, steps, np.zeros(4, int), np.arange(4))
    assert np.allclose(toxic, total[:4] / total[4])


def test_languages(spark):
    pick = random.Random(7)
    rows = [(i, " ".join(words(pick, ("aeioulmn", "krstzpgö")[i % 2], 60)), ("one", "two")[i % 2]) for i in range(160)]
    docs = spark.createDataFrame([*rows, (200, None, "one"), (201, "12 !?", "two"), (202, "", None)], "doc_id long, text string, lang string")
    network = language_id.fit_languages(docs, docs.where("doc_id % 4 < 2"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(docs, network).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows]) > 0.97
    assert found[200] == found[201] == found[202] == "und"

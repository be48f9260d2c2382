"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.samples import fit, fold, labelled_sample
from shopper_insights.llm.texts import NOT_SPACE, Joined, byte_set, documents, grams, joined, map_texts, mixed, spans
from shopper_insights.sources.tables import read_table

BINS = 1 << 18
#: Labelled rows of each class that the model is fitted on, at most.
SAMPLE_ROWS = 1500
EPOCHS = 3

KINDS = np.zeros(256, np.uint8)
for kind, members in enumerate([range(65, 91), range(97, 123), range(128, 256), range(48, 58), b".,;:'\"-()?", b"!", b"|", b"#*$%&<>=+_~^@/\\[]{}`"]):
    KINDS[byte_set(members)] = 1 << min(kind, 7)


class Grams(NamedTuple):
    """The bin of every n-gram, the text it lies in and its weight (n-grams of one sort add up to 1 in a text)."""

    bin: np.ndarray
    text: np.ndarray
    weight: np.ndarray


def features(source: Joined) -> Grams:
    """One and two words in a row, each word both as written and as its form.

    A word's form is which kinds of characters it has (capitals, digits, symbols ...), the kind of its last one
    and whether the word before is the same. Forms also count three in a row.
    """
    words = spans(source, NOT_SPACE)
    if not len(words.key):
        return Grams(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    kinds = np.bitwise_or.reduceat(KINDS[source.data], words.start).astype(np.uint64)
    same = np.concatenate([[False], words.key[1:] == words.key[:-1]])
    form = mixed(kinds | KINDS[source.data[words.end - 1]].astype(np.uint64) << np.uint64(8) | same.astype(np.uint64) << np.uint64(16))
    size = np.bincount(words.text, minlength=len(source.begin))
    bins, texts = [], []
    for salt, (keys, n) in enumerate([(words.key, 1), (words.key, 2), (form, 1), (form, 2), (form, 3)]):
        key, first = grams(keys, words.text, n)
        bins.append((mixed(key + np.uint64(salt)) % np.uint64(BINS)).astype(np.int64))
        texts.append(words.text[first])
    text = np.concatenate(texts)
    return Grams(np.concatenate(bins), text, 1 / size[text])


def train(texts: list, labels: list) -> np.ndarray:
    """Weights of all bins, then the bias, by follow-the-regularised-leader updates over the texts in a fixed order.

    Each weight has its own step size, which falls as its gradients add up, and stays zero until they exceed
    the L1 penalty. Classes weigh the same in total.
    """
    rate, soften, l1, l2 = 1.0, 1.0, 0.02, 0.02
    pull, squares, weights = np.zeros(BINS + 1), np.zeros(BINS + 1), np.zeros(BINS + 1)
    rows = []
    for text in texts:
        found = features(joined([text]))
        bins, place = np.unique(found.bin, return_inverse=True)
        rows.append((np.append(bins, BINS), np.append(np.bincount(place, found.weight), 1.0)))
    share = {value: len(labels) / (2 * labels.count(value)) for value in set(labels)}
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            bins, values = rows[i]
            score = 1 / (1 + np.exp(-np.clip(weights[bins] @ values, -30, 30)))
            slope = (score - labels[i]) * share[labels[i]] * values
            total = squares[bins] + slope**2
            pull[bins] += slope - (np.sqrt(total) - np.sqrt(squares[bins])) / rate * weights[bins]
            squares[bins] = total
            now = pull[bins]
            weights[bins] = np.where(np.abs(now) <= l1, 0, (np.sign(now) * l1 - now) / ((soften + np.sqrt(total)) / rate + l2))
    return weights.astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray, carry: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score``, the probability that a whole text is of good quality: a sparse dot product with the model.

    A null, empty or blank text has no words and gets the model's bias alone. Repeated rows give equal scores;
    ``carry`` names the input columns to return.
    """

    def run(texts: list) -> tuple[None, dict]:
        found = features(joined(texts))
        total = np.bincount(found.text, model[found.bin] * found.weight, minlength=len(texts)) + model[BINS]
        return None, {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}

    return map_texts(docs, lambda: run, [("score", "double")], carry)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """A model from at most ``rows`` texts of each quality label (1 good, 0 bad)."""
    return fit(labelled_sample(docs, labels, "quality", [0, 1], rows), train)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out third."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = score_quality(docs, fit_quality(docs, labels))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language of whole texts by a convolutional network over bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.samples import fit, fold, labelled_sample
from shopper_insights.llm.texts import LOWER, column, documents, map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 8
#: Labelled texts of each language that the network is trained on, at most, and windows taken from each.
SAMPLE_ROWS = 400
SAMPLE_WINDOWS = 5
STEPS = 900
BATCH = 64
UNKNOWN = "und"


class Network(NamedTuple):
    """One vector per byte value, filters of several widths over them, and the output layer."""

    languages: list[str]
    bytes: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray


def windows(text: bytes) -> np.ndarray:
    """The text in lower case, cut into rows of ``WINDOW`` bytes, the last one filled up with spaces."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    rows = -(-len(data) // WINDOW)
    return np.pad(data, (0, rows * WINDOW - len(data)), constant_values=32).reshape(rows, WINDOW)


def pooled(network: Network, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The strongest answer of every filter in each window (at least 0), and where it was.

    A filter's answer is a sum of one number per byte, so these numbers are looked up, not multiplied out again.
    """
    most, at = [], []
    for filters in network.filters:
        span = WINDOW - len(filters) + 1
        answer = sum((network.bytes @ part)[rows[:, k : k + span]] for k, part in enumerate(filters))
        at.append(answer.argmax(axis=1))
        most.append(answer.max(axis=1))
    return np.maximum(np.concatenate(most, axis=1), 0), at


def pair_tables(network: Network) -> list[list[np.ndarray]]:
    """For each width what every two neighbouring bytes add to its filters' answers; an odd last byte stands alone."""
    single = [[network.bytes @ part for part in filters] for filters in network.filters]
    both = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, FILTERS)
    return [[both(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)] for parts in single]


def probabilities(network: Network, tables: list[list[np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """The output layer's answer for each window. Windows stand side by side, so that pooling runs along memory."""
    data = np.ascontiguousarray(rows.T).astype(np.intp)
    pairs = data[:-1] * 256 + data[1:]
    most = []
    for width, parts in zip(WIDTHS, tables):
        span = WINDOW - width + 1
        answer = parts[0].take(pairs[:span].ravel(), axis=0)
        for k, part in enumerate(parts[1:], 1):
            answer += part.take((pairs if len(part) > 256 else data)[2 * k : 2 * k + span].ravel(), axis=0)
        most.append(answer.reshape(span, -1).max(axis=0).reshape(-1, FILTERS))
    total = np.maximum(np.concatenate(most, axis=1), 0) @ network.out + network.bias
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def train(texts: list, labels: list) -> Network:
    """Train on windows spread over each text, by gradient descent with momentum and scaled steps (Adam)."""
    random = np.random.default_rng(11)
    languages = sorted(set(labels))
    weights = [random.normal(0, 0.5, (256, DEPTH))]
    weights += [random.normal(0, 0.3, (w, DEPTH, FILTERS)) for w in WIDTHS]
    weights += [random.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    rows, aims = [], []
    for text, label in zip(texts, labels):
        cut = windows(text)
        cut = cut[np.unique(np.linspace(0, len(cut) - 1, SAMPLE_WINDOWS).astype(int))] if len(cut) else cut
        rows.append(cut)
        aims += [languages.index(label)] * len(cut)
    if not aims:
        return Network([], weights[0], weights[1:4], weights[4], weights[5])
    rows, aims = np.concatenate(rows), np.array(aims)
    drift, scale = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        pick = random.integers(0, len(rows), BATCH)
        batch, aim = rows[pick], aims[pick]
        network = Network(languages, weights[0], weights[1:-2], weights[-2], weights[-1])
        most, at = pooled(network, batch)
        total = np.exp((most @ network.out + network.bias).clip(-30, 30))
        error = total / total.sum(axis=1, keepdims=True)
        error[np.arange(BATCH), aim] -= 1
        error /= BATCH
        slopes = [np.zeros_like(w) for w in weights]
        slopes[-2], slopes[-1] = most.T @ error, error.sum(axis=0)
        into = (error @ network.out.T) * (most > 0)
        for i, filters in enumerate(network.filters):
            part = into[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(filters)):
                seen = batch[np.arange(BATCH)[:, None], at[i] + k]
                slopes[1 + i][k] = np.einsum("bf,bfd->df", part, network.bytes[seen])
                np.add.at(slopes[0], seen, part[:, :, None] * filters[k].T)
        for w, slope, d, s in zip(weights, slopes, drift, scale):
            d += 0.1 * (slope - d)
            s += 0.01 * (slope**2 - s)
            w -= 0.01 * (d / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return Network(languages, weights[0], weights[1:-2], weights[-2], weights[-1])


def identify(network: Network, tables: list[list[np.ndarray]], texts: list) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability, averaged over all windows by their length."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t.decode()))] if network.languages else []
    rows = [windows(texts[i]) for i in known]
    if not rows:
        return names, scores
    owner = np.repeat(np.arange(len(known)), [len(r) for r in rows])
    size = np.concatenate([np.minimum(WINDOW, len(texts[i]) - WINDOW * np.arange(len(r))) for i, r in zip(known, rows)])
    rows = np.concatenate(rows)
    found = np.concatenate([probabilities(network, tables, rows[i : i + 256]) for i in range(0, len(rows), 256)])
    for k, language in enumerate(network.languages):
        mean = np.bincount(owner, found[:, k] * size) / np.bincount(owner, size)
        for i in np.flatnonzero(mean > scores[known]):
            names[known[i]], scores[known[i]] = language, mean[i]
    return names, np.minimum(scores, 1.0)


def predict_language(docs: DataFrame, network: Network, carry: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and its ``score`` for every whole text.

    A null text and one without any letter are ``und`` with score 0. Repeated rows give equal results; ``carry``
    names the input columns to return.
    """

    def make():
        tables = pair_tables(network)

        def run(texts: list) -> tuple[None, dict]:
            names, scores = identify(network, tables, texts)
            return None, {"lang_pred": names, "score": scores}

        return run

    return map_texts(docs, make, [("lang_pred", "string"), ("score", "double")], carry)


def fit_languages(docs: DataFrame, labelled: DataFrame, label: str = "lang", rows: int = SAMPLE_ROWS) -> Network:
    """A network from at most ``rows`` texts of each language among the labelled rows."""
    languages = [r[0] for r in labelled.select(column(label).alias("l")).dropna().distinct().orderBy("l").collect()]
    if not languages:
        return train([], [])
    return fit(labelled_sample(docs, labelled, label, languages, rows), train)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network that never saw the held-out fifth."""
    docs = documents(spark, folder)
    network = fit_languages(docs, docs.select("doc_id", "lang").where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return predict_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

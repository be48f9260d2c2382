"""Toxic spans by a linear-chain conditional random field, and toxicity of whole texts from its marginals."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.samples import fit, fold, labelled_sample
from shopper_insights.llm.texts import Joined, Spans, byte_set, chunks, documents, grams, joined, map_texts, mixed, span_keys, spans
from shopper_insights.sources.tables import read_table

BINS = 1 << 17
#: Words that one chain decides on; longer texts are tagged in several chains.
CHAIN = 64
#: Words on either side that a chain reads besides, so that spans across its ends keep their surroundings.
CONTEXT = 16
#: Chains whose marginals are held in memory at once.
TOGETHER = 2048
#: Words of the sample whose features are counted at once, and bytes of it that are split into words at once.
COUNTED_WORDS = 1 << 17
SPLIT_BYTES = 1 << 19
#: Labelled rows of each class that the model is fitted on, at most.
SAMPLE_ROWS = 2500
TAGGED_FROM = 0.5
PREDICTED_FROM = 0.7
WORD_BYTES = byte_set([*range(48, 58), *range(97, 123), *range(128, 256)])


class Model(NamedTuple):
    """Weights of the word features, of the four steps between tags, and of the text's score."""

    words: np.ndarray
    steps: np.ndarray
    text: np.ndarray


def word_features(source: Joined, words: Spans) -> np.ndarray:
    """Bins of every word's features: the word itself, its first 4 to 7 bytes, and one that all words share."""
    bins = np.empty((6, len(words.key)), np.int32)
    bins[0] = mixed(words.key) % np.uint64(BINS)
    for row, size in enumerate((4, 5, 6, 7), 1):
        keys = span_keys(source.data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size)
        bins[row] = mixed(keys) % np.uint64(BINS)
    bins[5] = mixed(np.zeros(1, np.uint64)) % np.uint64(BINS)
    return bins


def word_scores(weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Every word's score for the toxic tag, added up feature by feature."""
    scores = weights[bins[0]]
    for row in bins[1:]:
        scores += weights[row]
    return scores


def sample_words(texts: list) -> tuple[Spans, np.ndarray]:
    """Words of many texts, without their places, and their features.

    Texts are split in blocks, as their bytes take far more memory than their words.
    """
    text, key, features = [], [], []
    for a, b in chunks(np.array([len(text) for text in texts]), SPLIT_BYTES):
        source = joined(texts[a:b], lower=True)
        words = spans(source, WORD_BYTES)
        features.append(word_features(source, words))
        text.append(words.text + a)
        key.append(words.key)
    no_places = np.zeros(0, np.int64)
    return Spans(np.concatenate(text), no_places, no_places, np.concatenate(key)), np.concatenate(features, axis=1)


def chains(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """The chain and the place in it of every word; chains don't cross texts."""
    first = np.searchsorted(words.text, words.text)
    place = np.arange(len(words.text)) - first
    new = np.concatenate([[True], (place[1:] % CHAIN == 0)]) if len(place) else np.zeros(0, bool)
    return np.cumsum(new) - 1, place % CHAIN


def marginals(scores: np.ndarray, steps: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and the expected steps between tags, by forward-backward.

    All chains advance together, one word at a time. ``scores`` are those of the toxic tag; the clean one has 0.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    count, longest = int(chain[-1]) + 1, int(place.max()) + 1
    real = np.zeros((longest, count), bool)
    real[place, chain] = True
    own = np.zeros((longest, count, 2))
    own[place, chain, 1] = scores
    own = np.exp(own - own.max(axis=2, keepdims=True))
    step = np.exp(steps)
    ahead, back = np.ones((longest, count, 2)), np.ones((longest, count, 2))
    ahead[0] = own[0] / own[0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        now = (ahead[t - 1] @ step) * own[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        now = (own[t + 1] * back[t + 1]) @ step.T
        back[t] = np.where(real[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    toxic = (both[..., 1] / both.sum(axis=2))[place, chain]
    pair = ahead[:-1, :, :, None] * step * (own[1:] * back[1:])[:, :, None, :]
    pair = pair / pair.sum(axis=(2, 3), keepdims=True)
    return toxic, pair[real[1:]].sum(axis=0)


def tagged(words: Spans, scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, from chains that overlap by ``CONTEXT`` words on either side."""
    if not len(scores):
        return np.zeros(0)
    begins = np.flatnonzero(chains(words)[1] == 0)
    ends, found = np.append(begins[1:], len(scores)), []
    for i in range(0, len(begins), TOGETHER):
        begin, end = begins[i : i + TOGETHER], ends[i : i + TOGETHER]
        reads = np.maximum(begin - CONTEXT, np.searchsorted(words.text, words.text[begin]))
        size = np.minimum(end + CONTEXT, np.searchsorted(words.text, words.text[begin], "right")) - reads
        chain = np.repeat(np.arange(len(begin)), size)
        place = np.arange(len(chain)) - np.repeat(np.cumsum(size) - size, size)
        word = reads[chain] + place
        toxic, _ = marginals(scores[word], steps, chain, place)
        found.append(toxic[(word >= begin[chain]) & (word < end[chain])])
    return np.concatenate(found)


def text_features(toxic: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """What a text's score is made of: the marginals of its tagged words added up, their logarithm and their share.

    The many words with a small marginal are left out, or they would make long texts toxic.
    """
    expected = np.bincount(text, np.where(toxic >= TAGGED_FROM, toxic, 0), minlength=texts)
    size = np.bincount(text, minlength=texts)
    share = expected / np.maximum(size, 60)
    return np.stack([np.ones(texts), np.minimum(expected, 5), np.log1p(expected), np.minimum(50 * share, 5)])


def unlike(words: Spans, texts: int) -> np.ndarray:
    """True for texts that are no near copies of an earlier one: neither their least nor their greatest three-word key came before."""
    keys, first = grams(words.key, words.text, 3)
    fresh, seen = np.zeros(texts, bool), set()
    text = words.text[first]
    edges = np.searchsorted(text, np.arange(len(fresh) + 1))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        ends = {int(keys[a:b].min()), ~int(keys[a:b].max())} if b > a else {i}
        fresh[i] = seen.isdisjoint(ends)
        seen |= ends
    return fresh


def tag_words(bins: np.ndarray, text: np.ndarray, toxic_text: np.ndarray) -> np.ndarray:
    """Word labels from text labels: a word is toxic in a toxic text if one of its features marks such texts.

    A feature does if it stands in many toxic texts and nearly never in clean ones, more than chance would bring
    about for any of so many features.
    """
    bad, good = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
    for a, b in chunks(np.bincount(text, minlength=len(toxic_text)), COUNTED_WORDS):
        here = slice(*np.searchsorted(text, [a, b]))
        present = np.unique(bins[:, here] + (text[here] - a) * BINS)
        feature, of = present % BINS, toxic_text[a + present // BINS]
        bad += np.bincount(feature[of], minlength=BINS)
        good += np.bincount(feature[~of], minlength=BINS)
    share_bad, share_good = bad / max(toxic_text.sum(), 1), good / max((~toxic_text).sum(), 1)
    usual, part = toxic_text.mean(), bad / np.maximum(bad + good, 1)
    gain = bad * np.log(np.maximum(part, 1e-9) / usual) + good * np.log(np.maximum(1 - part, 1e-9) / max(1 - usual, 1e-9))
    sure = gain > 1 + np.log(max((bad + good > 0).sum(), 1))
    marks = sure & (bad >= 0.012 * toxic_text.sum()) & (share_bad > 15 * share_good)
    return marks[bins].any(axis=0) & toxic_text[text]


def train(texts: list, labels: list) -> Model:
    """Fit the field on words labelled by ``tag_words``, then the text score on its marginals."""
    model = Model(np.zeros(BINS), np.zeros((2, 2)), np.array([-3.0, 0, 0, 0]))
    if len(set(labels)) < 2:
        return model
    words, bins = sample_words(texts)
    toxic_text = np.array(labels) == 1
    kept = unlike(words, len(texts))
    inside = kept[words.text]
    truth = np.zeros(len(inside), bool)
    renumbered = np.cumsum(kept) - 1
    truth[inside] = tag_words(bins[:, inside], renumbered[words.text[inside]], toxic_text[kept])
    chain, place = chains(words)
    chosen = np.bincount(chain, truth) > 0
    chosen |= (np.arange(len(chosen)) % max(len(chosen) // 4000, 1) == 0) & (np.bincount(chain, inside) > 0)
    used = np.flatnonzero(chosen[chain] & inside)
    feature, aim = bins[:, used], truth[used].astype(float)
    chain_used = np.unique(chain[used], return_inverse=True)[1]
    place_used = place[used]
    follows = place_used[1:] > 0
    aim_steps = np.zeros((2, 2))
    np.add.at(aim_steps, (aim[:-1][follows].astype(int), aim[1:][follows].astype(int)), 1)
    weights, steps = model.words, model.steps
    squares, step_squares = np.full(BINS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(40):
        toxic, expected = marginals(word_scores(weights, feature), steps, chain_used, place_used)
        slope = np.bincount(feature.ravel(), np.tile(aim - toxic, len(feature)), minlength=BINS) - 0.05 * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        step_slope = aim_steps - expected - 0.05 * steps
        step_squares += step_slope**2
        steps += 0.2 * step_slope / np.sqrt(step_squares)
    toxic = tagged(words, word_scores(weights, bins), steps)
    made = text_features(toxic, words.text, len(texts))
    score, squares = np.zeros(len(made)), np.full(len(made), 1e-6)
    for _ in range(600):
        slope = made @ (toxic_text - 1 / (1 + np.exp(-np.clip(score @ made, -30, 30)))) - 0.1 * score
        squares += slope**2
        score += slope / np.sqrt(squares)
    return Model(weights.astype(np.float32), steps, score)


def tag_toxic(docs: DataFrame, model: Model, carry: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score``, the probability that a whole text is toxic, and ``offending``, its toxic words.

    Every word is tagged; ``offending`` has the offset in UTF-8 bytes, the length and the marginal of those with
    a marginal of ``TAGGED_FROM`` or more. A text without words, a null one included, has no such words and
    the score of a text with none. Repeated rows give equal results; ``carry`` names the input columns to return.
    """

    def run(texts: list) -> tuple[None, dict]:
        source = joined(texts, lower=True)
        words = spans(source, WORD_BYTES)
        toxic = tagged(words, word_scores(model.words, word_features(source, words)), model.steps)
        score = 1 / (1 + np.exp(-model.text @ text_features(toxic, words.text, len(texts))))
        at = np.flatnonzero(toxic >= TAGGED_FROM)
        found = pa.StructArray.from_arrays(
            [pa.array(words.start[at] - source.begin[words.text[at]]), pa.array(words.end[at] - words.start[at]), pa.array(toxic[at])],
            names=["start", "length", "marginal"],
        )
        edges = np.searchsorted(words.text[at], np.arange(len(texts) + 1))
        return None, {"score": score, "offending": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found)}

    return map_texts(docs, lambda: run, [("score", "double"), ("offending", "array<struct<start:long,length:long,marginal:double>>")], carry)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """A model from at most ``rows`` toxic and as many clean texts."""
    return fit(labelled_sample(docs, labels, "toxic", [0, 1], rows), train)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out third."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = tag_toxic(docs, fit_toxicity(docs, labels))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    predicted = (F.col("score") >= PREDICTED_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "offending")

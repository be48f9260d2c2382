"""Quality rules on repetition: how much of a text is made of passages that it holds more than once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.texts import (
    NOT_SPACE,
    byte_set,
    documents,
    joined,
    map_texts,
    mixed,
    per_text,
    span_keys,
    spans,
)

SYMBOLS = byte_set(b"#*$%&|<>")
FIELDS = [
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("covered_words", "long"),
    ("longest_repeat", "long"),
]


class Limits(NamedTuple):
    """When a text is rejected."""

    least_words: int = 50
    #: At most this percentage of the words may lie in three-word windows that occur twice or more.
    repeat_percent: int = 50
    #: A repeated substring counts as a repeated passage from this many words.
    passage_words: int = 8
    #: At most this percentage of the words may lie in repeated passages.
    covered_percent: int = 50
    #: No repeated substring may be longer than this many words and than this percentage of the text.
    longest_words: int = 60
    longest_percent: int = 20


def longest_repeats(keys: np.ndarray) -> np.ndarray:
    """For each position the length of the longest substring that starts there and also starts elsewhere.

    The suffix array comes from prefix doubling: suffixes are ranked by their first symbol, then by 2, 4, 8 ...
    symbols, sorting only those that still tie. The ranks of each round then give the longest common prefix
    of neighbours in the array. The innermost prefix interval around a suffix has the greater prefix of its
    two neighbours, which is the longest repeat at that position.
    """
    n = len(keys)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    rounds = [rank.copy()]
    tied = order[~(new & np.append(new[1:], True))]
    shared = tied
    step = 1
    while len(tied):
        pair = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        by = np.argsort(pair, kind="stable")
        tied, pair = tied[by], pair[by]
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        first = np.concatenate([[True], rank[tied[1:]] != rank[tied[:-1]]])
        place = np.arange(len(tied))
        inside = place - place[first][np.cumsum(first) - 1]
        rank[tied] = rank[tied] + inside[new][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
        rounds.append(rank.copy())
    suffixes = shared[np.argsort(rank[shared])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += (rounds[level][a] == rounds[level][b]).astype(np.int64) << level
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """True for positions inside the union of all repeated substrings of at least ``least`` symbols."""
    start = np.flatnonzero(longest >= least)
    reach = np.zeros(len(longest), np.int64)
    reach[start] = start + longest[start]
    return np.maximum.accumulate(reach) > np.arange(len(longest))


def repetition(texts: list, passage_words: int) -> dict:
    """The counts of ``FIELDS`` for each text."""
    source = joined(texts)
    words = spans(source, NOT_SPACE)
    # A text's number is part of its words' keys, so that no substring repeats across texts.
    longest = longest_repeats(mixed(words.key + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text, longest)
    starts_char = (source.data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char)])
    line_end = np.flatnonzero(source.data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_text = np.searchsorted(source.begin, line_start, side="right") - 1
    line_key = mixed(span_keys(source.data, line_start, line_end) + line_text.astype(np.uint64))
    _, once = np.unique(line_key, return_index=True)
    return {
        "n_words": per_text(source, words.text),
        "word_chars": per_text(source, words.text, chars[words.end] - chars[words.start]),
        "n_symbols": per_text(source, np.searchsorted(source.begin, np.flatnonzero(SYMBOLS[source.data]), side="right") - 1),
        "n_dup_lines": per_text(source, line_text) - per_text(source, line_text[once]),
        "n_repeat_words": per_text(source, words.text[covered(longest, 3)]),
        "covered_words": per_text(source, words.text[covered(longest, passage_words)]),
        "longest_repeat": most,
    }


def judge_repetition(docs: DataFrame, carry: list[str] | tuple[str, ...] = ("doc_id",), limits: Limits = Limits()) -> DataFrame:
    """Repetition counts of every whole text and whether the text is kept.

    Words are runs without ASCII white space. ``covered_words`` lie in substrings of at least
    ``limits.passage_words`` words that the text holds twice or more; ``longest_repeat`` is the longest
    such substring in words. ``base_failed`` marks texts that are too short or made of repeated
    three-word windows; ``kept`` is false for these and for texts over the passage limits.

    A null or empty text has no words and fails. Each row is judged by itself: repeated rows get equal
    results, an empty table gives an empty result, and ``carry`` names the input columns to return.
    """
    percent = lambda part, limit: 100 * F.col(part) > limit * F.col("n_words")
    failed = (F.col("n_words") < limits.least_words) | percent("n_repeat_words", limits.repeat_percent)
    repeated = percent("covered_words", limits.covered_percent) | (
        (F.col("longest_repeat") > limits.longest_words) & percent("longest_repeat", limits.longest_percent)
    )
    passage = limits.passage_words
    counts = map_texts(docs, lambda: lambda texts: (None, repetition(texts, passage)), FIELDS, carry)
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeated)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return judge_repetition(documents(spark, folder))

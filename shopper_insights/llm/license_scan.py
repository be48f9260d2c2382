"""Licence declarations in whole texts, by ordered signature rules behind a keyword filter."""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from shopper_insights.llm.license_rules import JOINTS, Rule, signatures
from shopper_insights.llm.texts import documents, map_texts

#: Lower-cases A to Z and turns every ASCII character but letters and digits into a space.
AS_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
PHRASES = {"mit": ("mit", "license"), "apache": ("apache", "license"), "gpl": ("general", "public", "license")}
SAYS_LICENCE = re.compile("licen[cs]e")
FIELDS = [
    ("n_words", "long"),
    ("n_base", "long"),
    ("first_word", "long"),
    ("last_word", "long"),
    ("base_labels", "string"),
    ("labels", "string"),
    ("score", "double"),
    ("detections", "array<struct<label:string,first_word:long,last_word:long,sureness:double>>"),
]


@functools.cache
def rules_by_keyword() -> ahocorasick.Automaton:
    """Finds the rules worth running: those whose keyword begins a word of the text."""
    groups: dict[str, list[Rule]] = {}
    for rule in signatures():
        groups.setdefault(rule.keyword, []).append(rule)
    automaton = ahocorasick.Automaton()
    for keyword, rules in groups.items():
        automaton.add_word(" " + keyword, (keyword, rules))
    automaton.make_automaton()
    return automaton


def detect(text: str) -> list[tuple[Rule, int, int]]:
    """Detections that stand, in order.

    Of overlapping ones, a longer match or a rule of higher priority suppresses what it contains. A name on its own
    stands if nothing but a joining word parts it from another detection.
    """
    rules = {keyword: rules for _, (keyword, rules) in rules_by_keyword().iter(" " + text)}
    if not rules:
        return []
    matches = ((rule, m) for group in rules.values() for rule in group for m in rule.pattern.finditer(text))
    found = [(rule, m.start(), m.end()) for rule, m in matches if not rule.says_licence or SAYS_LICENCE.search(m[0])]
    kept = outermost([f for f in found if not f[0].listed])
    if kept:
        listed = outermost([f for f in found if f[0].listed] + kept)
        sure = [f in kept for f in listed]
        near = [text[one[2] : two[1]] in JOINTS for one, two in zip(listed, listed[1:])]
        for order in (range(1, len(listed)), range(len(listed) - 2, -1, -1)):
            for i in order:
                before = i - order.step
                sure[i] |= sure[before] and near[min(i, before)]
        kept = [f for f, stands in zip(listed, sure) if stands]
    return kept


def outermost(found: list[tuple[Rule, int, int]]) -> list[tuple[Rule, int, int]]:
    """The matches that none before them contains, in order."""
    kept: list[tuple[Rule, int, int]] = []
    reach = -1
    for rule, start, end in sorted(found, key=lambda f: (f[1], -f[2], f[0].priority)):
        if end > reach:
            kept.append((rule, start, end))
            reach = end
    return kept


def scan(text: bytes | None) -> dict:
    """The columns of ``FIELDS`` for one text."""
    words = (text or b"").translate(AS_WORDS).split()
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "detections": []}
    plain = b" ".join(words).decode()
    names = [w.decode() for w in words] if b"license" in words else []
    places = {label: [] for label in PHRASES}
    for i, word in enumerate(names):
        if word == "license":
            for label, phrase in PHRASES.items():
                first = i + 1 - len(phrase)
                if first >= 0 and tuple(names[first : i + 1]) == phrase:
                    places[label].append(first)
    base = {label for label, at in places.items() if at}
    starts = sorted(i for at in places.values() for i in at)
    before, at = 0, 0
    for rule, start, end in detect(plain):
        before += plain.count(" ", at, start)
        at = start
        out["detections"].append({"label": rule.label, "first_word": before, "last_word": before + plain.count(" ", start, end), "sureness": rule.sureness})
    sure = [d["sureness"] for d in out["detections"]] + [0.8] * bool(base)
    out |= {"n_base": len(starts), "base_labels": ",".join(sorted(base)), "score": max(sure, default=0.0)}
    out["labels"] = ",".join(sorted(base | {d["label"] for d in out["detections"]}))
    if starts:
        out |= {"first_word": starts[0], "last_word": starts[-1]}
    return out


def scan_licenses(docs: DataFrame, carry: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licences that each whole text declares, and where.

    Words are runs of letters and digits in lower case. The plain phrases of ``PHRASES`` are counted wherever
    they stand (``n_base``, ``first_word``, ``last_word``, ``base_labels``). ``detections`` come from the
    signature rules, ``labels`` from both, and ``score`` is the sureness of the surest. A text without any
    licence, a null or an empty one has no labels, null places and score 0. Repeated rows give equal results;
    ``carry`` names the input columns to return.
    """

    def run(texts: list) -> tuple[None, dict]:
        rows = [scan(t) for t in texts]
        return None, {name: [row[name] for row in rows] for name, _ in FIELDS}

    return map_texts(docs, lambda: run, FIELDS, carry)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences declared by every document."""
    return scan_licenses(documents(spark, folder))

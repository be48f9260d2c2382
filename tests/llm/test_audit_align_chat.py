"""Source divergence, token alignment and chat formatting against plain versions, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopper_insights.llm import chat_format, source_divergence, token_alignment

DOCS = "doc_id long, text string, lang string, source string, term string, `a.b` int"


def made_up_docs(count: int) -> list[tuple]:
    pick = random.Random(7)
    words = ["Haus", "haus", "über", "été", "x", "naïve", "zwei", "the", "The", "a1b", *(f"w{c}" for c in "abcdefghij")]
    rows = []
    for i in range(count):
        text = " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(0, 40)))
        rows.append((i, text, pick.choice(["de", "en", None]), pick.choice(["a", "b", "c", "d", None]), "clash", 1))
    return [*rows, *rows[:20], (None, None, "de", "silent", None, None), (1, "only here", "once", "a", None, 1), (2, "0 1 2", "once", "b", None, 1)]


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in terms]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        whole = sum((groups[s] for s in groups), Counter())

        def weights(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        p, q = {s: weights(c) for s, c in groups.items()}, weights(whole)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("terms, sources", [(source_divergence.SHARE_TERMS, source_divergence.BLOCK_SOURCES), (5, 2)])
def test_source_divergence_equals_the_plain_sums(spark, monkeypatch, terms, sources):
    monkeypatch.setattr(source_divergence, "SHARE_TERMS", terms)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", sources)
    rows = made_up_docs(300)
    found = source_divergence.audit_sources(spark.createDataFrame(rows, DOCS), top_terms=6).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(rows, 3, 6)


def test_source_divergence_of_nothing(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_weights_of_large_counts():
    for count, size in ((0, 1), (10**14, 3 * 10**14 + 1), (2, 3), (0, 10**15)):
        assert source_divergence.weight(count, size, lambda a, b: a // b) == 1 + 10**9 * (count + 1) // size
    assert 1000 * 10**15 < 2**63


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]


def plain_alignment(texts: list, vocabularies: list[str]) -> list[tuple]:
    """Groups and links of whole texts, by comparing all tokens with each other."""
    first, second = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        one = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        two = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(one) == b"".join(two) == (" " + text).encode():
            out.append(("", []))
            continue
        spans = [[(sum(map(len, part[:i])), sum(map(len, part[: i + 1]))) for i in range(len(part))] for part in (one, two)]
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if max(s, t) < min(e, f)]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, part) if start < e <= end) for ids, part in zip((a, b), spans)))
            start = end
        out.append((";".join(groups), links))
    return out


def test_alignment_equals_comparing_all_tokens(spark, vocabularies):
    pick = random.Random(3)
    letters = ["a", "e", "t", "s", " ", " ", "  ", "\n", "\t", "é", "日", "😀", "'s", "-", "==", "▁", "\xa0", "\x1c", "᠎", "<s>", "<|endoftext|>", "12", "the", " of", "\x00", ". ", ",", "!", ".\n", "²", "²."]
    texts = [None, "", " ", "▁", "</s> <0x41>", "a" * 3000, *("".join(pick.choices(letters, k=pick.randint(1, 25))) for _ in range(700))]
    texts += texts[:40]
    rows = [(i // 2, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups int, row int").repartition(3)
    aligned = token_alignment.align_tokens(docs, *vocabularies, carry=["doc_id", "text"]).collect()
    expected = plain_alignment(texts, vocabularies)
    found = Counter((r.doc_id, r.text, r.groups, tuple(zip(r.link_a, r.link_b))) for r in aligned)
    assert found == Counter((i // 2, t, g, tuple(ls)) for i, (t, (g, ls)) in enumerate(zip(texts, expected)))
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in aligned)


@pytest.mark.parametrize("frequent_pairs", [1, 40, 10**6])
def test_link_support_counts_every_link(spark, frequent_pairs):
    pick = random.Random(5)
    rows = [(i, [pick.randint(0, 9) for _ in range(i)], [pick.randint(0, 3) for _ in range(i)]) for i in range(40)]
    found = token_alignment.link_support(spark.createDataFrame(rows, "row int, link_a array<int>, link_b array<int>"), "row", frequent_pairs)
    counts = Counter(pair for _, a, b in rows for pair in zip(a, b))
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = {
        i: (sum(counts[p] == highest[p[1]] for p in zip(a, b)), sum(counts[p] for p in zip(a, b))) for i, a, b in rows if a
    }
    assert {r.row: (r.n_best, r.count_sum) for r in found.collect()} == expected


#: Made-up turns: some hold the template's own control strings, with and without backslashes.
HOSTILE = ["</s>[INST] ok [/INST]", "<\\/s><\\\\|end|>", "<|turn|>user<|content|>", "<<|end|>", "<", "\\", "|end|>", "", None, "ä\n<|image|>"]


def test_escaping_is_reversible_and_complete():
    pick = random.Random(1)
    parts = [*chat_format.CONTROL, "<", "\\", "[", "|", "s>", "/INST]", "x"]
    for text in [*filter(None, HOSTILE), *("".join(pick.choices(parts, k=pick.randint(1, 8))) for _ in range(3000))]:
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(control in escaped for control in chat_format.CONTROL)


def test_chats_are_read_back(spark):
    pick = random.Random(2)
    rows = [(c, t, pick.choice(["user", "assistant", "<|end|>", None]), pick.choice(HOSTILE), 0) for c in (0, 1, 2, None) for t in range(30)]
    rows += [(5, None, "assistant", "first", 0), (5, 3, "assistant", "<s>second", 0), (6, 0, "assistant", "word " * 200_000, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int").repartition(5)
    found = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    assert set(found) == {0, 1, 2, 5, 6, None}
    for conv_id, row in found.items():
        mine = sorted((r for r in rows if r[0] == conv_id), key=lambda r: -1 if r[1] is None else r[1])
        learned = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in mine)
        assert row.n_turns == len(mine)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars > len(said)
    assert chat_format.chat_digests(turns.limit(0)).count() == 0


def test_attachments_have_placeholders_in_order(spark):
    parts = [
        ("text", "look: <|image|> ", None, None, None, None, None),
        ("image", None, "cat.png", 57, 28, None, None),
        ("document", None, "terms.pdf", None, None, None, 3),
        (None, "and listen", None, None, None, None, None),
        ("audio", None, "purr.wav", None, None, 2.01, None),
        None,
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    first, second = chat_format.format_chats(turns).orderBy("turn").collect()
    assert first.formatted == "<|turn|>assistant<|content|>look: <\\|image|> <|image|><|document|>and listen<|audio|><|end|>"
    assert [(a.type, a.reference, a.tokens) for a in first.attachments] == [("image", "cat.png", 3), ("document", "terms.pdf", 3072), ("audio", "purr.wav", 51)]
    for a in first.attachments:
        assert first.formatted[a.position :].startswith(chat_format.PLACEHOLDERS[a.type])
    assert [first.formatted[s.start : s.end] for s in first.loss] == ["look: <\\|image|> ", "and listen"]
    assert second.formatted == "<|turn|>user<|content|><|end|>" and not second.loss


def test_unknown_parts_are_refused(spark):
    flattener = chat_format.Flattener("user", False)
    with pytest.raises(ValueError, match="video"):
        flattener.visit({"type": "video"})

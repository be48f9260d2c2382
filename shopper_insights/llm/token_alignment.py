"""Alignment of the tokens that two tokenizers make of one text, and how often their tokens meet in a corpus."""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Callable
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopper_insights.llm.texts import documents, map_texts, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Stretches of text whose alignment a task remembers at a time.
REMEMBERED = 250_000
#: Token pairs with more than this fraction of all links are broadcast. There can't be more of them than this number.
FREQUENT_PAIRS = 1_000_000
#: Links are written in small row groups, as a writer holds a whole one in memory.
SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20}

#: Places that no token of either vocabulary reaches over: before a single space, before a line end, and between a letter
#: and a mark. Between two of them a stretch of text always has the same tokens.
STRETCH = re.compile(r"(?<=\S)(?= \S|\n)|(?<=[A-Za-z])(?=[.,;:!?])")


class Aligned(NamedTuple):
    """Counts of one stretch's tokens and groups, its groups as text, and its links as pairs of 32-bit ids."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def align(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]) -> Aligned:
    """Groups and links of two token lists that cover the same bytes, from the tokens' sizes in bytes.

    Offsets at which a token of both lists ends cut the lists into groups. Two tokens are linked if they share a byte,
    which they can only within a group.
    """
    a_index, b_index = dict(zip(accumulate(a_sizes), count(1))), dict(zip(accumulate(b_sizes), count(1)))
    groups, links = [], array("i")
    i = j = 0
    for end in sorted(a_index.keys() & b_index.keys()):
        past_i, past_j = a_index[end], b_index[end]
        if past_i - i == past_j - j == 1:
            groups.append(f"{a[i]}|{b[j]}")
            links.extend((a[i], b[j]))
        else:
            groups.append(",".join(map(str, a[i:past_i])) + "|" + ",".join(map(str, b[j:past_j])))
            links.extend(linked(a[i:past_i], a_sizes[i:past_i], b[j:past_j], b_sizes[j:past_j]))
        i, j = past_i, past_j
    return Aligned(len(a), len(b), len(groups), ";".join(groups), links.tobytes())


def linked(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]) -> list[int]:
    """All pairs of overlapping tokens of one group, one id after the other."""
    pairs, i, j, ahead = [], 0, 0, a_sizes[0] - b_sizes[0]
    while True:
        pairs += a[i], b[j]
        if ahead <= 0:
            i += 1
            if i == len(a):
                return pairs
            ahead += a_sizes[i]
        else:
            j += 1
            ahead -= b_sizes[j]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def aligner(byte_vocabulary: str, piece_vocabulary: str):
    """A function that aligns the two tokenizations of texts, each stretch between single spaces once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first = Tokenizer.from_file(byte_vocabulary)
    first.encode_special_tokens = True
    first.no_truncation()
    first.no_padding()
    letters = byte_letters()
    a_bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in first.get_vocab(with_added_tokens=False).items()}
    second = SentencePieceProcessor(model_file=piece_vocabulary)
    pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    seen: dict[str, Aligned | None] = {}

    def learn(new: list[str]) -> None:
        encoded = first.encode_batch_fast(new, add_special_tokens=False)
        # Pieces are made of a space and the text. A stretch without one follows a letter instead, whose piece is dropped.
        pieces = second.encode([s[1:] if s[0] == " " else "a" + s for s in new], num_threads=1)
        for text, a, b in zip(new, (e.ids for e in encoded), pieces):
            b = b if text[0] == " " else b[1:]
            one, two = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
            same = b"".join(one) == b"".join(two) == text.encode()
            seen[text] = align(a, list(map(len, one)), b, list(map(len, two))) if same else None

    def aligned(texts: list) -> list[list[Aligned]]:
        """The stretches of each text in order; none for a text without tokens."""
        parts = [STRETCH.split(" " + t.decode()) if t else [] for t in texts]
        new = list(set().union(*parts).difference(seen))
        for begin in range(0, len(new), 10_000):
            learn(new[begin : begin + 10_000])
        found = [[seen[p] for p in text] for text in parts]
        if len(seen) > REMEMBERED:
            seen.clear()
        return [[] if None in text else text for text in found]

    return aligned


FIELDS = [("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("link_a", "array<int>"), ("link_b", "array<int>")]


def align_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, carry: list[str] | tuple[str, ...] = ("doc_id",),
    report: Callable[[str], str] = str,
) -> DataFrame:
    """Each text's tokens in a byte-level vocabulary (A) and in one of pieces (B), matched by the bytes they cover.

    Both tokenize a space and the text; names of special tokens in a text are plain text. Returns the numbers of
    tokens (``n_a``, ``n_b``) and of groups, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and the ids of all pairs
    of tokens that share a byte (``link_a``, ``link_b``). ``report`` may turn the groups' text, which is several times as
    long as the text itself, into something shorter before it leaves the task.

    Null and empty texts have no tokens, nor have texts that a vocabulary doesn't give back byte for byte. Repeated
    rows are aligned once each. An empty table gives an empty result.
    """

    def make():
        aligned = aligner(byte_vocabulary, piece_vocabulary)

        def annotate(texts: list) -> tuple[None, dict]:
            rows = [list(zip(*text)) or [(), (), (), (), ()] for text in aligned(texts)]
            links = [np.frombuffer(b"".join(row[4]), np.int32) for row in rows]
            counts = {name: [sum(row[i]) for row in rows] for i, name in enumerate(("n_a", "n_b", "n_groups"))}
            groups = [report(";".join(row[3])) for row in rows]
            return None, counts | {"groups": groups, "link_a": [x[::2] for x in links], "link_b": [x[1::2] for x in links]}

        return annotate

    return map_texts(docs, make, FIELDS, carry)


def pair_counts(links: DataFrame) -> DataFrame:
    """How many links hold each pair of tokens (``a``, ``b``), and whether no other ``a`` meets that ``b`` more often."""
    counts = links.groupBy("a", "b").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    return stored(counts.withColumn("best", (F.col("count") == highest).cast("long")), "token_pairs")


def link_support(aligned: DataFrame, row: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """For each ``row`` with links: ``n_best`` (links of a B token with its most frequent partner) and ``count_sum``.

    Pairs that hold more than one ``frequent_pairs``-th of all links are few by that definition, so they are
    broadcast. The links of all others meet their counts in a shuffle, in which no pair is frequent.
    """
    links = aligned.select(row, F.explode(F.arrays_zip("link_a", "link_b")).alias("link"))
    links = links.select(row, F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b"))
    pairs = pair_counts(links)
    total = pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_frequent = F.col("count") > total // frequent_pairs
    frequent, rare = F.broadcast(pairs.where(is_frequent)), pairs.where(~is_frequent)
    sums = [F.sum(F.col("best") * F.col("n")).alias("n_best"), F.sum(F.col("count") * F.col("n")).alias("count_sum")]
    often = links.join(frequent, ["a", "b"]).withColumn("n", F.lit(1)).groupBy(row).agg(*sums)
    if rare.isEmpty():
        return often
    seldom = links.join(frequent, ["a", "b"], "left_anti").groupBy(row, "a", "b").agg(F.count("*").alias("n"))
    both = often.union(seldom.join(rare, ["a", "b"]).groupBy(row).agg(*sums))
    return both.groupBy(row).agg(*(F.sum(name).alias(name) for name in ("n_best", "count_sum")))


def sha256(groups: str) -> str:
    """Digest of a text's groups; none for a text without tokens."""
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document match between the two vocabularies, and how usual its matches are."""
    vocabularies = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    aligned = align_tokens(documents(spark, folder), *vocabularies, report=sha256)
    kept = stored(aligned.select("*", F.size("link_a").cast("long").alias("n_links"), F.monotonically_increasing_id().alias("row")), "aligned_tokens", **SMALL_ROW_GROUPS)
    support = link_support(kept, "row")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_best", "count_sum"))]
    return kept.join(support, "row", "left").select(*columns, F.col("groups").alias("groups_sha256"))

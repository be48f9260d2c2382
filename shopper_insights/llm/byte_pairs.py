"""Exact byte-pair encoding of whole texts by backtracking over longest token matches, and decoding."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.texts import documents, map_texts

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No piece crosses a space that stands before a word: the space opens the word's first piece.
WORD_BREAK = re.compile(r" (?=\S)")
#: Words whose encoding a worker remembers at a time.
REMEMBERED = 400_000


@functools.cache
def vocabulary_at(path: str) -> BytePairs:
    """The vocabulary of a file, built once per worker process."""
    return BytePairs(path)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(other)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary read from a ``tokenizers`` JSON file.

    Tokens are numbered by merge rank here (single bytes first); ``ids`` has their ids in the vocabulary.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary = data["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        letters = byte_letters()
        byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
        names = letters + ["".join(m) for m in merges]
        rank = {name: i for i, name in reversed(list(enumerate(names)))}
        self.ids = [vocabulary[name] for name in names]
        self.size = [len(name) for name in names]
        self.parts = [(i, i) for i in range(256)] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {parts: i + 256 for i, parts in reversed(list(enumerate(self.parts[256:])))}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.matcher = ahocorasick.Automaton()
        for name, i in rank.items():
            self.matcher.add_word(b"".join(byte_of[x] for x in name).decode("latin-1"), i)
        self.matcher.make_automaton()
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens") or []}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # The offset table: all tokens' bytes in one string, and where each id's bytes begin and end in it.
        text = {vocabulary[name]: b"".join(byte_of[x] for x in name) for name in rank}
        text |= {i: content.encode() for content, i in self.special.items()}
        in_order = [text.get(i, b"") for i in range(max(text) + 1)]
        self.bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in in_order])])
        self.seen: dict[str, bytes] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens side by side leaves the two apart.

        Undo their merges from the latest to the earliest. If the tokens that meet at the border would merge
        earlier than the merge just undone, that merge would have been made first.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.parts)
        while True:
            if self.merged.get((a, b), before) < before:
                answer = False
                break
            if max(a, b) < 256:
                answer = True
                break
            # Of two equal merges the left one is made first, so one as late as ``b`` itself still counts.
            if a > b:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        self.compatible[left, right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the only sequence of matches in which all neighbours fit.

        Taking the longest match each time often gives that sequence; if not, shorter matches are tried from the
        place where two neighbours don't fit.
        """
        letters = piece.decode("latin-1")
        longest = [token for _, token in self.matcher.iter_long(letters)]
        if all(map(self.fits, longest, longest[1:])):
            return [self.ids[t] for t in longest]
        matches: list[list[int]] = [[] for _ in piece]
        for end, token in self.matcher.iter(letters):
            matches[end + 1 - self.size[token]].append(token)
        chosen: list[int] = []
        at, dead = 0, set()
        options = matches[0].copy() if piece else []
        left_over = []
        while at < len(piece):
            while options:
                token = options.pop()
                end = at + self.size[token]
                if end not in dead and (not chosen or self.fits(chosen[-1], token)):
                    chosen.append(token)
                    left_over.append(options)
                    at = end
                    options = matches[at].copy() if at < len(piece) else []
                    break
            else:
                dead.add(at)
                at -= self.size[chosen.pop()]
                options = left_over.pop()
        return [self.ids[t] for t in chosen]

    def _word(self, word: str) -> bytes:
        return array("i", [i for piece in PIECES.findall(word) for i in self.encode_piece(piece.encode())]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the vocabulary's special tokens are found first."""
        out, begin = [], 0
        for match in [*self.special_pattern.finditer(text), None]:
            first, *words = WORD_BREAK.split(text[begin : match.start() if match else None])
            out.append(self._word(first))
            seen = self.seen
            if len(seen) > REMEMBERED:
                seen.clear()
            for word in set(words).difference(seen):
                seen[word] = self._word(" " + word)
            out.extend(map(seen.__getitem__, words))
            if match:
                out.append(np.int32(self.special[match.group()]).tobytes())
                begin = match.end()
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, copied out of the offset table; bytes that form no character become U+FFFD."""
        size = self.offsets[ids + 1] - self.offsets[ids]
        place = np.arange(size.sum()) + np.repeat(self.offsets[ids] - np.cumsum(size) + size, size)
        return self.bytes[place].tobytes().decode("utf-8", "replace")


def round_trip(docs: DataFrame, vocabulary: str, carry: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``ids``, the token ids of every whole text, and ``decoded``, the text decoded from them.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` JSON file that every worker can read. A null text
    counts as an empty one and has no ids. Repeated rows give equal results; ``carry`` names the input columns
    to return.
    """

    def make():
        pairs = vocabulary_at(vocabulary)

        def run(texts: list) -> tuple[None, dict]:
            ids = [pairs.encode((t or b"").decode()) for t in texts]
            size = np.cumsum([0, *map(len, ids)])
            return None, {
                "ids": pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(np.concatenate(ids))),
                "decoded": [pairs.decode(i) for i in ids],
            }

        return run

    return map_texts(docs, make, [("ids", "array<int>"), ("decoded", "string")], carry)


def document_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    coded = round_trip(documents(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

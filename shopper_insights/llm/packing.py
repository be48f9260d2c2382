"""Packing token sequences into training windows by best-fit decreasing."""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopper_insights.llm.texts import column, documents, map_texts

VOCABULARY_FILE = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
#: Text packed together in one task. Each share leaves at most a few windows partly filled.
SHARE_BYTES = 24 << 20
#: Shares are so many times smaller if the pieces bring their ids, which take more room than the text.
SMALLER_WITH_IDS = 4
#: Words whose ids a task remembers at a time.
REMEMBERED = 1_200_000


class OpenWindows:
    """Windows with room left: a segment tree over the remaining capacity finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the fullest window with room for ``size``, if there is one."""
        node = size + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it for pieces given by falling length."""
    open_windows, used = OpenWindows(capacity), 0
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        room, number = open_windows.take(size) or (capacity, used)
        used += number == used
        window[i], offset[i] = number, capacity - room
        if room > size:
            open_windows.put(room - size, number)
    return window, offset


@functools.cache
def encoder(path: str):
    """A function that turns texts into token ids, encoding each distinct word once.

    The vocabulary drops white space and merges only within words, so a text's ids are those of its words. It also
    ignores capitals, except in the names of its special tokens, which start with ``<|``.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    seen: dict[bytes, bytes] = {}

    def ids(texts: list) -> list[bytes]:
        words = [(t if b"<|" in t else t.lower()).split() for t in (t or b"" for t in texts)]
        new = list(set().union(*words).difference(seen))
        for begin in range(0, len(new), 10_000):
            part = new[begin : begin + 10_000]
            coded = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            seen.update((w, np.array(c.ids, np.uint32).tobytes()) for w, c in zip(part, coded))
        out = [b"".join(map(seen.__getitem__, w)) for w in words]
        if len(seen) > REMEMBERED:
            seen.clear()
        return out

    return ids


def pack(
    docs: DataFrame, vocabulary: str, carry: list[str] | tuple[str, ...] = ("doc_id",), capacity: int = WINDOW,
    end_id: int = END_ID, with_ids: bool = False,
) -> DataFrame:
    """Where every piece of every text lies in windows of at most ``capacity`` tokens.

    A text's tokens end with ``end_id``. Texts longer than a window are first cut into full windows; what is
    left, and every shorter text, goes by falling length into the fullest open window that has room. Returns per
    piece its ``start`` in the text's tokens, its ``length``, the CRC-32 of its ids, the text's ``doc_tokens``,
    the ``sequence_id`` of its window and its ``offset`` there; ``with_ids`` adds the ids.

    Texts are dealt into shares of about ``SHARE_BYTES`` (``with_ids``: a ``SMALLER_WITH_IDS``-th of it) by a hash of their
    id and tokens, and each share is packed by itself. A null or empty text is one piece with the end token alone. Repeated rows are packed once each. An
    empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(column("text").cast("string")).cast("double"))).first()[0] or 0
    shares = int(size * (SMALLER_WITH_IDS if with_ids else 1) // SHARE_BYTES) + 1

    def make():
        encode = encoder(vocabulary)
        end = np.uint32(end_id).tobytes()

        def cut(texts: list) -> tuple[np.ndarray, dict]:
            coded = [ids + end for ids in encode(texts)]
            pieces = [(i, at, c[at : at + 4 * capacity]) for i, c in enumerate(coded) for at in range(0, len(c), 4 * capacity)]
            parents = np.array([i for i, _, _ in pieces])
            columns = {
                "start": np.array([at // 4 for _, at, _ in pieces]),
                "length": np.array([len(p) // 4 for _, _, p in pieces]),
                "ids_crc32": np.array([zlib.crc32(p) for _, _, p in pieces]),
                "doc_tokens": np.array([len(c) // 4 for c in coded])[parents],
            }
            if with_ids:
                columns["ids"] = [np.frombuffer(p, np.int32) for _, _, p in pieces]
            return parents, columns

        return cut

    fields = [(n, "long") for n in ("start", "length", "ids_crc32", "doc_tokens")]
    pieces = map_texts(docs, make, [*fields, *[("ids", "array<int>")] * with_ids], carry)
    # With their ids, copies of a text spread over all shares.
    mix = F.xxhash64(*[column("doc_id")] * ("doc_id" in carry), "ids_crc32", "start")
    pieces = pieces.withColumn("share", F.pmod(mix, F.lit(shares)))
    order = [("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending"), *[("doc_id", "ascending")] * ("doc_id" in carry)]

    def arrange(share: pa.Table) -> pa.Table:
        # All texts are encoded by now; a worker that did so gives the memory of its words back.
        encoder.cache_clear()
        number = share["share"][0].as_py()
        # The rows stay where they are, as sorting them would copy all ids.
        rank = pc.sort_indices(share.select([name for name, _ in order]), order).to_numpy()
        window, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        window[rank], offset[rank] = best_fit(share["length"].to_numpy()[rank], capacity)
        share = share.drop_columns("share")
        return share.append_column("sequence_id", pa.array(window * shares + number)).append_column("offset", pa.array(offset))

    schema = T.StructType([*pieces.drop("share").schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.groupBy("share").applyInArrow(arrange, schema)


def document_windows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in training windows."""
    return pack(documents(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

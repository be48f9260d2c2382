"""Shared plumbing: whole texts in Arrow batches, words as NumPy arrays, tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopper_insights.session import fresh_folder
from shopper_insights.sources.tables import read_table

#: Texts are handled in groups of about this many bytes, so a worker's memory follows its longest text, not its batch.
CHUNK_BYTES = 2 << 20

WHITE_SPACE = b"\t\n\x0b\x0c\r "
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` written as Parquet (with writer ``options``) to a new folder on shared storage and read from there.

    Later steps, and retries after a lost executor, read the files instead of computing the plan again.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str):
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def chunks(lengths: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows with about ``limit`` bytes each and at least one row."""
    part = np.cumsum(lengths) // limit
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(lengths)]
    yield from ((int(a), int(b)) for a, b in zip(edges, edges[1:]) if b > a)


Annotation = Callable[[list], tuple[np.ndarray | None, dict]]


def map_texts(
    df: DataFrame,
    make: Callable[[], Annotation],
    fields: Sequence[tuple[str, str]],
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Columns computed from whole texts, beside the carried columns of the same row.

    ``make`` runs once per task and returns a function that takes a list of texts (bytes, None for a
    null text) and returns the new columns by name, with the row each value belongs to (None: one value
    for every row, in order). Carried columns travel in a struct, so none clashes with a new name.
    """
    names = [f"c{i}" for i in range(len(carry))]
    source = df.select(
        F.struct(*(column(c).alias(n) for c, n in zip(carry, names))).alias("row"),
        column(text).cast("string").alias("text"),
    )
    schema = T.StructType([source.schema["row"], *(T.StructField(n, T._parse_datatype_string(t)) for n, t in fields)])
    types = {f.name: f.type for f in to_arrow_schema(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotate = make()
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
            for a, b in chunks(lengths) if len(texts) else ():
                parents, columns = annotate(texts.slice(a, b - a).to_pylist())
                rows = batch.column(0).slice(a, b - a)
                if parents is not None:
                    rows = rows.take(pa.array(parents, pa.int64()))
                arrays = [pa.array(columns[n], types[n]) for n, _ in fields]
                yield pa.RecordBatch.from_arrays([rows, *arrays], names=["row", *(n for n, _ in fields)])

    out = source.mapInArrow(run, schema)
    return out.select(*(F.col(f"row.{n}").alias(c) for c, n in zip(carry, names)), *(F.col(n) for n, _ in fields))


def byte_set(members: bytes | range) -> np.ndarray:
    """A table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finalizer of MurmurHash3)."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64))
STEP = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """1, STEP, STEP squared and so on, as 64-bit numbers that wrap around."""
    out = np.full(max(n, 1), STEP)
    out[0] = 1
    return np.multiply.accumulate(out)


class Joined(NamedTuple):
    """Texts in one buffer, each followed by a line end; ``begin`` has their first bytes and the buffer's size."""

    data: np.ndarray
    begin: np.ndarray


def joined(texts: list, lower: bool = False) -> Joined:
    """A null text counts as an empty one."""
    filled = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join([*filled, b""]), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in filled])]).astype(np.int64)
    return Joined(LOWER[data] if lower else data, begin)


class Spans(NamedTuple):
    """Runs of bytes: the text each lies in, where it starts and ends in the buffer, and a 64-bit key of its bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def spans(source: Joined, members: np.ndarray) -> Spans:
    """Every longest run of the given bytes (which must not include the line end), such as words."""
    inside = members[source.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[0::2], edges[1::2]
    text = np.searchsorted(source.begin, start, side="right") - 1
    return Spans(text, start, end, span_keys(source.data, start, end))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key for each run of bytes; runs must not overlap. Equal bytes have equal keys."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    total = np.cumsum(size)
    place = np.arange(total[-1]) - np.repeat(total - size, size)
    taken = data[place + np.repeat(start, size)]
    return mixed(np.add.reduceat(BYTE_KEYS[taken] * powers(int(size.max()))[place], total - size) + size.astype(np.uint64))


def grams(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of ``n`` consecutive words of one text, and the position of each first word."""
    count = len(keys) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i, power in enumerate(powers(n)):
        total += keys[i : i + count] * power
    first = np.flatnonzero(text[:count] == text[n - 1 :])
    return mixed(total[first]), first


def per_text(source: Joined, text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Number (or total weight) of the values that lie in each text."""
    return np.bincount(text, weights, minlength=len(source.begin) - 1).astype(np.int64)

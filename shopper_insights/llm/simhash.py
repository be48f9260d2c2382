"""Near-duplicate texts by SimHash fingerprints, compared around the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm.components import connected
from shopper_insights.llm.texts import column, documents, map_texts, stored

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Fingerprints compared in one go; an anchor with more is split into blocks that are compared pair by pair.
BLOCK = 20_000
TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if more than half of the shingles' hashes have it."""
    tokens = (text or b"").translate(TO_LOWER).split()
    if not tokens:
        return 0
    shingles = max(len(tokens) - words + 1, 1)
    joined = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.dtype(">u8"), shingles)
    counts = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        for i in range(0, shingles, 65536)
    )
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big")


def fingerprints(docs: DataFrame, carry: list[str] | tuple[str, ...] = ("doc_id",), words: int = SHINGLE_WORDS) -> DataFrame:
    """The SimHash of every whole text as a signed 64-bit number."""

    def hashed(texts: list) -> tuple[None, dict]:
        return None, {"simhash": np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, lambda: hashed, [("simhash", "long")], carry)


#: Parity of the positions (1 to 31) of the bits set in a byte, for each of the four bytes of a 31-bit word.
SYNDROMES = np.array(
    [[np.bitwise_xor.reduce([8 * k + i + 1 for i in range(8) if b >> i & 1] or [0]) & 31 for b in range(256)] for k in range(4)],
    np.int64,
)


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of the Hamming code of length 31 within two bits of each word, with the word's position.

    The code has covering radius 1: every word has a codeword within one bit. So two words that differ in at
    most one bit share a codeword within two bits of both. The bits at positions i and j of a word with
    syndrome s lead to a codeword if i xor j is s (position 0 is no bit).
    """
    syndrome = np.bitwise_xor.reduce([SYNDROMES[k][half >> 8 * k & 255] for k in range(4)])
    bit = np.concatenate([[0], np.int64(1) << np.arange(31)])
    place, flips = [], []
    for i in range(32):
        other = syndrome ^ i
        once = np.flatnonzero(i < other) if i else np.arange(len(half))
        place.append(once)
        flips.append(bit[i] | bit[other[once]])
    place = np.concatenate(place)
    return half[place] ^ np.concatenate(flips), place


def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for every anchor near one of its halves."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for begin in range(0, len(prints), 20_000):
            part = prints[begin : begin + 20_000]
            for side in (0, 1):
                found, place = anchors(part >> 32 * side & 0x7FFFFFFF)
                yield pa.RecordBatch.from_arrays([pa.array(found | side << 31), pa.array(part[place])], names=["bucket", "simhash"])


def forest(bucket: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``most_bits`` that join everything so linked in each bucket, without listing all pairs.

    Equal buckets stand together. Each is compared with itself at distance 1, 2, 3 ... in the list; a link is
    kept only if its ends were not connected before.
    """
    n = len(prints)
    last = np.searchsorted(bucket, bucket, side="right")
    label, left, right, ahead = np.arange(n), [], [], 0
    active = np.arange(n)
    while True:
        ahead += 1
        active = active[active + ahead < last[active]]
        if not len(active):
            break
        near = active[np.bitwise_count((prints[active] ^ prints[active + ahead]).view(np.uint64)) <= most_bits]
        near = near[label[near] != label[near + ahead]]
        left.append(prints[near])
        right.append(prints[near + ahead])
        while len(near):
            one, two = label[near], label[near + ahead]
            parent = np.arange(n)
            np.minimum.at(parent, np.maximum(one, two), np.minimum(one, two))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            label = parent[label]
            near = near[label[near] != label[near + ahead]]
    return np.concatenate(left or [prints[:0]]), np.concatenate(right or [prints[:0]])


def compare(most_bits: int, block: int | None):
    """Compare the fingerprints of each bucket, which arrive in order; pass on buckets of more than ``block`` whole."""

    def rows(a, b, bucket=None) -> pa.RecordBatch:
        of = pa.nulls(len(a), pa.int64()) if bucket is None else pa.array(bucket)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), of], names=["a", "b", "bucket"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, prints, over = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            held = np.concatenate([held, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            open_from = int(np.searchsorted(held, held[-1])) if len(held) else 0
            if over is not None or open_from:
                yield from closed(held[:open_from], prints[:open_from], over)
                over = over if over is not None and len(held) and held[-1] == over else None
                held, prints = held[open_from:], prints[open_from:]
            if block and len(held) and (held[0] == over or len(held) > block):
                yield rows(prints, prints, held)
                over, held, prints = held[0], held[:0], prints[:0]
        yield from closed(held, prints, over)

    def closed(held: np.ndarray, prints: np.ndarray, over) -> Iterator[pa.RecordBatch]:
        if not len(held):
            return
        size = np.searchsorted(held, held, side="right") - np.searchsorted(held, held)
        large = (held == over) if over is not None else np.zeros(len(held), bool)
        if block:
            large |= size > block
        if large.any():
            yield rows(prints[large], prints[large], held[large])
        several = (size > 1) & ~large
        yield rows(*forest(held[several], prints[several], most_bits))

    return run


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most_bits`` (at most 3) of each other.

    If two fingerprints differ in three bits or fewer, one of their halves differs in at most one. Every
    fingerprint therefore goes to the anchors within covering radius plus one bit of either half, and only
    those at one anchor are compared. An anchor with more than ``block`` fingerprints is dealt out again in
    pairs of blocks, so no task holds a whole large group and no link is lost.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("anchors cover up to three differing bits")
    schema = "a long, b long, bucket long"
    at = prints.select("simhash").distinct().mapInArrow(replicate, "bucket long, simhash long")
    at = at.repartition("bucket").sortWithinPartitions("bucket", "simhash")
    found = stored(at.mapInArrow(compare(most_bits, block), schema), "simhash_links")
    large = found.where("bucket is not null")
    parts = large.groupBy("bucket").agg(F.ceil(F.count("*") * 2 / block).alias("parts"))
    mine, other = F.pmod(F.xxhash64("a"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = large.join(parts, "bucket").select("bucket", "a", mine.alias("mine"), other.alias("other"))
    pairs = pairs.select(F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"), "a")
    pairs = pairs.repartition("bucket").sortWithinPartitions("bucket", "a").mapInArrow(compare(most_bits, None), schema)
    return found.where("bucket is null").union(pairs).select("a", "b")


def near_duplicates(
    docs: DataFrame, carry: list[str] | tuple[str, ...] = ("doc_id",), words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Every row's fingerprint (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` it is linked to.

    Texts link if their fingerprints differ in at most ``most_bits`` bits, and components follow links over any
    number of steps. Texts without a word, null ones included, have fingerprint zero and link like any other.
    Repeated rows share a component; a row with a null ``doc_id`` belongs to one but never names it. Copies
    are compared once per distinct fingerprint. ``carry`` names the input columns to return.
    """
    ids = docs.select(*(column(c) for c in dict.fromkeys([*carry, "doc_id", "text"])))
    hashed = stored(fingerprints(ids.withColumn("node_id", F.col("doc_id")), [*carry, "node_id"], words), "simhash")
    roots = connected(near_links(hashed, most_bits))
    known = hashed.groupBy("simhash").agg(F.min("node_id").alias("least_id"))
    known = known.join(roots, F.col("simhash") == F.col("node"), "left").withColumn("root", F.coalesce("root", "simhash"))
    known = stored(known.select("simhash", "root", "least_id"), "simhash_roots")
    least = known.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = known.join(least, "root").select(F.col("simhash").alias("print"), "component_id")
    out = hashed.join(classes, F.col("simhash") == F.col("print"))
    return out.select(*(column(c) for c in carry), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, folder))

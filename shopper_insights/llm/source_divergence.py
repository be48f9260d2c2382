"""How far the wording of each source of a language lies from the other sources and from the language as a whole."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopper_insights.llm.texts import column, documents, stored

#: A term is kept if at least this many documents of its language have it.
LEAST_DOCUMENTS = 3
#: Terms listed for each source, those that set it apart most.
TOP_TERMS = 200
#: Terms and sources compared in one task, and terms that a task counts before it passes them on.
SHARE_TERMS = 20_000
BLOCK_SOURCES = 64
COUNTED_TERMS = 600_000
#: Indicator columns of one matrix product, for each source in it.
LEVELS = 16

#: Letters and all bytes beyond ASCII make up terms, A-Z in lower case; everything else becomes a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, for every (language, source) of some documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def found() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            names = [pa.repeat(pa.scalar(name, pa.string()), len(uses)) for name in (lang, source)]
            terms = pa.array(list(uses), pa.binary()).cast(pa.string())
            numbers = [pa.array(map(part.__getitem__, uses), pa.int64()) for part in (uses, docs)]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], names=["lang", "source", "term", "uses", "docs"])
        counts.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            words = text.as_py().translate(TERM_BYTES).split()
            uses.update(words)
            docs.update(set(words))
        if sum(len(uses) for uses, _ in counts.values()) > COUNTED_TERMS:
            yield from found()
    yield from found()


def weight(count, size, divide: Callable):
    """1 + floor(10^9 * (count + 1) / size), three digits at a time so that no product leaves 64 bits."""
    rest, whole = count + 1, 0
    for _ in range(3):
        whole = whole * 1000 + divide(rest * 1000, size)
        rest = rest * 1000 % size
    return whole + 1


def distance(p, q, divide: Callable):
    """Squared difference of two weights relative to the second, rounded down."""
    return divide((p - q) * (p - q), q)


def joint_distances(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For all pairs of sources, the distance of their weights summed over the terms (rows of ``counts``).

    A weight depends only on a source and on how often it uses the term, the count level. Each block of terms becomes
    a matrix with one indicator column for every (source, level) in it. The product of its transpose with itself holds
    all joint tables, that is how many terms have one level in one source and another level in the other, and each
    cell is priced once. Terms are taken by falling frequency, and a block ends before its levels become too many.
    """
    terms, sources = counts.shape
    counts = counts[np.argsort(-counts.sum(axis=1), kind="stable")]
    result = np.zeros((sources, sources), np.int64)
    at, step = 0, 16
    while at < terms:
        block = counts[at : at + step]
        codes = block * sources + np.arange(sources)
        levels, cell = np.unique(codes, return_inverse=True)
        if len(levels) > LEVELS * sources and len(block) > 1:
            step //= 2
            continue
        levels = levels[by := np.argsort(levels % sources, kind="stable")]
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        indicator = np.zeros((len(block), len(levels)), np.float32)
        indicator[np.arange(len(block))[:, None], place[cell.reshape(block.shape)]] = 1
        joint = indicator.T @ indicator
        source = levels % sources
        weights = weight(levels // sources, sizes[source], np.floor_divide)
        one, two = np.nonzero(joint)
        priced = np.zeros(joint.shape, np.int64)
        priced[one, two] = joint[one, two].astype(np.int64) * distance(weights[one], weights[two], np.floor_divide)
        first = np.searchsorted(source, np.arange(sources))
        result += np.add.reduceat(np.add.reduceat(priced, first, axis=0), first, axis=1)
        at += len(block)
        step = min(2 * step, 1 << 16)
    return result


def compare_sources(key: tuple, used: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between the sources of two blocks over one share of a language's terms."""
    lang, _, left, right = (part.as_py() for part in key)
    names, sizes = sources["source"].to_pylist(), np.maximum(sources["size"].to_numpy(), 1)
    place = {name: i for i, name in enumerate(names)}
    terms = used["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(names)), np.int64)
    counts[terms.indices.to_numpy(), [place[name] for name in used["source"].to_pylist()]] = used["uses"].to_numpy()
    unused = sources["terms"][0].as_py() - len(counts) if names else 0
    value = joint_distances(counts, sizes) + unused * joint_distances(np.zeros((1, len(names)), np.int64), sizes)
    block = sources["block"].to_numpy()
    one, two = np.nonzero((np.minimum.outer(block, block) == left) & (np.maximum.outer(block, block) == right))
    one, two = one[one != two], two[one != two]
    columns = [[lang] * len(one), [names[i] for i in one], [names[i] for i in two], value[one, two]]
    types = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "source", "item", "value"])


def integral(a, b):
    """Whole division of long columns."""
    return F.call_function("div", a, b)


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A source's weight of a term is its smoothed share of all kept terms' uses, in thousand millionths. Rows with
    ``part`` ``pair`` give for each ``source`` every other one of its language (``item``) with the distance of their
    weights, summed over all kept terms. Rows with ``part`` ``term`` give the terms that a source uses more than its
    language does, with their distance from the language, the ``top_terms`` highest of each source. ``rank`` orders
    both by falling ``value``, then by ``item``. All sums are whole numbers and exact.

    A null text, language or source counts as an empty one; repeated rows count as documents of their own; other
    columns are not read. A source without terms is compared all the same. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(column(n).cast("string"), F.lit("")).alias(n) for n in ("lang", "source", "text")))
    found = docs.mapInArrow(count_terms, "lang string, source string, term string, uses long, docs long")
    # One shuffle by term serves both the sums of each source and those of the language.
    found = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    found = found.select(
        "lang", "source", "term", "uses", F.sum("docs").over(term).alias("docs"), F.sum("uses").over(term).alias("all_uses"),
        (F.col("source") == F.min("source").over(term)).cast("long").alias("terms"),
    )
    kept = stored(found.where(F.col("docs") >= least_documents).drop("docs"), "source_terms")

    langs = kept.groupBy("lang").agg(F.sum("terms").alias("terms"), (F.sum("uses") + F.sum("terms")).alias("lang_size"))
    sources = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("uses").alias("uses")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").select("lang", "source", "lang_size", (F.coalesce("uses", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("size"))
    sources = stored(sources, "source_sizes")

    most_sources, most_terms = (
        df.groupBy("lang").agg(n.alias("n")).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
        for df, n in ((sources, F.count("*")), (kept, F.sum("terms")))
    )
    blocks, shares = most_sources // BLOCK_SOURCES + 1, most_terms // SHARE_TERMS + 1
    block = F.pmod(F.xxhash64("source"), F.lit(blocks)).alias("block")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    sides = [F.least("block", "other").cast("long").alias("left"), F.greatest("block", "other").cast("long").alias("right")]
    share = F.pmod(F.xxhash64("term"), F.lit(shares)).alias("share")
    shared = kept.groupBy("lang", share).agg(F.sum("terms").alias("terms"))
    priced = sources.join(shared, "lang", "left").select("lang", "source", "size", F.coalesce("share", F.lit(0)).alias("share"), F.coalesce("terms", F.lit(0)).alias("terms"), block, other)
    key = ["lang", "share", "left", "right"]
    pairs = (
        kept.select("lang", "source", "term", "uses", share, block, other).select(*key[:2], *sides, "source", "term", "uses").groupBy(*key)
        .cogroup(priced.select(*key[:2], *sides, "source", "size", "terms", "block").groupBy(*key))
        .applyInArrow(compare_sources, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    p, q = weight(F.col("uses"), F.col("size"), integral), weight(F.col("all_uses"), F.col("lang_size"), integral)
    apart = kept.drop("terms").join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    apart = apart.where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q"), integral).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", F.col("part"), "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).select(*columns[:5], rank)
        .union(apart.withColumn("part", F.lit("term")).select(*columns[:5], rank).where(F.col("rank") <= top_terms))
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents, and each source's own terms."""
    return audit_sources(documents(spark, folder))

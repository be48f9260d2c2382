"""Merkle-tree fingerprints of whole texts, built from SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopper_insights.llm.texts import column, documents, stored

#: Leaves of the tree: the first 24 characters of a line, then pieces of 96.
LEAVES = r"(?md)^[^\n]{1,24}\n?|[^\n]{1,96}\n?|\n"
SECTION_LINES = 8


def digest(value: Column) -> Column:
    """Ten hexadecimal digits of a 64-bit hash."""
    return F.right(F.lpad(F.lower(F.hex(F.xxhash64(value))), 16, "0"), F.lit(10))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column (not null) as ``root|sections|paragraphs|leaves``.

    A leaf is the hash of a piece of a line, a paragraph that of its leaves' hashes, a section that of up to
    ``SECTION_LINES`` paragraphs. The root is a longer hash of all sections and of the text, as the short ones below it
    collide now and then among many texts. Hashes are joined by dots; the leaves of a line end with a slash if the line
    does. Equal roots mean equal texts. Where roots differ, only branches that differ
    hold edits.
    """
    ended = lambda piece: F.concat(digest(piece), F.when(F.endswith(piece, F.lit("\n")), "/").otherwise("."))
    df = df.withColumn("_leaves", F.array_join(F.transform(F.regexp_extract_all(text, F.lit(LEAVES), F.lit(0)), ended), ""))
    df = df.withColumn("_paragraphs", F.transform(F.split("_leaves", "/"), digest))
    starts = F.sequence(F.lit(1), F.size("_paragraphs"), F.lit(SECTION_LINES))
    section = lambda start: digest(F.array_join(F.slice("_paragraphs", start, F.lit(SECTION_LINES)), "."))
    df = df.withColumn("_sections", F.array_join(F.transform(starts, section), "."))
    root = F.left(F.sha2(F.concat("_sections", F.hex(F.xxhash64(text))), 256), F.lit(32))
    parts = [root, F.col("_sections"), F.array_join("_paragraphs", "."), F.col("_leaves")]
    return df.withColumn(name, F.concat_ws("|", *parts)).drop("_leaves", "_paragraphs", "_sections")


def likeness(left: str, right: str) -> Column:
    """Shared leaves of two fingerprints, from 0 (none) to 1 (equal): twice their number over that of both texts' leaves."""
    root = lambda name: F.substring_index(name, "|", 1)
    leaves = lambda name: F.array_distinct(F.split(F.rtrim(F.substring_index(name, "|", -1), F.lit("./")), "[./]"))
    shared = 2.0 * F.size(F.array_intersect(leaves(left), leaves(right)))
    return F.when(root(left) == root(right), 1.0).otherwise(shared / (F.size(leaves(left)) + F.size(leaves(right))))


def with_changed_paragraphs(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add the numbers (from 0) of the left text's paragraphs that the right text doesn't have.

    Equal roots rule out any. Otherwise each paragraph is looked for among the right text's sorted ones by halving
    steps, so the time grows little faster than the number of paragraphs.
    """
    paragraphs = lambda fingerprint: F.split(F.split_part(fingerprint, F.lit("|"), F.lit(3)), r"\.")
    steps = F.lit([1 << n for n in range(30, -1, -1)])
    there = F.col("_there")
    past = lambda p: F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(there, at + step - 1) <= p, at + step).otherwise(at))
    missing = lambda p: F.coalesce(F.get(there, past(p) - 1) != p, F.lit(True))
    places = F.filter(F.transform("_own", lambda p, i: F.when(missing(p), i)), lambda i: i.isNotNull())
    df = df.withColumns({"_own": paragraphs(left), "_there": F.array_sort(F.array_distinct(paragraphs(right)))})
    same = F.substring_index(left, "|", 1) == F.substring_index(right, "|", 1)
    return df.withColumn(name, F.when(same, F.array().cast("array<int>")).otherwise(places)).drop("_own", "_there")


def following(ids: DataFrame) -> DataFrame:
    """``next_id`` for every distinct id by falling id; the last is followed by the first.

    Ids are dealt out by range, so that each task orders its own range. Only the ends of ranges, one row for
    each, are matched across them.
    """
    ranges = ids.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id())
    ranges = stored(ranges, "id_ranges")
    ends = ranges.groupBy("part").agg(F.max("doc_id").alias("first"))
    after = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.max("first").over(Window.partitionBy()))
    ends = ends.select("part", after.alias("after"))
    own = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranges.withColumn("own", own).join(ends, "part").select("doc_id", "n_chars", F.coalesce("own", "after").alias("next_id"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited one and of the next document's, with their likeness.

    The edited text has its last third replaced by the beginning of the next document by falling ``doc_id``. A
    null text counts as an empty one. Rows that share an id share the next document; if that id has several texts,
    the least beginning is taken. A row without an id has an empty next document. Other columns are ignored.
    """
    texts = docs.select(column("doc_id"), F.coalesce(column("text").cast("string"), F.lit("")).alias("text"))
    # Both joins read the same rows in the same layout, so Spark shuffles the texts once for both.
    texts, unnamed = texts.where("doc_id is not null"), texts.where("doc_id is null")
    sizes = texts.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n_chars"))
    asked = following(sizes).select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "n_chars")
    known = with_fingerprint(texts.join(asked, "doc_id"), "text", "next_fingerprint")
    start = F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 3).cast("int"))
    known = known.select(F.col("for_id").alias("doc_id"), F.struct(start.alias("start"), "next_fingerprint").alias("next"))
    known = known.groupBy("doc_id").agg(F.min("next").alias("next"))
    both = texts.join(known, "doc_id", "left").unionByName(unnamed, allowMissingColumns=True).withColumn("n_chars", F.char_length("text"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring(F.coalesce("next.start", F.lit("")), F.lit(1), cut))
    both = both.withColumn("edited", edited)
    both = with_fingerprint(with_fingerprint(both, "text", "fingerprint"), "edited", "edited_fingerprint")
    both = with_changed_paragraphs(both, "fingerprint", "edited_fingerprint", "edited_paragraphs")
    both = both.withColumn("other", F.coalesce("next.next_fingerprint", F.lit("")))
    return both.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "other").alias("near_next"),
        "edited_paragraphs",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text's and the next document's."""
    return compare_with_next(documents(spark, folder))

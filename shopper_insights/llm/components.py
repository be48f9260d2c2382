"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopper_insights.llm.texts import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the links (``a``, ``b``).

    Alternates two steps until the links stop changing: every node hands its larger neighbours over to the
    smallest node around it, then its smaller ones. Links end up as stars around the roots, after a number of
    steps that grows with the logarithm of the longest chain. Each step aggregates before it shuffles and is
    written to shared storage; neither links nor components pass through the driver.
    """

    def put(rows: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(rows.where("a > b").distinct(), "links")
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first())

    stars, state = put(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        larger = both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger, _ = put(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        smaller = larger.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars, new = put(smaller.union(least.select("n", "m")))
        if new == state:
            break
        state = new
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())

"""Bounded samples of labelled texts, and models fitted on them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopper_insights.llm.texts import column

#: Characters that a sample takes of one text, at most; longer texts give one stretch of this length.
SAMPLE_LENGTH = 40_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row, from the CRC-32 of its id as text."""
    return F.crc32(column(doc_id).cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, classes: list, rows: int, length: int = SAMPLE_LENGTH
) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled rows of each class, the same ones on every run.

    Of a text with more than ``length`` characters the sample has a stretch that starts at a place drawn from the
    row's id, so ``rows`` and ``length`` bound its size. The chosen ids are at most ``rows`` for each class, so they are
    broadcast and no whole text is shuffled.
    """
    known = labels.select(column("doc_id").alias("id"), column(label).alias("label")).dropna().where(F.col("label").isin(classes))
    drawn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    chosen = known.withColumn("drawn", drawn).where(F.col("drawn") <= rows).drop("drawn")
    texts = docs.select(column("doc_id").alias("id"), column("text").cast("string").alias("text")).dropna()
    texts = texts.join(F.broadcast(chosen), "id")
    spare = F.greatest(F.char_length("text") - length, F.lit(0))
    start = F.pmod(F.xxhash64("id"), spare + 1).cast("int") + 1
    return texts.select(F.when(spare == 0, F.col("text")).otherwise(F.substring("text", start, F.lit(length))).alias("text"), "label")


def fit(sample: DataFrame, train: Callable[[list, list], object]) -> object:
    """The model that ``train`` makes from the sample's texts (bytes) and labels, in one task.

    The sample is bounded, and so is the model that comes back to the driver. An empty sample is passed on as
    two empty lists.
    """

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
        return pa.table({"model": [pickle.dumps(train(rows["text"].cast(pa.large_binary()).to_pylist(), rows["label"].to_pylist()))]})

    found = sample.groupBy(F.lit(0).alias("all")).applyInArrow(lambda rows: run(rows.select(["text", "label"])), "model binary").first()
    return pickle.loads(found[0]) if found else train([], [])

"""Prepares documents for language-model training: filter, remove duplicates, cut repeated passages, pack.

Every stage takes ``(spark, docs, folder)`` and returns rows with the columns of the documents; the last returns
the pieces of training windows with their token ids. ``folder`` holds the tables, of which ``labels`` trains the
toxicity model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopper_insights.llm import packing, passages, quality_rules, simhash, toxicity
from shopper_insights.llm.samples import fold
from shopper_insights.llm.texts import documents, stored
from shopper_insights.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, which an operator carries along unchanged."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def repetition_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short or made of repeated passages, null and empty ones included; repeated rows stay."""
    return quality_rules.judge_repetition(whole_rows(docs), ["row"]).where("kept").select("row.*")


def toxicity_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic texts, by a model fitted on the labelled ones among them; null and empty texts and repeated rows stay."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = toxicity.tag_toxic(whole_rows(docs), toxicity.fit_toxicity(docs, labels), ["row"])
    return scored.where(F.col("score") < toxicity.PREDICTED_FROM).select("row.*")


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates.

    Rows are told apart by a key of their id and text, so those that share a ``doc_id`` or have none are judged by their
    texts alone. Null and empty texts form one group.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(first, "key", "left_semi")
    return rows.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def repeated_passage_cut(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that stand in another text too, except where they are kept.

    Null and empty texts stay as they are; a text that consists of such passages goes.
    """
    return passages.without_repeated_passages(docs)


def training_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, placed in training windows; a null or empty text is one end token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE), with_ids=True)


STAGES = [
    ("repetition_filter", repetition_filter),
    ("toxicity_filter", toxicity_filter),
    ("near_duplicate_filter", near_duplicate_filter),
    ("repeated_passage_cut", repeated_passage_cut),
    ("training_windows", training_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each reads what the one before has written."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs

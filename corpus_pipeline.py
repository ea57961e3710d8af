"""The corpus pipeline: from raw documents to a mix of clean, distinct ones.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the
next stage reads it. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import decontaminate, mixing, quality, secrets, simhash
from lodestar.llm.common import read, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality network predicts as good."""
    net = quality.fit_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return quality.keep_good(docs, net)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 4-word shingles, 4 differing bits."""
    return simhash.drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontaminate.drop_leaks(docs, read(spark, folder, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in texts; every document stays."""
    return secrets.redact_documents(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the passages that the mix of sources takes, as often as it takes them."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scans", redacted_documents),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs

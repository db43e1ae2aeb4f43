"""From raw documents to training sequences, in five stages.

Good texts stay, exact and near copies go, the sources are mixed to their target
weights, and what is left is packed into sequences of 4096 tokens.  Each stage's
result is written to the shared work folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextaction.llm import exact_copies, jobs, mixing, quality, similar_texts
from nextaction.llm.common import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality.good_texts(docs, jobs.quality_model(spark, folder))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_copies.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_texts.without_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return jobs.packed_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

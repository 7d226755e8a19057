"""From raw documents to training sequences: drop toxic documents, exact and near copies, mask secrets, pack.

Each stage takes what the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcatalog.llm.exact_dedup import without_exact_copies
from tagcatalog.llm.ngram_join import without_near_duplicates
from tagcatalog.llm.packing import pack_documents, vocabulary
from tagcatalog.llm.secrets import without_secrets
from tagcatalog.llm.shared import saved, table
from tagcatalog.llm.toxicity import train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic spans, judged by a model trained on the labelled ones."""
    return without_toxic(docs, train_toxicity(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near duplicates", drop_near_duplicates), ("secrets", mask_secrets),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

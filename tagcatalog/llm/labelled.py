"""Labelled training rows: a bounded sample of documents whose labels may be learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.llm.shared import texts_of


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text. A row without an id is in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents outside the held-out fold, in hash order.

    The chosen ids are few enough to broadcast. Labels other than 0 and 1 are left out.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (remainder(F.col("doc_id"), folds) != held_out))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return texts_of(docs).join(F.broadcast(chosen), "doc_id").select("text", "label")

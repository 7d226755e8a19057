"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one candidate per digest before
it meets the index; the anti-join with the index is a sort-merge join that reads the index as it lies, without a
shuffle, and the digests it did not know are appended. Texts are equal when they are the same without white space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.llm.shared import SortedTable, join_by_key, saved, table, texts_of, with_decisions
from tagcatalog.session import run_dir

#: Buckets of the index; a power of two lets batches of any smaller parallelism join it without a shuffle.
BUCKETS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


class DigestIndex(SortedTable):
    """The digests of all texts seen so far, with the document that stays for each. A new index begins as an empty table."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = BUCKETS, folder: str | None = None):
        super().__init__(spark, name, "text_sha256 string, keep_id bigint, group_size bigint", "text_sha256", buckets, folder)

    def add(self, docs: DataFrame) -> DataFrame:
        """Decides on every row of ``docs`` and adds the texts that are new to the index.

        Returns ``doc_id``, ``keep_id`` (the document that stays for this text), ``group_size`` (rows of the batch with
        this text), ``kept``, ``text_sha256``. Of equal new texts the longest original stays, then the smallest
        ``doc_id``; if the index knows the text already, its document stays and the whole group goes. A missing text is
        an empty one. Of rows that repeat both text and ``doc_id`` all are reported alike; a row without ``doc_id``
        stays only where its whole group lacks one.
        """
        digests = saved(texts_of(docs).select("doc_id", F.length("text").alias("length"),
                                              F.sha2(F.translate("text", WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256")), "digests")
        best = F.max_by("doc_id", F.struct("length", F.col("doc_id").isNotNull(), -F.col("doc_id")))
        groups = saved(digests.groupBy("text_sha256").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
        known = self.read()
        fresh = saved(groups.join(known.hint("merge"), "text_sha256", "left_anti"), "fresh")
        old = saved(groups.drop("keep_id").join(known.select("text_sha256", "keep_id").hint("merge"), "text_sha256"), "known")
        decided = fresh.withColumn("fresh", F.lit(True)).unionByName(old.withColumn("fresh", F.lit(False)))
        self.append(fresh)
        rows = join_by_key(digests, decided, "text_sha256", F.col("group_size"), digests.count())
        return rows.select("doc_id", "keep_id", "group_size", (F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own, for one use."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", folder=run_dir(spark, "text-digests"))


def decided_alone(docs: DataFrame) -> DataFrame:
    """Which row of ``docs`` stays for each text (see ``DigestIndex.add``), if no other documents count."""
    index = new_index(docs.sparkSession)
    decisions = index.add(docs)
    index.forget()
    return decisions


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each text.

    Missing texts equal empty ones. Rows that repeat both ``doc_id`` and text count once; rows without a ``doc_id`` stay.
    """
    return with_decisions(docs, decided_alone(docs))


def documents_by_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every document's text."""
    return decided_alone(table(spark, sf_dir, "documents"))

"""Secrets in documents, found through an incremental ledger of scanned texts.

Every version of a text is addressed by its digest. Only texts that no ledger entry covers for the present version of
the rules are scanned, each once however many documents hold it; the findings are then joined back to all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.llm.shared import SortedTable, join_by_key, saved, table, texts_of
from tagcatalog.llm.spans import all_of, labelled, listed, matches, number_of
from tagcatalog.session import run_dir

#: Changes whenever a rule does, so that all texts are scanned anew.
RULES_VERSION = 2
ASSIGN = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*+[:=]\\x20*+[\"']?([A-Za-z0-9+/_.=-]++)"
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "[0-9a-f]{16,}+"
#: A private key in text armour, from its first line to its last; headers such as "DEK-Info" may hold hyphens.
ARMOUR = "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]|-(?!----(?:BEGIN|END) ))++-----END [A-Z ]{0,40}PRIVATE KEY-----"
KINDS = ("assign", "access", "hex", "armour")
BASE = 3


def find_secrets(text: Column) -> list[Column]:
    """Spans of each kind. An assigned value has at least 12 characters."""
    found = [F.filter(matches(text, ASSIGN, 1), lambda x: F.length(x["part"]) >= 12), *(matches(text, p) for p in (ACCESS, HEX, ARMOUR))]
    return [labelled(rows, kind) for rows, kind in zip(found, KINDS)]


def in_order(spans: Column) -> Column:
    """By start, then by kind as listed in KINDS."""
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    keyed = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))


class SecretLedger(SortedTable):
    """Which texts were scanned under which rules, and what was found; a table bucketed by digest."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = 16, folder: str | None = None):
        super().__init__(spark, name, "blob string, found array<struct<start: int, end: int, kind: string>>, version int", "blob", buckets, folder)

    def scan(self, docs: DataFrame, version: int = RULES_VERSION) -> DataFrame:
        """One row per row of ``docs``: ``doc_id`` and ``found``, its spans (``start``, ``end``, ``kind``) in order.

        Missing texts are empty. Rows that repeat or lack a ``doc_id`` are reported each by itself.
        """
        texts = texts_of(docs).withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
        paths = saved(texts.select("doc_id", "blob"), "paths")
        blobs = saved(paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("paths")), "blobs")
        unseen = blobs.join(self.read().where(F.col("version") == version).select("blob").hint("merge"), "blob", "left_anti")
        chosen = unseen.select("blob", F.col("doc_id").alias("chosen"))
        once = texts.join(chosen.hint("shuffle_hash"), (texts["doc_id"].eqNullSafe(chosen["chosen"])) & (texts["blob"] == chosen["blob"]), "left_semi")
        found = once.select("blob", in_order(all_of(find_secrets(F.col("text")))).alias("found"), F.lit(version).alias("version"))
        self.append(found.dropDuplicates(["blob"]))
        per_blob = saved(blobs.select("blob", "paths").join(self.findings(version), "blob"), "findings")
        nothing = F.array().cast(per_blob.schema["found"].dataType)
        return join_by_key(paths, per_blob, "blob", F.col("paths"), paths.count()).select("doc_id", "blob", F.coalesce("found", nothing).alias("found"))

    def findings(self, version: int = RULES_VERSION) -> DataFrame:
        """``blob`` and ``found`` of every scanned text that holds a secret."""
        return self.read().where((F.col("version") == version) & (F.size("found") > 0)).select("blob", "found")


def masked(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans (in order of start) replaced by ``mark``."""

    def step(done: Column, now: Column) -> Column:
        between = F.substring(text, done["at"] + 1, now["start"] - done["at"])
        out = F.when(now["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], between, F.lit(mark)))
        return F.struct(F.greatest(done["at"], now["end"]).alias("at"), out.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked, and ``n_chars``, if there, counted anew for those texts.

    All rows stay, repeated ones too. Missing texts stay missing.
    """
    ledger = new_ledger(docs.sparkSession)
    ledger.scan(docs)
    findings = saved(ledger.findings(), "findings")
    ledger.forget()
    found = findings.select(F.col("blob").alias("__blob"), F.col("found").alias("__found")).hint("shuffle_hash")
    rows = docs.join(found, F.sha2(docs["text"].cast("binary"), 256) == F.col("__blob"), "left")
    text = F.when(F.col("__found").isNotNull(), masked(docs["text"], F.col("__found"))).otherwise(docs["text"])
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("__found").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        rows = rows.withColumn("n_chars", n_chars)
    return rows.select(docs.columns)


def new_ledger(spark: SparkSession) -> SecretLedger:
    """An empty ledger of its own, for one use."""
    return SecretLedger(spark, f"secret_ledger_{uuid.uuid4().hex[:12]}", folder=run_dir(spark, "secret-ledger"))


def documents_with_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    ledger = new_ledger(spark)
    found = ledger.scan(table(spark, sf_dir, "documents"))
    ledger.forget()
    base = F.filter("found", lambda x: x["kind"].isin(*KINDS[:BASE]))
    return found.select("doc_id", *(number_of("found", kind).alias(f"n_{kind}") for kind in KINDS[:BASE]),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))

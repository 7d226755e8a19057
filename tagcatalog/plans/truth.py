"""The definitive sample, study and taxon of every stored file, curated lists before LIMS.

A file's values come from the hand-kept list of files that the LIMS lacks, else from the LIMS lanelet that its name is
derived from; curated exceptions then replace single values. The catalog takes no part but for study codes: it is compared
with the result, value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.values import norm
from tagcatalog.model import SAMPLE_CODE, STUDY_CODE, STUDY_NAME, SUPPLIER_NAME, TAXON, Catalog, Sources
from tagcatalog.plans.source_manifest import catalog_study_mapping, lanelet_names, map_study_codes

# What is decided for a file, and the sample tags that may hold it in the catalog.
KINDS = {"sample": (SAMPLE_CODE, SUPPLIER_NAME), "study": (STUDY_CODE, STUDY_NAME), "taxon": (TAXON,)}
_VALUE_OF = {"sample": "sample_code", "study": "study_code", "taxon": "taxon_id"}
_COLUMNS = ("id_run", "position", "tag_index", "sample", "study", "taxon_id")


def _filled(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(""))


def stated_by_sources(cat: Catalog, src: Sources, missing: DataFrame) -> DataFrame:
    """One row per file name: run, lane, index, sample, study and taxon as LIMS or the list of missing files state them.

    A listed file replaces the LIMS lanelet of the same name. Where a source repeats a name its smallest id counts.
    """
    people = src.lims_sample.select("id_sample_tmp", F.coalesce(_filled("supplier_name"), _filled("name")).alias("sample"))
    codes = map_study_codes(src.lims_study, catalog_study_mapping(cat), name="name").select("id_study_tmp", "study")
    lims = (lanelet_names(src).join(people, "id_sample_tmp", "left").join(codes, "id_study_tmp", "left")
            .select(F.col("name").alias("filename"), F.lit(1).alias("source"), F.col("id_iseq_flowcell_tmp").alias("id"), *_COLUMNS))
    listed = missing.select("filename", F.lit(0).alias("source"), F.col("missing_id").alias("id"), "id_run", "position", "tag_index",
                            _filled("sample_code").alias("sample"), _filled("study_code").alias("study"), "taxon_id")
    first = F.min_by(F.struct(*_COLUMNS), F.struct("source", "id")).alias("r")
    return lims.unionByName(listed).where(F.col("filename").isNotNull()).groupBy("filename").agg(first).select("filename", "r.*")


def curated_values(exceptions: DataFrame) -> DataFrame:
    """One row per file name with an exception: the last value entered for each kind (``x_sample``, ``x_study``, ``x_taxon``)."""
    last = lambda kind: F.max_by(_VALUE_OF[kind], F.when((F.col("kind") == kind) & (F.col(_VALUE_OF[kind]).cast("string") != ""), F.col("exception_id")))
    return exceptions.groupBy("filename").agg(*(last(kind).alias(f"x_{kind}") for kind in KINDS))


def _conflicts(cat: Catalog, truth: DataFrame) -> DataFrame:
    """For every file name that the catalog holds, the kinds whose value no sample of such a file has, comma-joined."""
    links = (cat.file.select(F.col("id").alias("file_id"), "filename").join(cat.sample_file.select("file_id", "sample_id"), "file_id")
             .select("filename", "sample_id").distinct())
    of_tag = [(tag, kind) for kind, tags in KINDS.items() for tag in tags]
    kind = F.create_map(*(F.lit(x) for pair in of_tag for x in pair))[F.col("tag_id").cast("int")]
    held = (cat.sample_tag.where(F.col("tag_id").isin([tag for tag, _ in of_tag]))
            .select("sample_id", kind.alias("kind"), norm("value").alias("value")).join(links, "sample_id").drop("sample_id"))
    values = F.create_map(*(x for k, c in zip(KINDS, ("sample", "study", "taxon_id")) for x in (F.lit(k), norm(F.col(c).cast("string")))))
    stated = truth.select("filename", F.explode(values).alias("kind", "value")).where(F.col("value").isNotNull())
    against = (stated.join(held, ["filename", "kind", "value"], "left_anti").groupBy("filename")
               .agg(F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("_against")))
    return (cat.file.select("filename").distinct().join(against, "filename", "left")
            .select("filename", F.coalesce("_against", F.lit("")).alias("conflicts")))


def truth_set(cat: Catalog, src: Sources, exceptions: DataFrame, missing: DataFrame, storage_root: str = "/seq") -> DataFrame:
    """One row per file name: where it is stored, its definitive sample, study and taxon, and ``conflicts``.

    ``conflicts`` names the values that the catalog contradicts: no sample linked to a file of that name has them, case
    and trailing spaces aside. It is NULL if the catalog lacks the name. Exceptions for other names add nothing.
    """
    truth = (stated_by_sources(cat, src, missing).join(curated_values(exceptions), "filename", "left")
             .withColumn("sample", F.coalesce("x_sample", "sample")).withColumn("study", F.coalesce("x_study", "study"))
             .withColumn("taxon_id", F.coalesce("x_taxon", "taxon_id")).drop("x_sample", "x_study", "x_taxon"))
    path = F.concat_ws("/", F.lit(storage_root), F.col("id_run").cast("string"), "filename")
    return (truth.join(_conflicts(cat, truth), "filename", "left")
            .select("filename", "id_run", "position", "tag_index", F.when(F.col("id_run").isNotNull(), path).alias("stored_path"),
                    "sample", "study", "taxon_id", "conflicts"))

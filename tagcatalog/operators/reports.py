"""Aggregations and reports over the catalog and the extracts."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.values import as_int
from tagcatalog.model import (
    COMMON_NAME, LIMS_SAMPLE_ID, MANUAL_QC, RUN_ACCESSION, SAMPLE_ACCESSION, STUDY_CODE, TAXON, TOTAL_READS, Catalog,
)
from tagcatalog.operators.views import smallest, tag_values


def count_by_tag_value(cat: Catalog, entity: str = "sample", tag_id: int = TAXON,
                       label_tag: Optional[int] = COMMON_NAME) -> DataFrame:
    """Entities per distinct value of a tag, largest first; an entity with two values counts in both.

    ``name`` is the smallest value of ``label_tag`` among the group's entities.
    """
    id_col = f"{entity}_id"
    ents = cat.entity_table(entity).select(F.col("id").alias(id_col))
    vals = (cat.tag_table(entity).where(F.col("tag_id") == tag_id)
            .select(F.col("entity_id").alias(id_col), "value").distinct()
            .join(ents, id_col, "left_semi"))
    if label_tag is not None:
        labels = tag_values(cat, entity, {"label": label_tag}, keep_untagged=False)
        vals = vals.join(labels, id_col, "left")
    else:
        vals = vals.withColumn("label", F.lit(None).cast("string"))
    return (vals.groupBy("value").agg(F.count_distinct(id_col).alias("samples"), F.min("label").alias("name"))
            .orderBy(F.col("samples").desc(), F.col("value").asc()))


def concat_tag_values(cat: Catalog, entity: str, tag_ids: Sequence[int], separator: str = ",",
                      distinct: bool = True) -> DataFrame:
    """Per entity, its values across the tags, sorted and joined; NULL when it has none."""
    id_col = f"{entity}_id"
    d = "DISTINCT " if distinct else ""
    agg = F.expr(f"listagg({d}value, '{separator}') WITHIN GROUP (ORDER BY value)").alias("values")
    vals = (cat.tag_table(entity).where(F.col("tag_id").isin(list(tag_ids)))
            .groupBy(F.col("entity_id").alias(id_col)).agg(agg))
    return cat.entity_table(entity).select(F.col("id").alias(id_col)).join(vals, id_col, "left")


def tag_usage_stats(cat: Catalog) -> DataFrame:
    """Per dictionary tag and entity kind: rows, distinct entities and distinct non-NULL values.

    Unused tags appear with zeros; the two entity kinds are generated from the dictionary rows. Values are told apart
    by their digests, so that whole stored documents are not shuffled.
    """
    parts = []
    for entity in ("file", "sample"):
        parts.append(cat.tag_table(entity).groupBy("tag_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("entity_id").alias("entities"),
            F.count_distinct(F.sha2("value", 256)).alias("values")).withColumn("entity", F.lit(entity)))
    stats = parts[0].unionByName(parts[1])
    grid = cat.tags.select(F.col("id").alias("tag_id"), "name", F.explode(F.array(F.lit("file"), F.lit("sample"))).alias("entity"))
    return (grid.join(stats, ["tag_id", "entity"], "left")
            .select("tag_id", "name", "entity",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "entities", "values")]))


def value_counts(df: DataFrame, column: str, k: Optional[int] = None, count_col: str = "rows") -> DataFrame:
    """Frequencies of a column's exact values, NULL as its own group; the top k when given."""
    out = (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias(count_col))
           .orderBy(F.col(count_col).desc(), F.col("value").asc_nulls_last()))
    return out.limit(k) if k is not None else out


def missing_by_group(df: DataFrame, column: str, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Rows with a NULL ``column`` counted per group; groups with a NULL key are dropped."""
    return (df.where(F.col(column).isNull()).dropna(subset=list(keys))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)))


def key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows against distinct keys; keys with a NULL part are reported apart.

    One grouped count per key (combined map-side), then a single global aggregate over the groups.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("complete", complete)
    return per_key.agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("complete")).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~F.col("complete"), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("complete") & (F.col("n") > 1)).alias("duplicated_keys"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rows", "distinct_keys", "null_keys", "duplicated_keys")])


def study_overview(cat: Catalog) -> DataFrame:
    """Per study code (smallest code of each sample; NULL its own group): samples, linked files,
    how many of those files passed QC, and the sum of the files' read counts, for release planning."""
    samples = (cat.sample_tag.groupBy("sample_id").agg(smallest(STUDY_CODE).alias("study")))
    files = cat.file.select(F.col("id").alias("file_id"))
    fvals = (cat.file_tag.where(F.col("tag_id").isin([MANUAL_QC, TOTAL_READS]))
             .groupBy("file_id").agg(
                 F.coalesce(F.bool_or((F.col("tag_id") == MANUAL_QC) & (F.col("value") == "1")), F.lit(False)).alias("qc_ok"),
                 F.min(F.when(F.col("tag_id") == TOTAL_READS, as_int("value"))).alias("reads")))
    study_files = (samples.join(cat.sample_file.select("sample_id", "file_id"), "sample_id", "inner")
                   .join(files, "file_id", "left_semi")
                   .select("study", "file_id").distinct()
                   .join(fvals, "file_id", "left"))
    per_files = study_files.groupBy("study").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(F.col("qc_ok"), F.lit(False))).alias("qc_passed"),
        F.sum("reads").alias("reads"))
    per_samples = samples.groupBy("study").agg(F.count(F.lit(1)).alias("samples"))
    return (per_samples.join(per_files, per_samples["study"].eqNullSafe(per_files["study"]), "left")
            .select(per_samples["study"],
                    F.col("samples").cast("bigint").alias("samples"),
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("qc_passed", F.lit(0)).cast("bigint").alias("qc_passed"),
                    F.col("reads").cast("bigint").alias("reads")))


def sequencing_progress(cat: Catalog, flowcells_with_run: DataFrame, lims_sample: DataFrame, lane_metrics: DataFrame) -> DataFrame:
    """Per LIMS study and sample: lanelets, how many were sequenced (their run is complete at their position) and
    passed or failed quality control, and the stored files of the sample, to see what a study still waits for.

    A row without study or sample is its own group. Stored files belong to the sample, whatever the study.
    """
    complete = (lane_metrics.where(F.col("run_complete").isNotNull()).select("id_run", "position").distinct()
                .withColumn("sequenced", F.lit(True)))
    done, qc = F.col("sequenced"), F.col("manual_qc")
    pairs = (flowcells_with_run.join(complete, ["id_run", "position"], "left").groupBy("id_study_tmp", "id_sample_tmp")
             .agg(F.count(F.lit(1)).alias("lanelets"), F.count_if(done).alias("sequenced"),
                  F.count_if(done & (qc == 1)).alias("qc_passed"), F.count_if(done & (qc == 0)).alias("qc_failed")))
    names = lims_sample.groupBy("id_sample_tmp").agg(F.min("id_sample_lims").alias("id_sample_lims"))
    stored = (cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).select("sample_id", F.col("value").alias("id_sample_lims"))
              .join(cat.sample_file.select("sample_id", "file_id"), "sample_id")
              .join(cat.file.select(F.col("id").alias("file_id")), "file_id", "left_semi")
              .groupBy("id_sample_lims").agg(F.count_distinct("file_id").alias("stored_files")))
    return (pairs.join(names, "id_sample_tmp", "left").join(stored, "id_sample_lims", "left")
            .select("id_study_tmp", "id_sample_tmp", "id_sample_lims", "lanelets", "sequenced", "qc_passed", "qc_failed",
                    F.coalesce("stored_files", F.lit(0)).cast("bigint").alias("stored_files")))


def accession_coverage(cat: Catalog) -> DataFrame:
    """Per study code (smallest code of each sample; NULL its own group): samples and how many hold an
    archive sample accession, linked files and how many hold a run accession, for submission tracking.

    Each tag table is reduced to one row per entity in one grouped pass before anything is joined.
    """
    samples = (cat.sample_tag.where(F.col("tag_id").isin(STUDY_CODE, SAMPLE_ACCESSION)).groupBy("sample_id")
               .agg(smallest(STUDY_CODE).alias("study"),
                    F.bool_or(F.col("tag_id") == SAMPLE_ACCESSION).alias("has_acc")))
    everyone = cat.sample_tag.select("sample_id").distinct()
    samples = everyone.join(samples, "sample_id", "left")
    run_acc = cat.file_tag.where(F.col("tag_id") == RUN_ACCESSION).select("file_id").distinct().withColumn("has_run", F.lit(True))
    files = (samples.select("sample_id", "study").join(cat.sample_file.select("sample_id", "file_id"), "sample_id", "inner")
             .join(cat.file.select(F.col("id").alias("file_id")), "file_id", "left_semi")
             .select("study", "file_id").distinct()
             .join(run_acc, "file_id", "left"))
    per_files = files.groupBy("study").agg(F.count(F.lit(1)).alias("files"),
                                           F.count_if(F.coalesce("has_run", F.lit(False))).alias("files_with_run_accession"))
    per_samples = samples.groupBy("study").agg(F.count(F.lit(1)).alias("samples"),
                                               F.count_if(F.coalesce("has_acc", F.lit(False))).alias("samples_with_accession"))
    return (per_samples.join(per_files, per_samples["study"].eqNullSafe(per_files["study"]), "left")
            .select(per_samples["study"], F.col("samples").cast("bigint").alias("samples"),
                    F.col("samples_with_accession").cast("bigint").alias("samples_with_accession"),
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("files_with_run_accession", F.lit(0)).cast("bigint").alias("files_with_run_accession")))

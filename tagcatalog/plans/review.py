"""Reviews for the people who curate the catalog: which exceptions are still needed, which values are outdated, what a
release still lacks, and why the catalog's release differs from the one that the sources call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcatalog.functions.naming import valid_study_code
from tagcatalog.functions.values import norm
from tagcatalog.model import (
    LIBRARY_ID, MANUAL_EDIT_SCHEMA, RUN_ACCESSION, SAMPLE_ACCESSION, STORAGE_SEQ, TAXON, Catalog, Sources,
)
from tagcatalog.operators.enrich import AVU_TO_FILE_TAG, listing_to_tags, mapping_frame
from tagcatalog.plans.manifest import RELEASE_STAGES, ReleaseConfig, release_links, trace_exclusions
from tagcatalog.plans.source_manifest import lanelet_names
from tagcatalog.plans.truth import stated_by_sources, truth_set
from tagcatalog.sources.listing import latest_listed_files


def review_exceptions(cat: Catalog, src: Sources, exceptions: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per curated exception: its ``status`` and ``source_value``, what the sources alone say about the file.

    The first status that applies: 'invalid' (unknown kind or no value), 'replaced' (a later exception of the same kind
    and file has a value), 'unmatched' (no source knows the file), 'redundant' (the sources say the same, case and
    trailing spaces aside), 'needed'. Dropping all others leaves the definitive values as they are.
    """
    kind, own = F.col("kind"), {"study": "study_code", "taxon": "taxon_id", "sample": "sample_code"}
    pick = lambda columns: F.coalesce(*(F.when(kind == k, F.col(c).cast("string")) for k, c in columns.items()))
    rows = exceptions.withColumn("_value", F.nullif(pick(own), F.lit("")))
    last = F.max(F.when(F.col("_value").isNotNull(), F.col("exception_id"))).over(Window.partitionBy("kind", "filename"))
    stated = stated_by_sources(cat, src, missing).select("filename", "study", F.col("taxon_id").alias("taxon"), "sample", F.lit(True).alias("_known"))
    rows = (rows.withColumn("_last", last).join(stated, "filename", "left")
            .withColumn("source_value", pick({k: k for k in own})))
    status = (F.when(F.col("_value").isNull(), "invalid").when(F.col("_last") > F.col("exception_id"), "replaced")
              .when(F.col("_known").isNull(), "unmatched").when(norm("_value") == norm("source_value"), "redundant").otherwise("needed"))
    return rows.select("exception_id", "kind", "filename", status.alias("status"), "source_value")


# Tags that other sources than the listing write as well: the storage flag, run accessions and library ids.
NOT_COMPARED = (STORAGE_SEQ, RUN_ACCESSION, LIBRARY_ID)


def outdated_values(cat: Catalog, listing: DataFrame) -> DataFrame:
    """What would bring outdated file tags up to date: ``action`` ('delete' or 'insert'), file_id, tag_id, value.

    A tag is outdated if the latest listing of the file states a value for it and the catalog holds one that the listing
    does not state. After all edits it holds exactly the listed values. Values are compared in their normal form and
    given in their smallest spelling. If several samples list a file, the latest fetch counts.
    """
    paths = cat.file.where(F.col("storage") == STORAGE_SEQ).select(F.col("id").alias("file_id"), "full_path")
    latest = (latest_listed_files(listing).join(paths.select("full_path").distinct(), "full_path", "left_semi").groupBy("full_path")
              .agg(F.max_by(F.struct("id_sample_lims", "size", "avus"), F.struct("fetched_at", "fetch_id")).alias("f")).select("full_path", "f.*"))
    compared = ~F.col("tag_id").isin(*NOT_COMPARED)
    stated = (listing_to_tags(latest, mapping_frame(listing.sparkSession, AVU_TO_FILE_TAG)).where(compared)
              .join(paths, F.col("entity_key") == F.col("full_path")).select("file_id", "tag_id", "value", F.lit(True).alias("listed")))
    known = stated.select("file_id", "tag_id").distinct()
    held = (cat.file_tag.where(F.col("tag_id").isin([*AVU_TO_FILE_TAG.values(), 8]) & compared & F.col("value").isNotNull())
            .join(known, ["file_id", "tag_id"], "left_semi").select("file_id", "tag_id", "value", F.lit(False).alias("listed")))
    values = (stated.unionByName(held).groupBy("file_id", "tag_id", norm("value").alias("_n"))
              .agg(F.min(F.when(F.col("listed"), F.col("value"))).alias("new"), F.min(F.when(~F.col("listed"), F.col("value"))).alias("old")))
    outdated = F.bool_or(F.col("new").isNull()).over(Window.partitionBy("file_id", "tag_id"))
    return (values.withColumn("_outdated", outdated).where("_outdated and (new is null or old is null)")
            .select(F.when(F.col("new").isNull(), "delete").otherwise("insert").alias("action"), "file_id", "tag_id", F.coalesce("old", "new").alias("value")))


def as_manual_edits(changes: DataFrame, at: str, editor: str, reason: str) -> DataFrame:
    """Changes of file tags in the form in which manual edits are kept, ready to be reviewed and applied."""
    value = lambda action: F.when(F.col("action") == action, F.col("value"))
    columns = {"edit_id": F.xxhash64("action", "file_id", "tag_id", "value"), "edited_at": F.lit(at), "editor": F.lit(editor),
               "table_name": F.lit("file_tag"), "action": F.col("action"), "sample_id": F.lit(None), "file_id": F.col("file_id"),
               "tag_id": F.col("tag_id"), "old_value": value("delete"), "new_value": value("insert"), "reason": F.lit(reason)}
    return changes.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in MANUAL_EDIT_SCHEMA))


def _blank(column: str):
    return F.coalesce(~F.col(column).rlike(r"[^\x20\x09-\x0D]"), F.lit(True))


def release_problems(cat: Catalog, archive: DataFrame, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """What each row of the release manifest still lacks: sample_id, file_id, ``problem``, stored_path.

    'no_sample', 'no_study', 'no_qc' and 'no_qc_date' name blank columns, 'invalid_study' a code without four leading
    digits, 'no_sample_accession' a sample without one. A file without run accession is 'not_archived', 'not_accessioned'
    (archived without one) or 'not_copied' (the archive has one). 'duplicate_lane' and 'several_samples' mark lanes and
    files that the manifest holds more than once.
    """
    rows = release_links(cat, cfg).dropDuplicates(["sample_id", "file_id"])
    accessions = (cat.sample_tag.where((F.col("tag_id") == SAMPLE_ACCESSION) & ~_blank("value")).select("sample_id").distinct()
                  .withColumn("_accession", F.lit(True)))
    archived = (archive.where(F.col("file_name").isNotNull()).groupBy(F.substring_index("file_name", ".", 1).alias("_base"))
                .agg(F.bool_or(~_blank("ebi_run_acc")).alias("_accessioned")))
    rows = (rows.withColumn("_base", F.substring_index("filename", ".", 1)).join(accessions, "sample_id", "left").join(archived, "_base", "left"))
    files_of_lane = rows.groupBy("lane").agg((F.min("file_id") != F.max("file_id")).alias("_lane_twice"))
    samples_of_file = rows.groupBy("file_id").agg((F.min("sample_id") != F.max("sample_id")).alias("_shared"))
    rows = rows.join(files_of_lane, "lane").join(samples_of_file, "file_id")
    missing_run = F.when(F.col("_accessioned").isNull(), "not_archived").when(F.col("_accessioned"), "not_copied").otherwise("not_accessioned")
    problems = F.array(
        F.when(_blank("sample"), "no_sample"), F.when(_blank("study"), "no_study"), F.when(_blank("manual_qc"), "no_qc"),
        F.when(_blank("qc_complete"), "no_qc_date"), F.when(~_blank("study") & ~valid_study_code("study"), "invalid_study"),
        F.when(F.col("_accession").isNull(), "no_sample_accession"), F.when(_blank("ebi_run_acc"), missing_run),
        F.when(F.col("_lane_twice"), "duplicate_lane"), F.when(F.col("_shared"), "several_samples"))
    return rows.select("sample_id", "file_id", F.explode(F.array_compact(problems)).alias("problem"), "stored_path")


def manifest_discrepancies(cat: Catalog, src: Sources, exceptions: DataFrame, missing: DataFrame, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """File names that only one of two manifests holds, and why: the catalog's release manifest ('catalog_only'), and the
    one that the definitive values call for ('source_only').

    A file belongs in the second if its taxon is wanted, its study has a valid code, it is no control and its lanelet
    passed QC (files that the LIMS lacks do); ``reason`` is the first of these tests that a 'catalog_only' name fails, or
    'unknown'. A 'source_only' name is 'unregistered', 'unlinked', of another 'taxon' in the catalog, or dropped by a
    release stage: the latest one, if its links end at several.
    """
    taxa = [int(t) for t in cfg.taxa]
    ours = release_links(cat, cfg).select("filename").distinct().withColumn("_ours", F.lit(True))
    listed = missing.select("filename", F.lit(0).alias("source"), F.col("missing_id").alias("id"), F.lit(True).alias("qc"))
    lims = lanelet_names(src).select(F.col("name").alias("filename"), F.lit(1).alias("source"), F.col("id_iseq_flowcell_tmp").alias("id"),
                                     F.coalesce(F.col("manual_qc") == 1, F.lit(False)).alias("qc"))
    qc = lims.unionByName(listed).groupBy("filename").agg(F.min_by("qc", F.struct("source", "id")).alias("_qc"))
    control = F.coalesce(F.col("sample").startswith("C") | (F.col("sample") == "control"), F.lit(False))
    failed = (F.when(~F.coalesce(F.col("taxon_id").isin(taxa), F.lit(False)), "taxon").when(~valid_study_code("study"), "study")
              .when(control, "control").when(~F.col("_qc"), "qc"))
    theirs = truth_set(cat, src, exceptions, missing).join(qc, "filename").select("filename", failed.alias("_failed"), F.lit(True).alias("_known"))
    both = theirs.join(ours, "filename", "full_outer").withColumn("_theirs", F.col("_known").isNotNull() & F.col("_failed").isNull())
    apart = both.where(F.col("_theirs") != F.col("_ours").isNotNull())

    links = cat.sample_file.join(cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi").select("sample_id", "file_id")
    wanted = cat.sample_tag.where((F.col("tag_id") == TAXON) & F.col("value").isin(list(cfg.taxa))).select("sample_id").distinct().withColumn("_taxon", F.lit(True))
    place = F.create_map(*(F.lit(x) for i, stage in enumerate(RELEASE_STAGES) for x in (stage, i)))
    dropped = trace_exclusions(cat, cfg).select("sample_id", "file_id", place[F.col("dropped_at")].alias("_stage"))
    per_name = (cat.file.select(F.col("id").alias("file_id"), "filename").join(apart.where("_theirs").select("filename"), "filename", "left_semi")
                .join(links, "file_id", "left").join(wanted, "sample_id", "left").join(dropped, ["sample_id", "file_id"], "left").groupBy("filename")
                .agg(F.max("sample_id").alias("_linked"), F.bool_or("_taxon").alias("_of_taxon"), F.max("_stage").alias("_stage"), F.lit(True).alias("_registered")))
    reason = (F.when(F.col("_registered").isNull(), "unregistered").when(F.col("_linked").isNull(), "unlinked").when(F.col("_of_taxon").isNull(), "taxon")
              .otherwise(F.get(F.array(*map(F.lit, RELEASE_STAGES)), F.col("_stage"))))
    return apart.join(per_name, "filename", "left").select(
        "filename", F.when(F.col("_theirs"), "source_only").otherwise("catalog_only").alias("side"),
        F.when(F.col("_theirs"), reason).otherwise(F.coalesce("_failed", F.lit("unknown"))).alias("reason"))

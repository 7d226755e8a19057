"""The release manifest built straight from the sources, independently of the catalog.

Stages, each a DataFrame transform chained with ``DataFrame.transform``:

1. ``lanelet_facts``: LIMS flowcell rows joined to sample, study, run and lane metrics; QC-passed
   rows of one sponsor and the wanted taxa (or rescued by a taxon exception).
2. ``derive_filename``: the stored file name from run, lane, index and taxon.
3. ``map_study_codes``: the curated study code, falling back to the LIMS study name.
4. ``apply_exceptions``: curated overrides of study, taxon and sample by file name.
5. ``append_missing``: hand-listed files the LIMS lacks.
6. ``join_archive``: archive accessions and sizes.
7. ``finalize_manifest``: drop excluded studies, zero reads and controls; derive paths; sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.naming import DEFAULT_RULES, NamingRules, archive_name, basename, lanelet_filename, valid_study_code
from tagcatalog.functions.values import as_int
from tagcatalog.model import LIMS_STUDY_ID, STUDY_CODE, Catalog, Sources
from tagcatalog.operators.enrich import attach_run
from tagcatalog.sources.listing import avu_value, latest_listed_files

SOURCE_COLUMNS = (
    "path", "study", "sample", "lane", "reads", "paired", "stored_path", "lab_sample_id", "taxon_id", "study_lims",
    "study_name", "id_run", "position", "tag_index", "qc_complete", "manual_qc", "description", "instrument_name",
    "instrument_model", "forward_read_length", "requested_insert_size_from", "requested_insert_size_to",
    "human_percent_mapped", "archived_filename", "archived_bytes", "ebi_run_acc",
)


@dataclass(frozen=True)
class SourceConfig:
    """Parameters of the source-built manifest."""

    sponsor: str = "venn"
    taxa: Sequence[int] = (5833, 36329)
    allowed_miseq_runs: Sequence[int] = ()
    input_dir: str = "/data/in/"
    storage_root: str = "/seq"
    excluded_studies: Sequence[str] = ()
    control_names: Sequence[str] = ("control",)
    rules: NamingRules = field(default_factory=lambda: DEFAULT_RULES)


def lanelet_facts(src: Sources, cfg: SourceConfig = SourceConfig(), rescued: Optional[DataFrame] = None) -> DataFrame:
    """One row per QC-passed flowcell row of the sponsor's studies and the wanted taxa.

    MiSeq runs are dropped unless listed. A row outside the wanted taxa is kept when a taxon
    exception to a wanted taxon names its lanelet (run, position, index; NULL index matching NULL).
    A NULL taxon becomes -1.
    """
    fc = attach_run(src.lims_flowcell, src.lane_metrics)
    sample = src.lims_sample.select("id_sample_tmp", "id_sample_lims", F.col("name").alias("sample_name"),
                                    "supplier_name", "lab_sample_id", "taxon_id")
    study = src.lims_study.select("id_study_tmp", "id_study_lims", F.col("name").alias("study_name"), "faculty_sponsor")
    lm = (src.lane_metrics.groupBy("id_run", "position")
          .agg(F.min("instrument_name").alias("instrument_name"), F.min("instrument_model").alias("instrument_model"),
               F.min("paired_read").alias("paired_read"), F.min("qc_complete").alias("qc_complete")))
    df = (fc.where(F.col("manual_qc") == 1)
          .join(sample, "id_sample_tmp", "inner")
          .join(study.where(F.coalesce(F.lower("faculty_sponsor").contains(cfg.sponsor.lower()), F.lit(False))),
                "id_study_tmp", "inner")
          .join(lm, ["id_run", "position"], "inner"))
    miseq = F.coalesce(F.lower("instrument_model").contains("miseq"), F.lit(False))
    if cfg.allowed_miseq_runs:
        miseq = miseq & ~F.col("id_run").isin([int(r) for r in cfg.allowed_miseq_runs])
    df = df.where(~miseq)
    wanted = F.coalesce(F.col("taxon_id").isin([int(t) for t in cfg.taxa]), F.lit(False))
    if rescued is not None:
        r = rescued.where(F.col("taxon_id").isin([int(t) for t in cfg.taxa]))
        r = r.select(F.col("id_run").alias("_r"), F.col("position").alias("_p"), F.col("tag_index").alias("_i")).distinct()
        r = r.withColumn("_rescued", F.lit(True))
        df = df.join(r, (df["id_run"] == r["_r"]) & (df["position"] == r["_p"]) & df["tag_index"].eqNullSafe(r["_i"]), "left")
        wanted = wanted | F.coalesce(F.col("_rescued"), F.lit(False))
        df = df.where(wanted).drop("_r", "_p", "_i", "_rescued")
    else:
        df = df.where(wanted)
    return df.withColumn("taxon_id", F.coalesce("taxon_id", F.lit(-1).cast("bigint")))


def derive_filename(df: DataFrame, rules: NamingRules = DEFAULT_RULES, column: str = "name") -> DataFrame:
    """Add the lanelet's stored file name (uses the taxon as it stands before any exception)."""
    return df.withColumn(column, lanelet_filename("id_run", "position", "tag_index", "taxon_id", rules))


def lanelet_names(src: Sources, rules: NamingRules = DEFAULT_RULES) -> DataFrame:
    """Every flowcell row whose run is known with its derived name: id_iseq_flowcell_tmp, id_run, name."""
    fc = attach_run(src.lims_flowcell, src.lane_metrics).where(F.col("id_run").isNotNull())
    fc = fc.join(src.lims_sample.select("id_sample_tmp", "taxon_id"), "id_sample_tmp", "left")
    return derive_filename(fc, rules)


def map_study_codes(df: DataFrame, mapping: Optional[DataFrame], study_id: str = "id_study_lims",
                    name: str = "study_name") -> DataFrame:
    """Add ``study``: the curated code for the LIMS study id, else the study name ('' counts as NULL).

    ``mapping`` has lims_study_id and study_code; it is one row per study, so the
    join is on the study id, never on names.
    """
    fallback = F.nullif(F.col(name), F.lit(""))
    if mapping is None:
        return df.withColumn("study", fallback)
    m = (mapping.groupBy(F.col("lims_study_id").alias(study_id))
         .agg(F.min(F.nullif(F.col("study_code"), F.lit(""))).alias("_code")))
    return df.join(m, study_id, "left").withColumn("study", F.coalesce("_code", fallback)).drop("_code")


def apply_exceptions(df: DataFrame, cfg: SourceConfig, study_exc: Optional[DataFrame] = None,
                     taxon_exc: Optional[DataFrame] = None, sample_exc: Optional[DataFrame] = None) -> DataFrame:
    """Curated overrides by file name; runs after naming, so names use the uncorrected taxon.

    Study and taxon exceptions replace the values; files reassigned to a taxon outside the wanted
    ones are dropped. The sample is the sample exception, else the supplier name, else the LIMS name.
    """
    out = df
    if study_exc is not None:
        s = study_exc.groupBy(F.col("stored_name").alias("name")).agg(F.min("study_code").alias("_study"))
        out = out.join(s, "name", "left").withColumn("study", F.coalesce("_study", "study")).drop("_study")
    if taxon_exc is not None:
        t = taxon_exc.groupBy(F.col("stored_name").alias("name")).agg(F.min("taxon_id").alias("_taxon"))
        out = (out.join(t, "name", "left").withColumn("taxon_id", F.coalesce(F.col("_taxon").cast("bigint"), F.col("taxon_id")))
               .where(F.col("_taxon").isNull() | F.col("_taxon").isin([int(x) for x in cfg.taxa])).drop("_taxon"))
    sample = F.coalesce(F.nullif(F.trim(F.col("supplier_name")), F.lit("")), F.col("sample_name"))
    if sample_exc is not None:
        e = sample_exc.groupBy(F.col("stored_name").alias("name")).agg(F.min("sample_id").alias("_sample"))
        out = out.join(e, "name", "left")
        sample = F.coalesce(F.col("_sample"), sample)
        return out.withColumn("sample", sample).drop("_sample")
    return out.withColumn("sample", sample)


def append_missing(df: DataFrame, missing: DataFrame, taxa: Sequence[int]) -> DataFrame:
    """Add hand-listed files of the wanted taxa that the LIMS lacks, without de-duplicating."""
    m = (missing.where(F.col("taxon_id").isin([int(t) for t in taxa]))
         .withColumnRenamed("stored_name", "name").withColumnRenamed("sample_id", "sample")
         .withColumnRenamed("study_code", "study"))
    return df.unionByName(m, allowMissingColumns=True)


def split_valid_studies(df: DataFrame, code: str = "study") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with a valid study code (four leading digits), the invalid rows, and rows per invalid code."""
    ok = valid_study_code(code)
    valid = df.where(ok)
    invalid = df.where(~ok)
    counts = invalid.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return valid, invalid, counts


def study_code_counts(df: DataFrame, code: str = "study") -> DataFrame:
    """Rows per invalid study code (NULL its own group), plus one '*valid*' row counting valid rows."""
    ok = valid_study_code(code)
    keyed = df.select(F.when(ok, F.lit("*valid*")).otherwise(F.col(code)).alias("code"))
    return keyed.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))


def join_archive(df: DataFrame, archive: DataFrame, by: str = "name", rules: NamingRules = DEFAULT_RULES,
                 name: str = "name") -> DataFrame:
    """Left join of lanelets to archive rows on a derived key; several matches give several rows.

    ``by="name"``: the archive name (``.bam`` became ``.srf`` for early runs) equals file_name.
    ``by="basename"``: the text before the first dot agrees on both sides.
    """
    a = archive.select("sub_id", "file_name", "bytes", "ebi_run_acc", "ebi_sample_acc")
    if by == "name":
        left = df.withColumn("_key", archive_name(name, "id_run", rules))
        right = a.withColumn("_key", F.col("file_name"))
    elif by == "basename":
        left = df.withColumn("_key", basename(name))
        right = a.withColumn("_key", basename("file_name"))
    else:
        raise ValueError("by must be 'name' or 'basename'")
    return left.join(right, "_key", "left").drop("_key")


def listed_reads(listing: DataFrame) -> DataFrame:
    """Read counts of stored files by file name, from each sample's latest listing: name, reads."""
    files = latest_listed_files(listing)
    return (files.select(F.col("data_object").alias("name"), as_int(avu_value("avus", "total_reads")).alias("reads"))
            .groupBy("name").agg(F.min("reads").alias("reads")))


def finalize_manifest(df: DataFrame, cfg: SourceConfig = SourceConfig()) -> DataFrame:
    """Drop excluded studies, zero-read lanelets (unknown reads become -1 and stay) and controls
    (sample starting with 'C' or named 'control'; case-sensitive); derive lane and paths; sort."""
    out = df.withColumn("reads", F.coalesce(F.col("reads").cast("bigint"), F.lit(-1).cast("bigint")))
    if cfg.excluded_studies:
        out = out.where(~F.coalesce(F.col("study").isin(list(cfg.excluded_studies)), F.lit(False)))
    control = F.coalesce(F.col("sample").startswith("C") | F.col("sample").isin(list(cfg.control_names)), F.lit(False))
    out = out.where((F.col("reads") != 0) & ~control)
    out = out.select(
        F.concat(F.lit(cfg.input_dir), F.col("name")).alias("path"),
        "study", "sample",
        F.regexp_replace("name", r"\.(cram|bam)$", "").alias("lane"),
        F.col("reads").cast("string").alias("reads"),
        F.col("paired_read").cast("string").alias("paired"),
        F.concat(F.lit(cfg.storage_root + "/"), F.col("id_run").cast("string"), F.lit("/"), F.col("name")).alias("stored_path"),
        F.col("lab_sample_id").alias("lab_sample_id"),
        F.col("taxon_id").cast("string").alias("taxon_id"),
        F.col("id_study_lims").alias("study_lims"),
        "study_name",
        F.col("id_run").cast("string").alias("id_run"),
        F.col("position").cast("string").alias("position"),
        F.col("tag_index").cast("string").alias("tag_index"),
        F.date_format("qc_complete", "yyyy-MM-dd HH:mm:ss").alias("qc_complete"),
        F.col("manual_qc").cast("string").alias("manual_qc"),
        F.col("instrument_name").alias("description"),
        "instrument_name", "instrument_model",
        F.col("forward_read_length").cast("string").alias("forward_read_length"),
        F.col("requested_insert_size_from").cast("string").alias("requested_insert_size_from"),
        F.col("requested_insert_size_to").cast("string").alias("requested_insert_size_to"),
        F.lit(None).cast("string").alias("human_percent_mapped"),
        F.col("file_name").alias("archived_filename"),
        F.col("bytes").cast("string").alias("archived_bytes"),
        "ebi_run_acc",
        F.col("id_run").alias("_run"), F.col("position").alias("_pos"), F.col("tag_index").alias("_idx"),
    )
    return (out.orderBy(F.col("study").asc_nulls_last(), F.col("sample").asc_nulls_last(), F.col("_run").asc_nulls_last(),
                        F.col("_pos").asc_nulls_last(), F.col("_idx").asc_nulls_last())
            .drop("_run", "_pos", "_idx"))


@dataclass(frozen=True)
class Exceptions:
    """Curated side tables; each is optional."""

    taxon: Optional[DataFrame] = None
    study: Optional[DataFrame] = None
    sample: Optional[DataFrame] = None
    missing: Optional[DataFrame] = None
    study_mapping: Optional[DataFrame] = None


def source_manifest(src: Sources, cfg: SourceConfig = SourceConfig(), exc: Exceptions = Exceptions()) -> DataFrame:
    """The whole source-built manifest: every stage in order, one lazy plan."""
    facts = lanelet_facts(src, cfg, exc.taxon)
    df = (facts.transform(lambda d: derive_filename(d, cfg.rules))
          .transform(lambda d: map_study_codes(d, exc.study_mapping))
          .transform(lambda d: apply_exceptions(d, cfg, exc.study, exc.taxon, exc.sample)))
    if exc.missing is not None:
        df = append_missing(df, exc.missing, cfg.taxa)
    valid, _, _ = split_valid_studies(df)
    df = join_archive(valid, src.archive_submission, "name", cfg.rules)
    df = df.join(listed_reads(src.listing), "name", "left")
    if exc.missing is not None:
        df = df.withColumn("reads", F.coalesce("reads", "num_reads"))
    return finalize_manifest(df, cfg)


def catalog_study_mapping(cat: Catalog) -> DataFrame:
    """The catalog's curated study codes by LIMS study id: lims_study_id, study_code.

    Pairs the LIMS study id tag with the study code tag of the same sample; per study id the
    smallest code is kept. Grouped passes over the sample tags only, no join between tag rows.
    """
    per_sample = (cat.sample_tag.where(F.col("tag_id").isin(LIMS_STUDY_ID, STUDY_CODE))
                  .groupBy("sample_id")
                  .agg(F.collect_set(F.when(F.col("tag_id") == LIMS_STUDY_ID, F.col("value"))).alias("study_ids"),
                       F.min(F.when((F.col("tag_id") == STUDY_CODE) & (F.col("value") != ""), F.col("value"))).alias("code")))
    # The smallest code over all (study id, code) pairs of a study id equals the smallest of each
    # sample's smallest code, so each sample's ids are exploded against one code: no pair blow-up.
    return (per_sample.where(F.col("code").isNotNull())
            .select(F.explode("study_ids").alias("study_id"), "code")
            .groupBy(F.col("study_id").alias("lims_study_id"))
            .agg(F.min("code").alias("study_code")))


def curated_exceptions(exceptions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hand-kept exceptions by kind, as (study, taxon, sample) tables keyed by ``stored_name``.

    Of several entries of one kind for a file the last one written holds. The taxon table also carries the lanelet
    key (id_run, position, tag_index), so that it can rescue lanelets of other taxa.
    """

    def latest(kind: str, value: str, *keys: str) -> DataFrame:
        return (exceptions.where((F.col("kind") == kind) & F.col(value).isNotNull())
                .groupBy(F.col("filename").alias("stored_name"))
                .agg(F.max(F.struct("exception_id", value, *keys)).alias("e"))
                .select("stored_name", *[f"e.{c}" for c in (value, *keys)]))

    return (latest("study", "study_code"), latest("taxon", "taxon_id", "id_run", "position", "tag_index"),
            latest("sample", "sample_code").withColumnRenamed("sample_code", "sample_id"))


def curated_missing_files(missing: DataFrame) -> DataFrame:
    """The hand-kept list of stored files that the LIMS lacks, with the columns that ``append_missing`` takes."""
    return missing.select(F.col("filename").alias("stored_name"), "id_run", "position", "tag_index", "study_code",
                          F.col("sample_code").alias("sample_id"), "taxon_id", "num_reads")

"""Manifests built from the catalog.

A manifest is one row per sample-file link with tags projected as columns. Tags are multi-valued,
so joining tag rows directly would multiply rows: every manifest instead aggregates each tag table
once per entity (all projected columns and all filter flags in the same ``groupBy``) and joins
those one-row-per-entity results to the links. The number of shuffles does not grow with the
number of columns or filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping, Optional, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.naming import is_bam_or_cram, path_has_any, strip_bam_cram
from tagcatalog.functions.values import as_number
from tagcatalog.model import (
    ARCHIVED_NAME, ARCHIVED_SIZE, COMMON_NAME, EXTERNAL_STUDY_ID, FILE_TYPE, FORWARD_READ_LENGTH, INSERT_SIZE_FROM,
    INSERT_SIZE_TO, INSTRUMENT_MODEL, INSTRUMENT_NAME, LAB_SAMPLE_NAME, LANE, MANUAL_QC, PAIRED, QC_COMPLETE,
    R_AND_D, RUN, RUN_ACCESSION, SAMPLE_ACCESSION, SAMPLE_CODE, STUDY_CODE, STUDY_NAME, SUPPLIER_NAME, TAG_INDEX,
    TAXON, TOTAL_READS, Catalog,
)
from tagcatalog.operators.filters import (
    TagTest, blocked_file_tests, drop_superseded, equals_text, exclude_studies, release_gate_passes, release_tests,
    size_zero_test, tag_flags,
)
from tagcatalog.operators.views import smallest

# Taxa of the standard release (as tag text) and the path fragments that mark phiX and human splits.
DEFAULT_TAXA = ("5833", "36329")
RELEASE_PATH_FRAGMENTS = ("phix", "_human")
SPLIT_PATH_FRAGMENTS = ("_phix", "_human")


def catalog_links(cat: Catalog) -> DataFrame:
    """Links whose sample and file both exist, with the file's name and path."""
    return (cat.sample_file.select("sample_id", "file_id")
            .join(cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi")
            .join(cat.file.select(F.col("id").alias("file_id"), "filename", "full_path", "storage"), "file_id", "inner"))


def type_test() -> TagTest:
    """File type BAM or CRAM, case ignored."""
    return TagTest(FILE_TYPE, F.lower(F.col("value")).isin(["bam", "cram"]))


def _false_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


# Build-manifest default columns: output name -> (entity, tag); "sample" is a coalesce of two tags.
BUILD_COLUMNS = {
    "study": ("sample", STUDY_CODE),
    "taxon": ("sample", TAXON),
    "qc": ("file", MANUAL_QC),
    "qc_date": ("file", QC_COMPLETE),
    "run_acc": ("file", RUN_ACCESSION),
    "sample_acc": ("sample", SAMPLE_ACCESSION),
}


def build_manifest(cat: Catalog, taxa: Sequence[str] = DEFAULT_TAXA,
                   columns: Mapping[str, tuple] = BUILD_COLUMNS) -> DataFrame:
    """General manifest: one row per link whose sample holds one of the taxa, tags as columns.

    ``sample`` is the smallest sample code, else the smallest supplier name. A file linked to two
    samples gives two rows.
    """
    s_cols = {n: smallest(t) for n, (e, t) in columns.items() if e == "sample"}
    s_cols.update({"_code": smallest(SAMPLE_CODE), "_supplier": smallest(SUPPLIER_NAME)})
    f_cols = {n: smallest(t) for n, (e, t) in columns.items() if e == "file"}
    sf = tag_flags(cat, "sample", {"taxon_ok": equals_text(TAXON, taxa)}, s_cols,
                   extra_tags=[t for e, t in columns.values() if e == "sample"] + [SAMPLE_CODE, SUPPLIER_NAME])
    ff = tag_flags(cat, "file", {}, f_cols, extra_tags=[t for e, t in columns.values() if e == "file"])
    df = (catalog_links(cat)
          .join(sf.where(F.col("taxon_ok")), "sample_id", "inner")
          .join(ff, "file_id", "left"))
    return df.select("sample_id", "file_id", F.col("full_path").alias("path"),
                     F.coalesce("_code", "_supplier").alias("sample"), *columns.keys())


@dataclass(frozen=True)
class ReleaseConfig:
    """Parameters of a release manifest."""

    taxa: Sequence[str] = DEFAULT_TAXA
    release: str = "6.2"
    input_dir: str = "/data/in/"
    blocked_codes: Sequence[Optional[str]] = ()
    blocked_names: Sequence[Optional[str]] = ()
    path_fragments: Sequence[str] = RELEASE_PATH_FRAGMENTS


# The release manifest's file and sample columns: output name -> tag, in output order below.
RELEASE_FILE_COLUMNS = {
    "reads": TOTAL_READS, "paired": PAIRED, "id_run": RUN, "position": LANE, "tag_index": TAG_INDEX,
    "qc_complete": QC_COMPLETE, "manual_qc": MANUAL_QC, "instrument_name": INSTRUMENT_NAME,
    "instrument_model": INSTRUMENT_MODEL, "forward_read_length": FORWARD_READ_LENGTH,
    "requested_insert_size_from": INSERT_SIZE_FROM, "requested_insert_size_to": INSERT_SIZE_TO,
    "archived_filename": ARCHIVED_NAME, "archived_bytes": ARCHIVED_SIZE, "ebi_run_acc": RUN_ACCESSION,
}
RELEASE_SAMPLE_COLUMNS = {
    "study": STUDY_CODE, "_code": SAMPLE_CODE, "_supplier": SUPPLIER_NAME, "lab_sample_id": LAB_SAMPLE_NAME,
    "taxon_id": TAXON, "study_lims": EXTERNAL_STUDY_ID, "study_name": STUDY_NAME,
}
RELEASE_COLUMNS = (
    "path", "study", "sample", "lane", "reads", "paired", "stored_path", "lab_sample_id", "taxon_id", "study_lims",
    "study_name", "id_run", "position", "tag_index", "qc_complete", "manual_qc", "description", "instrument_name",
    "instrument_model", "forward_read_length", "requested_insert_size_from", "requested_insert_size_to",
    "human_percent_mapped", "archived_filename", "archived_bytes", "ebi_run_acc", "previous_release",
)
RELEASE_SORT = ("stored_path", "sample")

# Release stages in the order a file meets them; the trace reports the first that drops it.
RELEASE_STAGES = ("phix_human", "size_zero", "type", "superseded", "without_tag", "release_gate")


def release_candidates(cat: Catalog, cfg: ReleaseConfig, with_gate: bool = True) -> DataFrame:
    """Links of samples of the wanted taxa with every file flag and projected column attached.

    One grouped pass over ``file_tag`` computes the 15 file columns and the 8 filter flags; one
    pass over ``sample_tag`` computes the sample columns and the taxon flag.
    """
    file_tests = {"size_zero": size_zero_test(), "type_ok": type_test(), **blocked_file_tests()}
    if with_gate:
        file_tests.update(release_tests(cfg.release))
    ff = tag_flags(cat, "file", file_tests, {n: smallest(t) for n, t in RELEASE_FILE_COLUMNS.items()},
                   extra_tags=list(RELEASE_FILE_COLUMNS.values()))
    sf = tag_flags(cat, "sample", {"taxon_ok": equals_text(TAXON, cfg.taxa)},
                   {n: smallest(t) for n, t in RELEASE_SAMPLE_COLUMNS.items()},
                   extra_tags=list(RELEASE_SAMPLE_COLUMNS.values()))
    return (catalog_links(cat)
            .join(sf.where(F.col("taxon_ok")), "sample_id", "inner")
            .join(ff, "file_id", "left"))


def _superseded_flag(df: DataFrame, cat: Catalog) -> DataFrame:
    kept = drop_superseded(df.select("file_id").distinct(), cat).withColumn("_kept", F.lit(True))
    return df.join(kept, "file_id", "left").withColumn("superseded", F.col("_kept").isNull()).drop("_kept")


def _stage_failures(cfg: ReleaseConfig) -> dict:
    return {
        "phix_human": path_has_any("full_path", cfg.path_fragments),
        "size_zero": _false_if_null("size_zero"),
        "type": ~_false_if_null("type_ok"),
        "superseded": F.col("superseded"),
        "without_tag": _false_if_null("gbs") | _false_if_null("r_and_d") | _false_if_null("reads_zero"),
        "release_gate": ~release_gate_passes(F.col("marked"), F.col("qc_failed"), F.col("skipped")),
    }


def _project_release(df: DataFrame, cfg: ReleaseConfig) -> DataFrame:
    return df.select(
        F.concat(F.lit(cfg.input_dir), F.col("filename")).alias("path"),
        "study", "sample", "lane", "reads", "paired", "stored_path", "lab_sample_id", "taxon_id", "study_lims", "study_name", "id_run", "position", "tag_index",
        "qc_complete", "manual_qc",
        F.col("qc_complete").alias("description"),
        "instrument_name", "instrument_model", "forward_read_length",
        "requested_insert_size_from", "requested_insert_size_to",
        F.lit("TODO").alias("human_percent_mapped"),
        "archived_filename", "archived_bytes", "ebi_run_acc",
        F.lit("UNKNOWN").alias("previous_release"),
    )


def release_links(cat: Catalog, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """The links that the release manifest holds, with their ids and every column that it projects.

    A file is kept when its path has no phiX/human fragment, no size is 0, a type is BAM or CRAM,
    it is not superseded by a CRAM twin, it is not GBS, R&D or zero-read, it passes the release
    gate, and its projected study is not blocked.
    """
    fail = _stage_failures(cfg)
    df = release_candidates(cat, cfg).where(~fail["phix_human"] & ~fail["size_zero"] & ~fail["type"]
                                            & ~fail["without_tag"] & ~fail["release_gate"])
    df = exclude_studies(drop_superseded(df, cat), cfg.blocked_codes, cfg.blocked_names, "study", "study_name")
    return (df.withColumn("sample", F.coalesce("_code", "_supplier")).withColumn("lane", strip_bam_cram("filename"))
            .withColumnRenamed("full_path", "stored_path"))


def release_manifest(cat: Catalog, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """The release manifest: 27 columns, one row per kept link of a sample of the wanted taxa (see ``release_links``)."""
    return _project_release(release_links(cat, cfg), cfg)


def trace_exclusions(cat: Catalog, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """For each link of a sample of the wanted taxa, the first release stage that drops it (NULL if none)."""
    df = _superseded_flag(release_candidates(cat, cfg), cat)
    fail = _stage_failures(cfg)
    first = None
    for stage in reversed(RELEASE_STAGES):
        first = F.when(fail[stage], F.lit(stage)).otherwise(first if first is not None else F.lit(None).cast("string"))
    return df.select("sample_id", "file_id", first.alias("dropped_at"))


def release_changes(cat: Catalog, old: str, new: str, cfg: ReleaseConfig = ReleaseConfig()) -> DataFrame:
    """What enters ('added') and leaves ('removed') between two releases: change, stored_path, sample, each once.

    Only the release gate depends on the release. One grouped pass over ``file_tag`` computes its flags for both, beside
    those of all other filters.
    """
    gates = {f"{when}_{flag}": test for when, release in (("old", old), ("new", new)) for flag, test in release_tests(release).items()}
    ff = tag_flags(cat, "file", {"size_zero": size_zero_test(), "type_ok": type_test(), **blocked_file_tests(), **gates})
    columns = {n: smallest(RELEASE_SAMPLE_COLUMNS[n]) for n in ("study", "study_name", "_code", "_supplier")}
    sf = tag_flags(cat, "sample", {"taxon_ok": equals_text(TAXON, cfg.taxa)}, columns, extra_tags=list(RELEASE_SAMPLE_COLUMNS.values()))
    fail = _stage_failures(cfg)
    df = catalog_links(cat).join(sf.where("taxon_ok"), "sample_id").join(ff, "file_id", "left")
    df = df.where(~fail["phix_human"] & ~fail["size_zero"] & ~fail["type"] & ~fail["without_tag"])
    df = exclude_studies(drop_superseded(df, cat), cfg.blocked_codes, cfg.blocked_names, "study", "study_name")
    passes = lambda when: F.bool_or(release_gate_passes(*(F.col(f"{when}_{flag}") for flag in ("marked", "qc_failed", "skipped"))))
    both = (df.groupBy(F.col("full_path").alias("stored_path"), F.coalesce("_code", "_supplier").alias("sample"))
            .agg(passes("old").alias("before"), passes("new").alias("after")).where("before <> after"))
    return both.select(F.when(F.col("after"), "added").otherwise("removed").alias("change"), "stored_path", "sample")


def manifest_for_codes(cat: Catalog, codes: DataFrame, fragments: Sequence[str] = ("_phix", "_human", "#0.")) -> DataFrame:
    """Sorted distinct (code, path) for samples holding a listed sample code or supplier name.

    Files must be BAM/CRAM by path, free of the fragments, not superseded and QC-passed (a
    missing QC fails).
    """
    wanted = codes.select(F.col(codes.columns[0]).alias("value")).where(F.col("value").isNotNull()).distinct()
    sample_codes = (cat.sample_tag.where(F.col("tag_id").isin([SAMPLE_CODE, SUPPLIER_NAME]))
                    .join(wanted, "value", "left_semi")
                    .select("sample_id", F.col("value").alias("code")))
    files = (cat.file.select(F.col("id").alias("file_id"), "full_path")
             .where(is_bam_or_cram("full_path") & ~path_has_any("full_path", fragments)))
    qc_ok = cat.file_tag.where((F.col("tag_id") == MANUAL_QC) & (F.col("value") == "1")).select("file_id")
    df = (cat.sample_file.select("sample_id", "file_id")
          .join(sample_codes, "sample_id", "inner")
          .join(files, "file_id", "inner")
          .join(qc_ok, "file_id", "left_semi"))
    df = drop_superseded(df, cat)
    return df.select("code", F.col("full_path").alias("path")).distinct().orderBy("code", "path")


def manifest_by_species_name(cat: Catalog, names: Sequence[str], storage: int = 1) -> DataFrame:
    """One row per storage-1 file linked to a sample of the given species spellings.

    Files are BAM/CRAM by path, QC 1, not R&D, free of phiX/human splits and not superseded.
    Codes, supplier names and taxa of all the file's linked samples are joined with ','.
    """
    species = cat.sample_tag.where((F.col("tag_id") == COMMON_NAME) & F.col("value").isin(list(names))).select("sample_id")
    files = (cat.file.where(F.col("storage") == storage)
             .select(F.col("id").alias("file_id"), "full_path")
             .where(is_bam_or_cram("full_path") & ~path_has_any("full_path", SPLIT_PATH_FRAGMENTS)))
    ff = tag_flags(cat, "file", {"qc_ok": equals_text(MANUAL_QC, ["1"]), "rnd": equals_text(R_AND_D, ["1"])})
    chosen = (cat.sample_file.select("sample_id", "file_id").join(species, "sample_id", "left_semi")
              .select("file_id").distinct()
              .join(files, "file_id", "inner")
              .join(ff.where(F.col("qc_ok") & ~F.col("rnd")), "file_id", "left_semi"))
    chosen = drop_superseded(chosen, cat)
    joined = {"codes": SAMPLE_CODE, "names": SUPPLIER_NAME, "taxa": TAXON}
    aggs = [F.expr(f"listagg(CASE WHEN tag_id = {t} THEN value END, ',') WITHIN GROUP (ORDER BY value)").alias(n)
            for n, t in joined.items()]
    vals = (cat.sample_file.select("sample_id", "file_id").join(chosen.select("file_id"), "file_id", "left_semi")
            .join(cat.sample_tag.where(F.col("tag_id").isin(list(joined.values()))).select("sample_id", "tag_id", "value"),
                  "sample_id", "inner")
            .select("file_id", "tag_id", "value").distinct()
            .groupBy("file_id").agg(*aggs))
    return chosen.join(vals, "file_id", "left").select("file_id", "full_path", *joined.keys())


def study_manifest(cat: Catalog, name_like: str = "malaria", taxa: Sequence[str] = DEFAULT_TAXA) -> DataFrame:
    """Accession manifest for studies whose name contains a pattern (case ignored).

    File filters are the release manifest's, with "QC not failed" in place of the release gate.
    The sample accession is read from the sample's own tags.
    """
    cfg = ReleaseConfig(taxa=taxa)
    file_tests = {"size_zero": size_zero_test(), "type_ok": type_test(), **blocked_file_tests(),
                  "qc_failed": equals_text(MANUAL_QC, ["0"])}
    ff = tag_flags(cat, "file", file_tests, {"run_acc": smallest(RUN_ACCESSION)}, extra_tags=[RUN_ACCESSION])
    sf = tag_flags(cat, "sample", {"taxon_ok": equals_text(TAXON, taxa)},
                   {"_code": smallest(SAMPLE_CODE), "_supplier": smallest(SUPPLIER_NAME),
                    "study_name": smallest(STUDY_NAME), "sample_acc": smallest(SAMPLE_ACCESSION)},
                   extra_tags=[SAMPLE_CODE, SUPPLIER_NAME, STUDY_NAME, SAMPLE_ACCESSION])
    sf = sf.where(F.col("taxon_ok") & F.lower(F.col("study_name")).contains(name_like.lower()))
    df = (catalog_links(cat).join(sf, "sample_id", "inner").join(ff, "file_id", "left")
          .where(~path_has_any("full_path", cfg.path_fragments) & ~_false_if_null("size_zero")
                 & _false_if_null("type_ok") & ~_false_if_null("gbs") & ~_false_if_null("r_and_d")
                 & ~_false_if_null("reads_zero") & ~_false_if_null("qc_failed")))
    df = drop_superseded(df, cat)
    return df.select("sample_id", "file_id", F.col("full_path").alias("path"),
                     F.coalesce("_code", "_supplier").alias("sample"), "study_name", "run_acc", "sample_acc")


# A boolean tree of comparisons on tags, evaluated per entity with "any value satisfies".
@dataclass(frozen=True)
class Leaf:
    """``entity`` tag ``tag_id`` compared with a literal; numbers compare numerically, text exactly."""

    entity: str
    tag_id: int
    op: str
    literal: object

    def test(self) -> TagTest:
        v = F.col("value")
        lits = list(self.literal) if self.op.upper() == "IN" else [self.literal]
        numeric = all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in lits)
        lhs = as_number(v) if numeric else v
        if self.op.upper() == "IN":
            return TagTest(self.tag_id, lhs.isin([float(x) for x in lits] if numeric else lits))
        rhs = F.lit(float(self.literal)) if numeric else F.lit(self.literal)
        ops = {"=": lhs == rhs, "!=": lhs != rhs, "<": lhs < rhs, "<=": lhs <= rhs, ">": lhs > rhs, ">=": lhs >= rhs}
        return TagTest(self.tag_id, ops[self.op])


@dataclass(frozen=True)
class AllOf:
    """True when every part is true."""

    parts: tuple = field(default_factory=tuple)


@dataclass(frozen=True)
class AnyOf:
    """True when at least one part is true."""

    parts: tuple = field(default_factory=tuple)


Predicate = Union[Leaf, AllOf, AnyOf]


def _leaves(p: Predicate) -> list:
    return [p] if isinstance(p, Leaf) else [x for part in p.parts for x in _leaves(part)]


def select_by_tags(cat: Catalog, predicate: Predicate) -> DataFrame:
    """Links (sample and file existing) that satisfy a boolean tree of tag comparisons.

    Each leaf becomes one boolean aggregate over its entity's tag rows, so an entity's values are
    never collected; the tree is then a plain column expression over those flags.
    """
    leaves = _leaves(predicate)
    names = {leaf: f"_leaf{i}" for i, leaf in enumerate(leaves)}
    links = catalog_links(cat).select("sample_id", "file_id")
    for entity in ("sample", "file"):
        tests = {names[l]: l.test() for l in leaves if l.entity == entity}
        if tests:
            links = links.join(tag_flags(cat, entity, tests), f"{entity}_id", "left")

    def expr(p: Predicate) -> Column:
        if isinstance(p, Leaf):
            return _false_if_null(names[p])
        parts = [expr(x) for x in p.parts]
        out = parts[0]
        for x in parts[1:]:
            out = (out & x) if isinstance(p, AllOf) else (out | x)
        return out

    return links.where(expr(predicate)).select("sample_id", "file_id")

"""The incremental sync: LIMS, listing and archive into the catalog, never overwriting.

Stages run in dependency order (later stages read tags that earlier ones write). Each stage's
additions are written to the store and read back before the next stage, so the plan never grows
across stages and a failed stage can be replayed alone. Every stage is insert-if-absent, so a
second sync over the same input adds nothing. The high-water mark is saved last and never
moves back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.functions.values import ts_literal
from tagcatalog.model import (
    ARCHIVED_NAME, ARCHIVED_SIZE, EXTERNAL_SAMPLE_ID, EXTERNAL_STUDY_ID, LAB_SAMPLE_NAME, LANE, LIMS_SAMPLE_ID, LIMS_STUDY_ID,
    RAW_JSON, RUN, SAMPLE_ACCESSION, SEQUENCING_LIMS, SIZE, STORAGE_SEQ, STUDY_CODE, STUDY_NAME, TAG_INDEX, TAXON, Catalog, Sources,
)
from tagcatalog.operators import enrich, writes
from tagcatalog.operators.views import is_small, restrict_to
from tagcatalog.plans.store import STORE_TABLES, CatalogStore
from tagcatalog.sources import listing as lst

MARK_KEY = "mark"
REGISTERED_COLUMNS = ("full_path", "id_sample_lims", "id_run", "position", "tag_index", "id_iseq_flowcell_tmp")


@dataclass(frozen=True)
class SyncParams:
    """Parameters of one sync run. ``mark`` is used when the store holds no saved mark."""

    mark: Optional[str] = "2018-07-01 00:00:00"
    keyword: str = "venn"
    extra_study_ids: Sequence[int] = ()
    note_source: str = "sync"
    note_rationale: str = "daily import from LIMS, storage listing and archive"
    day: Optional[str] = None
    now: Optional[str] = None
    storage: int = STORAGE_SEQ
    merge_after: int = 30  # finished runs whose additions are put together before the next one


@dataclass
class SyncResult:
    """What one run registered, and the number of rows each stage added: by label, and by stage and table."""

    registered: DataFrame
    added: dict = field(default_factory=dict)
    counts: Optional[DataFrame] = None
    mark: Optional[str] = None


def _now_text(params: SyncParams) -> str:
    return params.now or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def saved_mark(store: CatalogStore, default: Optional[str], before: Optional[tuple] = None) -> Optional[str]:
    """The mark saved by the last finished run, else the default; ``before=(run, stage)`` as that stage first saw it."""
    kv = store.state("kv", before)
    if kv is None:
        return default
    rows = kv.where(F.col("kv_key") == MARK_KEY).select("kv_value").collect()
    return rows[0]["kv_value"] if rows else default


def work_flowcells(cat: Catalog, src: Sources, params: SyncParams, mark: Optional[Column]) -> DataFrame:
    """Flowcell rows the run looks at (see ``changed_flowcells``), with the LIMS sample id."""
    studies = enrich.select_studies(src.lims_study, params.keyword, params.extra_study_ids)
    return enrich.changed_flowcells(cat, src.lims_flowcell, src.lims_sample, studies, mark, cat.pending)


def work_samples(cat: Catalog, flowcells: DataFrame) -> DataFrame:
    """LIMS sample ids whose listing a run reads, and whether it follows them.

    Followed are the samples of changed or pending flowcell rows and catalog samples without files. The others have
    files that lack the stored listing document: their listing is ingested again to repair them.
    """
    followed = (flowcells.where(F.col("reason").isin("changed", "pending")).select("id_sample_lims")
                .unionByName(enrich.unfiled_samples(cat)).withColumn("followed", F.lit(True)))
    lacking = enrich.refetch_missing_json(cat).select("id_sample_lims", F.lit(False).alias("followed"))
    return (followed.unionByName(lacking).where(F.col("id_sample_lims").isNotNull())
            .groupBy("id_sample_lims").agg(F.bool_or("followed").alias("followed")))


def registered_files(cat: Catalog, files: DataFrame, flowcells_with_run: DataFrame, storage: int = STORAGE_SEQ,
                     small: Optional[bool] = None) -> DataFrame:
    """Listed files not yet in the catalog, one row per (path, sample), with their matched flowcell row.

    ``small`` says whether ``files`` passed the size check (checked here when not given).
    """
    known = restrict_to(cat.file.where(F.col("storage") == storage).select("full_path"), files, ["full_path"], small)
    new = files.join(known, "full_path", "left_anti")
    keys = new.select("full_path", "id_run", "lane", "tag_index").distinct()
    key = ("full_path", "id_run", "lane", "tag_index")
    matched = enrich.match_flowcells(keys, flowcells_with_run).select(*(F.col(c).alias(f"m_{c}") for c in key), "id_iseq_flowcell_tmp")
    return (new.select("full_path", "id_sample_lims", "id_run", "lane", "tag_index").distinct()
            .join(matched, [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in key], "left")
            .select("full_path", "id_sample_lims", "id_run", F.col("lane").alias("position"), "tag_index",
                    "id_iseq_flowcell_tmp"))


def _paths(cat: Catalog, storage: int) -> DataFrame:
    """Catalog file ids by path in one storage.

    Inner joins of a run's small delta to this table need no narrowing: Spark broadcasts the
    delta side by its size estimate and scans the table without shuffling it. Anti and outer
    joins, which can only broadcast their right side, narrow the table with ``restrict_to``.
    """
    return cat.file.where(F.col("storage") == storage).select(F.col("id").alias("file_id"), "full_path")


def _lims_ids(cat: Catalog) -> DataFrame:
    """Catalog sample ids by LIMS sample id (joined like ``_paths``)."""
    return cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).select("sample_id", F.col("value").alias("id_sample_lims"))


def listing_tag_rows(cat: Catalog, files: DataFrame, storage: int) -> tuple[DataFrame, DataFrame]:
    """Listing tags of files mapped to catalog file ids and sample ids: (file rows, sample rows), repeats kept.

    Files get their id before their attributes become rows, so that no path is shuffled once per attribute.
    """
    spark = files.sparkSession
    file_rows = enrich.file_listing_tags(files.select("full_path", "size", "avus").join(_paths(cat, storage), "full_path", "inner"),
                                         enrich.mapping_frame(spark, enrich.AVU_TO_FILE_TAG), "file_id")
    sample_rows = (enrich.sample_listing_tags(files, enrich.mapping_frame(spark, enrich.AVU_TO_SAMPLE_TAG)).distinct()
                   .join(_lims_ids(cat), "id_sample_lims", "inner").select("sample_id", "tag_id", "value"))
    return file_rows, sample_rows


# What each stage does; stages without additions of their own are left out.
STEPS = {
    1: "provenance note", 2: "new samples", 3: "listed files", 4: "links of samples and files", 5: "listing attributes",
    6: "flowcell fields", 7: "stored listing documents", 10: "lane metrics", 11: "samples and studies of the LIMS",
    12: "study codes", 13: "archive submissions", 14: "archive accessions", 15: "archived names and sizes",
    16: "files with the same data",
}


# The file tags that the stages over the whole catalog read or write.
CATALOG_STAGE_TAGS = (RUN, LANE, TAG_INDEX, *enrich.LANE_METRICS_TO_TAG.values(), *enrich.SUBMISSION_TO_TAG.values(), ARCHIVED_NAME, ARCHIVED_SIZE)


class SyncRun:
    """One run of the sync against a store; stages are numbered so that replays are exact."""

    def __init__(self, spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams, run_id: str):
        self.spark, self.store, self.src, self.params, self.run = spark, store, src, params, run_id
        self.added: dict = {}
        self.counts: list = []
        self.now = ts_literal(_now_text(params))
        self.note_id: Optional[int] = None
        self.copies: dict = {}

    def cat(self, stage: int) -> Catalog:
        return self.store.catalog(before=(self.run, stage), copies=self.copies)

    def all_rows(self, stage: int) -> Catalog:
        """The catalog with the rows that manual edits removed: nothing in it is new."""
        return self.store.catalog(before=(self.run, stage), edits="beside", copies=self.copies)

    def stored(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows that several steps of the run need, written to the store and read back."""
        return self.spark.read.parquet(self.store.put(name, rows, self.run))

    def narrow_file_tags(self, stage: int, tags: Sequence[int]) -> None:
        """From this stage on, the run sees only these tags of files. The whole table, most of which is other tags and
        stored documents, is read once for that, and not again by each stage."""
        rows = self.store.catalog(before=(self.run, stage), edits="ignored").file_tag.where(F.col("tag_id").isin(*tags))
        self.copies["file_tag"] = (self.stored("file_tags_of_run", rows), stage)

    def add(self, stage: int, table: str, rows: DataFrame, entity: Optional[str] = None, label: str = "",
            tags: Optional[Sequence[int]] = None, small: bool = False, lacking: bool = False,
            entities: Optional[DataFrame] = None) -> None:
        """Append rows to a catalog table; tag rows (entity given) are first made insert-if-absent.

        ``tags`` lists every tag id the stage writes, so that the existing rows compared against are
        read for those tags only. ``small`` says the rows' entities are known to pass the size check
        (they come from a checked delta), so the tag table is narrowed to them without a shuffle; ``entities``
        holds their ids if they are known.
        ``lacking`` says the entities hold none of these tags in the catalog as the stage sees it: the
        rows are then compared only with those that manual edits removed.
        """
        note = F.lit(self.note_id).cast("bigint")
        if entity is not None:
            known = self.all_rows(stage)
            if lacking:
                known = known.with_tables(**{table: self.store.removed_rows(table, (self.run, stage))})
            rows = writes.tag_table_rows(writes.add_tags(known, entity, rows, tags, small_batch=small, entities=entities), entity, note)
        n = self.store.append(table, rows, self.run, stage)
        key = label or table
        self.added[key] = self.added.get(key, 0) + n
        self.counts.append((stage, STEPS[stage], STORE_TABLES[table][0], n))

    def stage_counts(self) -> DataFrame:
        """The rows that every stage added so far to each table, as they were counted while they were written."""
        return self.spark.createDataFrame(self.counts, "stage int, step string, table_name string, rows bigint")

    def register_note(self, stage: int) -> None:
        cat = self.cat(stage)
        req = self.spark.createDataFrame([(self.params.note_source, self.params.note_rationale, self.params.day)],
                                         "source string, rationale string, day string")
        notes = writes.register_notes(cat.note, req, self.params.day)
        self.add(stage, "note", notes.where(~F.col("existing")).drop("existing"))
        self.note_id = int(notes.select("id").first()["id"])


@dataclass
class WorkSet:
    """What a run looks at, fixed when the run starts: flowcell rows (with ``reason``) and samples (see ``work_samples``)."""

    flowcells: DataFrame
    samples: DataFrame
    old_mark: Optional[str]


def start_stages(run: SyncRun) -> WorkSet:
    """Stages 1-2: the run's note, its work set, and new samples with their LIMS sample and study tags."""
    src, p = run.src, run.params
    run.register_note(1)
    cat = run.cat(2)
    old_mark_text = saved_mark(run.store, p.mark, (run.run, 2))
    old_mark = ts_literal(old_mark_text) if old_mark_text else None
    flowcells = work_flowcells(cat, src, p, old_mark).join(
        src.lims_sample.select("id_sample_tmp"), "id_sample_tmp", "left_semi").cache()
    samples = run.spark.read.parquet(run.store.put("samples", work_samples(cat, flowcells), run.run))
    new_samples = run.stored("new_samples", writes.register_samples(cat, flowcells.drop("id_sample_lims"), src.lims_sample, src.lims_study))
    sample_rows, sample_tags = writes.new_sample_rows(new_samples, F.lit(run.note_id))
    run.add(2, "sample", sample_rows)
    run.add(2, "sample_tag", sample_tags, entity="sample", label="sample_tag:new_samples",
            tags=[LIMS_SAMPLE_ID, LIMS_STUDY_ID])
    return WorkSet(flowcells, samples, old_mark_text)


def listing_stages(run: SyncRun, listed: DataFrame, fc_run: DataFrame, small: Optional[bool] = None,
                   file_tags: Optional[DataFrame] = None) -> None:
    """Stages 3-7 for the listed files of a run's samples: register files, link, tag, store their documents.

    ``listed`` holds the files of each sample's latest fetch, with lanelet keys. Rejected files take no part, but for
    those that the catalog holds already: they get their document. Every row these stages add belongs to a file or
    sample of ``listed``, so one size check of it (``small``, checked here when not given) bounds all of them.
    ``file_tags`` are the listing tags that the files lack, if they are known (see ``enrich.missing_file_tags``).
    """
    src, p = run.src, run.params
    small = is_small(listed) if small is None else small
    files = listed.where("admitted")
    reg = writes.register_files(run.cat(3), files.select("full_path", F.col("data_object").alias("filename")), p.storage,
                                small_batch=small)
    run.add(3, "file", writes.new_file_rows(reg, F.lit(run.note_id), run.now, p.storage))

    cat = run.all_rows(4)
    # The ids to which a small delta narrows the catalog tables, found once for the stages below.
    ids = run.stored("listed_ids", listed.select("full_path").join(_paths(cat, p.storage), "full_path").select("file_id").distinct()) if small else None
    pairs = (files.select("full_path", "id_sample_lims").join(_paths(cat, p.storage), "full_path", "inner")
             .join(_lims_ids(cat), "id_sample_lims", "inner"))
    run.add(4, "sample_file", writes.link_rows(writes.link_samples_files(cat, pairs, small_batch=small, entities=ids),
                                               F.lit(run.note_id)))

    f_rows, s_rows = listing_tag_rows(run.cat(5), files, p.storage)
    run.add(5, "file_tag", f_rows if file_tags is None else file_tags, entity="file", label="file_tag:listing",
            tags=list(enrich.AVU_TO_FILE_TAG.values()) + [STORAGE_SEQ, SIZE], small=small, lacking=file_tags is not None, entities=ids)
    run.add(5, "sample_tag", s_rows, entity="sample", label="sample_tag:listing",
            tags=list(enrich.AVU_TO_SAMPLE_TAG.values()), small=small)

    cat = run.cat(6)
    keyed = listed.where(F.col("id_run").isNotNull() & F.col("lane").isNotNull()).select(
        "full_path", "id_run", "lane", "tag_index").distinct()
    # Stored, because the next stage needs the same matches.
    matched = run.spark.read.parquet(run.store.put("matched", enrich.match_flowcells(keyed, fc_run), run.run))
    admitted = matched.join(files.select("full_path").distinct(), "full_path", "left_semi")
    ftags = enrich.flowcell_tags(admitted.join(_paths(cat, p.storage), "full_path", "inner"), src.lims_flowcell, "file_id").select(
        "file_id", "tag_id", "value")
    run.add(6, "file_tag", ftags, entity="file", label="file_tag:flowcell", tags=list(enrich.FLOWCELL_TO_TAG.values()),
            small=small, entities=ids)

    cat = run.cat(7)
    # All that a document needs is joined by path to the files that lack one, so attributes are shuffled once.
    runs = (matched.select("full_path", "id_iseq_flowcell_tmp").distinct()
            .join(enrich.flowcell_fields(src.lims_flowcell), "id_iseq_flowcell_tmp", "left").select("full_path", "flowcell"))
    lacking = (listed.select("full_path", "collection", "data_object", "size", "avus")
               .join(enrich.without_json(cat, _paths(cat, p.storage)), "full_path", "inner").join(runs, "full_path", "left"))
    run.add(7, "file_tag", enrich.listing_documents(lacking), entity="file", label="file_tag:json", tags=[RAW_JSON],
            small=small, lacking=True, entities=ids)


def pending_stage(run: SyncRun, work: WorkSet, listed: DataFrame, fc_run: DataFrame) -> None:
    """Stage 8: pending flowcell rows seen this run, resolved by any listed lanelet; a resolved row never returns."""
    cat = run.cat(8)
    seen = (work.flowcells.where(F.col("id_lims") == SEQUENCING_LIMS).select("id_iseq_flowcell_tmp")
            .join(fc_run, "id_iseq_flowcell_tmp", "inner"))
    run.store.put_state("pending", enrich.update_pending(cat.pending, seen, enrich.listed_lanelets(listed)), run.run, 8)


def catalog_stages(run: SyncRun, work: WorkSet) -> None:
    """Stages 10-17 over the whole catalog: lane metrics, LIMS back-fills, study codes, accessions, same-data
    relations, and last the mark (which never moves back)."""
    src, p, store = run.src, run.params, run.store
    run.narrow_file_tags(10, CATALOG_STAGE_TAGS)
    run.add(10, "file_tag", enrich.enrich_lane_metrics(run.cat(10), src.lane_metrics), entity="file",
            label="file_tag:lane_metrics", tags=list(enrich.LANE_METRICS_TO_TAG.values()))

    cat = run.cat(11)
    backfills = (enrich.backfill_sample_tag(cat, src.lims_sample, EXTERNAL_SAMPLE_ID, "name",
                                            F.col("id_lims") == SEQUENCING_LIMS)
                 .unionByName(enrich.backfill_sample_tag(cat, src.lims_sample, LAB_SAMPLE_NAME, "lab_sample_id"))
                 .unionByName(enrich.backfill_sample_tag(cat, src.lims_sample, TAXON, "taxon_id"))
                 .unionByName(enrich.enrich_study(cat, src.lims_sample, src.lims_flowcell, src.lims_study)))
    run.add(11, "sample_tag", backfills, entity="sample", label="sample_tag:lims",
            tags=[EXTERNAL_SAMPLE_ID, LAB_SAMPLE_NAME, TAXON, LIMS_STUDY_ID, EXTERNAL_STUDY_ID, STUDY_NAME])

    codes = enrich.infer_study_code(run.cat(12)).withColumn("tag_id", F.lit(STUDY_CODE).cast("bigint"))
    run.add(12, "sample_tag", codes, entity="sample", label="sample_tag:study_code", tags=[STUDY_CODE])

    run.add(13, "file_tag", enrich.match_submissions(run.cat(13), src.archive_submission), entity="file",
            label="file_tag:submissions", tags=list(enrich.SUBMISSION_TO_TAG.values()))
    run.add(14, "file_tag", enrich.refresh_accessions(run.cat(14), src.archive_submission), entity="file",
            label="file_tag:accessions", tags=list(enrich.SUBMISSION_TO_TAG.values()))
    details = run.stored("submission_details", enrich.submission_details(run.cat(15), src.archive_submission))
    run.add(15, "file_tag", details.where(F.col("entity") == "file").select(F.col("id").alias("file_id"), "tag_id", "value"),
            entity="file", label="file_tag:archive", tags=[ARCHIVED_NAME, ARCHIVED_SIZE])
    run.add(15, "sample_tag", details.where(F.col("entity") == "sample").select(F.col("id").alias("sample_id"), "tag_id", "value"),
            entity="sample", label="sample_tag:archive", tags=[SAMPLE_ACCESSION])

    cat = run.cat(16)
    pairs = writes.link_same_data(cat, storage=p.storage)
    new_pairs = pairs.join(cat.file_relation.select("parent", "child"), ["parent", "child"], "left_anti")
    run.add(16, "file_relation", new_pairs.select(writes.stable_id(F.lit("relation"), "parent", "child").alias("id"),
                                                  "parent", "child", "relation", F.lit(run.note_id).alias("note_id")))

    # The mark is saved last, after every write of the run has succeeded, and never moves back.
    processed = work.flowcells.where(F.col("reason") == "changed")
    base_mark = ts_literal(work.old_mark) if work.old_mark else F.lit(None).cast("timestamp_ntz")
    new_mark = enrich.advance_mark(processed, base_mark).select(
        F.lit(MARK_KEY).alias("kv_key"), F.date_format("new_mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("kv_value"))
    store.put_state("kv", new_mark, run.run, 17)


def stored_listing(run: SyncRun, latest: DataFrame, samples: DataFrame) -> DataFrame:
    """The files of the latest fetches of a run's samples, with lanelet keys and ``followed``, written to the store and
    read back: bodies are parsed once, and the plan is cut here."""
    path = run.store.put("listed", enrich.lanelet_keys(latest).join(samples, "id_sample_lims"), run.run)
    return run.spark.read.parquet(path)


def new_run_id() -> str:
    """An id that no other run has; ids of later runs sort after those of earlier ones."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def sync_catalog(spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams = SyncParams(),
                 run_id: Optional[str] = None) -> SyncResult:
    """Run the whole sync once, as a new run unless ``run_id`` names one to replay. Returns the files it registered and per-stage counts."""
    run_id = run_id or new_run_id()
    done = store.runs_since_merge()
    if len(done) >= params.merge_after and run_id not in done:
        store.merge_batches()
    run = SyncRun(spark, store, src, params, run_id)
    store.put("quarantine", lst.rejected_fetches(src.listing), run_id)
    work = start_stages(run)
    fc_run = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    # Fetches are narrowed to the run's samples before their JSON is parsed.
    latest = lst.latest_listed_files(src.listing.join(work.samples, "id_sample_lims", "left_semi"), admitted_only=False)
    listed = stored_listing(run, latest, work.samples)
    small = is_small(listed)
    followed = listed.where("admitted and followed")
    reg_path = store.put("registered", registered_files(run.cat(3), followed, fc_run, params.storage, small), run_id)
    listing_stages(run, listed, fc_run, small)
    pending_stage(run, work, listed, fc_run)
    catalog_stages(run, work)
    work.flowcells.unpersist()
    counts = spark.read.parquet(store.put("stage_counts", run.stage_counts(), run_id))
    out = spark.read.parquet(reg_path).select(*REGISTERED_COLUMNS)
    return SyncResult(registered=out, added=run.added, counts=counts, mark=saved_mark(store, None))


def reingest_missing_json(spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams = SyncParams(),
                          run_id: Optional[str] = None) -> DataFrame:
    """Ingest the listing again for samples whose files lack the stored document, and nothing else.

    Returns what was missing, file by file (see ``operators.enrich.missing_of_listing``). The daily sync does the same
    for these samples in its own stages.
    """
    run = SyncRun(spark, store, src, params, run_id or new_run_id())
    run.register_note(1)
    cat = run.cat(3)
    samples = run.stored("samples", enrich.refetch_missing_json(cat).where(F.col("id_sample_lims").isNotNull()))
    wanted = samples.select("id_sample_lims").distinct()
    latest = lst.latest_listed_files(src.listing.join(wanted, "id_sample_lims", "left_semi"), admitted_only=False)
    listed = stored_listing(run, latest, wanted)
    # Compared with the catalog once, for the report and for the stage that adds them.
    file_tags = run.stored("missing_file_tags", enrich.missing_file_tags(cat, listed, params.storage))
    report = store.put("reingested", enrich.missing_of_listing(cat, listed, samples, params.storage, file_tags), run.run)
    listing_stages(run, listed, enrich.attach_run(src.lims_flowcell, src.lane_metrics), file_tags=file_tags)
    return spark.read.parquet(report)

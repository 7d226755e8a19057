"""Incremental sync stages and metadata enrichment.

Each stage is a DataFrame operator returning the rows the sync should add. Stages only look at
entities that lack the tag they fill (an anti join before the enrichment join), so a rerun does
no work, and every lookup is an equi-join on keys rather than a per-row loop.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagcatalog.functions.naming import is_bam_or_cram, path_has_any
from tagcatalog.functions.values import as_int, nonempty, strict_json, time_text
from tagcatalog.model import (
    ARCHIVED_NAME, ARCHIVED_SIZE, EXPERIMENT_ACCESSION, EXTERNAL_STUDY_ID, INSTRUMENT_MODEL, INSTRUMENT_NAME,
    LANE, LIMS_SAMPLE_ID, LIMS_STUDY_ID, QC_COMPLETE, RAW_JSON, RUN, RUN_ACCESSION, RUN_COMPLETE,
    SAMPLE_ACCESSION, SEQUENCING_LIMS, SIZE, STORAGE_SEQ, STUDY_ACCESSION, STUDY_CODE, STUDY_NAME,
    SUBMISSION_ACCESSION, SUBMISSION_ID, TAG_INDEX, Catalog,
)
from tagcatalog.operators.views import dictionary
from tagcatalog.operators.writes import add_tags, stable_id
from tagcatalog.sources.listing import LISTED_OBJECT, file_avus

# Listing attribute -> file tag id. Other attributes are ignored.
AVU_TO_FILE_TAG = {
    "md5": 7, "tag_index": 3569, "total_reads": 3577, "manual_qc": 3581, "is_paired_read": 3584,
    "library_type": 3592, "type": 3576, "reference": 3579, "id_run": 3578, "lane": 3571,
    "ebi_run_acc": 3602, "library": 3615, "alignment_filter": 3588, "library_id": 3613,
    "sample_common_name": 3591, "sample_supplier_name": 3589,
}
# Listing attributes that also become tags of the file's sample.
AVU_TO_SAMPLE_TAG = {"sample_common_name": 3591, "sample_supplier_name": 3589}

# Flowcell column -> file tag id, copied when a listed file matches its flowcell row.
FLOWCELL_TO_TAG = {
    "requested_insert_size_from": 3564, "requested_insert_size_to": 3565, "forward_read_length": 3566,
    "reverse_read_length": 3568, "position": 3571, "is_r_and_d": 3582, "external_release": 3580,
    "legacy_library_id": 3613, "id_library_lims": 3614,
}

# Lane-metrics column -> file tag id.
LANE_METRICS_TO_TAG = {
    "instrument_name": INSTRUMENT_NAME, "instrument_model": INSTRUMENT_MODEL,
    "run_complete": RUN_COMPLETE, "qc_complete": QC_COMPLETE,
}

# Archive submission column -> file tag id.
SUBMISSION_TO_TAG = {
    "sub_id": SUBMISSION_ID, "ebi_sub_acc": SUBMISSION_ACCESSION, "ebi_study_acc": STUDY_ACCESSION,
    "ebi_exp_acc": EXPERIMENT_ACCESSION, "ebi_run_acc": RUN_ACCESSION,
}
ACCESSION_TO_TAG = {k: v for k, v in SUBMISSION_TO_TAG.items() if k != "sub_id"}

STORED_JSON = T.StructType([
    T.StructField("file", LISTED_OBJECT),
    T.StructField("run", T.MapType(T.StringType(), T.StringType())),
])


def mapping_frame(spark, mapping: Mapping[str, int], key: str = "attribute") -> DataFrame:
    """A small DataFrame of a fixed mapping (attribute name -> tag id)."""
    return spark.createDataFrame([(k, int(v)) for k, v in mapping.items()], f"{key} string, tag_id bigint")


def unpivot_tags(df: DataFrame, id_cols: Sequence[str], columns: Mapping[str, int], as_text=None) -> DataFrame:
    """Columns to (tag_id, value) rows; NULL values give no row."""
    as_text = as_text or (lambda c: F.col(c).cast("string"))
    pairs = [F.struct(F.lit(int(t)).cast("bigint").alias("tag_id"), as_text(c).alias("value")) for c, t in columns.items()]
    return (df.select(*id_cols, F.explode(F.array(*pairs)).alias("kv"))
            .select(*id_cols, "kv.tag_id", "kv.value")
            .where(F.col("value").isNotNull()))


def select_studies(lims_study: DataFrame, keyword: str, extra_ids: Sequence[int] = ()) -> DataFrame:
    """Studies the sync follows: sponsor contains the keyword (case ignored), plus fixed extra ids.

    Extra ids absent from the LIMS still appear, with a NULL name.
    """
    extra = [int(x) for x in extra_ids]
    cond = F.coalesce(F.lower(F.col("faculty_sponsor")).contains(keyword.lower()), F.lit(False))
    if extra:
        cond = cond | F.col("id_study_tmp").isin(extra)
    found = lims_study.where(cond).select("id_study_tmp", "name")
    if not extra:
        return found.distinct()
    spark = lims_study.sparkSession
    wanted = spark.createDataFrame([(x,) for x in extra], "id_study_tmp bigint")
    missing = wanted.join(lims_study.select("id_study_tmp"), "id_study_tmp", "left_anti").withColumn(
        "name", F.lit(None).cast("string"))
    return found.unionByName(missing).distinct()


def attach_run(flowcells: DataFrame, lane_metrics: DataFrame) -> DataFrame:
    """Each flowcell row with its run: the smallest run recorded for its barcode (exact match)."""
    runs = (lane_metrics.where(F.col("flowcell_barcode").isNotNull())
            .groupBy("flowcell_barcode").agg(F.min("id_run").alias("id_run")))
    return flowcells.join(runs, "flowcell_barcode", "left")


def unfiled_samples(cat: Catalog) -> DataFrame:
    """LIMS sample ids (tag 1362) of catalog samples that have no linked file."""
    bare = cat.sample.select(F.col("id").alias("sample_id")).join(cat.sample_file.select("sample_id"), "sample_id", "left_anti")
    return (cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).join(bare, "sample_id", "left_semi")
            .select(F.col("value").alias("id_sample_lims")).distinct())


def changed_flowcells(cat: Catalog, flowcells: DataFrame, lims_sample: DataFrame, studies: DataFrame,
                      mark: Optional[Column], pending: Optional[DataFrame] = None) -> DataFrame:
    """Flowcell rows a sync must look at, with the reason.

    (a) 'changed': in a followed study, sequencing-LIMS row, updated at or after the mark (when
    there is one); (b) 'no_files': of a sample whose catalog sample has no file; (c) 'pending':
    still waiting for a file. Rows already resolved in ``pending`` are then dropped.
    """
    changed = (F.col("id_lims") == SEQUENCING_LIMS) & F.col("_followed")
    if mark is not None:
        changed = changed & (F.col("last_updated") >= mark)
    fc = (flowcells.join(studies.select("id_study_tmp").distinct().withColumn("_followed", F.lit(True)), "id_study_tmp", "left")
          .join(lims_sample.select("id_sample_tmp", "id_sample_lims"), "id_sample_tmp", "left")
          .join(unfiled_samples(cat).withColumn("_bare", F.lit(True)), "id_sample_lims", "left"))
    reason = (F.when(F.coalesce(changed, F.lit(False)), F.lit("changed"))
              .when(F.coalesce(F.col("_bare"), F.lit(False)), F.lit("no_files")))
    if pending is not None:
        waiting = pending.where(F.col("missing_file")).select(F.col("id").alias("id_iseq_flowcell_tmp"), F.lit(True).alias("_waiting"))
        fc = fc.join(waiting, "id_iseq_flowcell_tmp", "left")
        reason = reason.when(F.coalesce(F.col("_waiting"), F.lit(False)), F.lit("pending"))
    out = fc.withColumn("reason", reason).where(F.col("reason").isNotNull())
    if pending is not None:
        resolved = pending.where(~F.col("missing_file")).select(F.col("id").alias("id_iseq_flowcell_tmp"))
        out = out.join(resolved, "id_iseq_flowcell_tmp", "left_anti")
    return out.drop("_followed", "_bare", "_waiting")


def lanelet_keys(files: DataFrame) -> DataFrame:
    """A listed file's lanelet key from its AVUs: the smallest integer id_run, lane and tag_index."""
    def pick(attr: str) -> Column:
        vals = F.transform(F.filter("avus", lambda a: a["attribute"] == attr), lambda a: as_int(a["value"]))
        return F.array_min(vals)
    return files.withColumn("id_run", pick("id_run")).withColumn("lane", pick("lane").try_cast("int")).withColumn(
        "tag_index", pick("tag_index").try_cast("int"))


def match_flowcells(files: DataFrame, flowcells_with_run: DataFrame) -> DataFrame:
    """Each listed file (full_path, id_run, lane, tag_index) with its matched flowcell row.

    Match on run, position = lane and tag_index, a NULL index matching a NULL index. Of several
    matches the earliest updated wins (NULL times last), then the smallest id. Files without run
    and lane, or without a match, come back with NULL ``id_iseq_flowcell_tmp``.
    """
    fc = flowcells_with_run.where(F.col("id_run").isNotNull() & F.col("position").isNotNull()).select(
        F.col("id_run").alias("_run"), F.col("position").alias("_pos"), F.col("tag_index").alias("_idx"),
        F.struct(F.col("last_updated").isNull().alias("no_time"), "last_updated", "id_iseq_flowcell_tmp").alias("_o"))
    best = fc.groupBy("_run", "_pos", "_idx").agg(F.min("_o").alias("_o"))
    keys = files.select("id_run", "lane", "tag_index").distinct()
    cond = [keys["id_run"] == best["_run"], keys["lane"] == best["_pos"], keys["tag_index"].eqNullSafe(best["_idx"])]
    matched = (keys.join(best, cond, "inner")
               .select("id_run", "lane", "tag_index", F.col("_o.id_iseq_flowcell_tmp").alias("id_iseq_flowcell_tmp")))
    cond2 = [files["id_run"].eqNullSafe(matched["id_run"]), files["lane"].eqNullSafe(matched["lane"]),
             files["tag_index"].eqNullSafe(matched["tag_index"])]
    return files.join(matched, cond2, "left").select(files["*"], matched["id_iseq_flowcell_tmp"])


def flowcell_tags(matched: DataFrame, flowcells: DataFrame, key: str = "full_path") -> DataFrame:
    """The nine flowcell fields of each file's matched row as (key, tag_id, value) rows; NULL fields give none."""
    fields = flowcells.select("id_iseq_flowcell_tmp", *FLOWCELL_TO_TAG.keys())
    m = matched.where(F.col("id_iseq_flowcell_tmp").isNotNull()).select(key, "id_iseq_flowcell_tmp").distinct()
    return unpivot_tags(m.join(fields, "id_iseq_flowcell_tmp", "inner"), [key, "id_iseq_flowcell_tmp"], FLOWCELL_TO_TAG)


def file_listing_tags(files: DataFrame, mapping: DataFrame, key: str = "full_path") -> DataFrame:
    """The file rows of ``listing_to_tags`` as (key, tag_id, value), repeats kept: one pass over the files, no shuffle."""
    pair = lambda value: F.struct(F.lit(None).cast("string").alias("attribute"), value.alias("value"))
    own = F.array(pair(F.lit("")), pair(F.col("size").cast("string")))  # the storage flag and the size, ahead of the attributes
    rows = (files.select(key, F.posexplode(F.coalesce(F.concat(own, "avus"), own)).alias("pos", "avu"))
            .select(key, "pos", "avu.attribute", "avu.value").where(F.col("value").isNotNull() & ((F.col("pos") < 2) | (F.col("value") != ""))))
    tag = F.when(F.col("pos") == 0, F.lit(STORAGE_SEQ)).when(F.col("pos") == 1, F.lit(SIZE)).otherwise(F.col("tag_id"))
    return (rows.join(dictionary(mapping), "attribute", "left").select(key, tag.cast("bigint").alias("tag_id"), "value")
            .where(F.col("tag_id").isNotNull()))


def sample_listing_tags(files: DataFrame, mapping: DataFrame) -> DataFrame:
    """The sample rows of ``listing_to_tags`` as (id_sample_lims, tag_id, value), repeats kept."""
    avus = file_avus(files.select("id_sample_lims", "avus")).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return avus.join(dictionary(mapping), "attribute", "inner").select("id_sample_lims", "tag_id", "value")


def listing_to_tags(files: DataFrame, mapping: DataFrame, sample_mapping: Optional[DataFrame] = None,
                    repeats: bool = False) -> DataFrame:
    """Tag rows from listed files: (entity, entity_key, tag_id, value).

    File rows: the storage flag (tag 1, value ''), the size (tag 8) and every mapped AVU; sample
    rows (keyed by LIMS sample id) for the AVUs that also describe the sample. NULL or empty
    values give no row; repeated AVUs give one row, unless ``repeats`` leaves it to the caller to put them together.
    """
    out = file_listing_tags(files, mapping).select(
        F.lit("file").alias("entity"), F.col("full_path").alias("entity_key"), "tag_id", "value")
    if sample_mapping is not None:
        out = out.unionByName(sample_listing_tags(files, sample_mapping).select(
            F.lit("sample").alias("entity"), F.col("id_sample_lims").alias("entity_key"), "tag_id", "value"))
    return out if repeats else out.distinct()


def listed_lanelets(files: DataFrame) -> DataFrame:
    """Distinct lanelet keys (id_run, lane, tag_index) of admitted listed files."""
    return lanelet_keys(files.where(F.col("admitted"))).select("id_run", "lane", "tag_index").distinct()


def update_pending(pending: Optional[DataFrame], seen: DataFrame, listed: DataFrame) -> DataFrame:
    """The pending table after one batch: (id, missing_file).

    ``seen`` are flowcell rows with their run; ``listed`` the lanelet keys of files listed so far.
    A row is resolved when a listed file has its run, lane and index (NULL index matching an
    absent one); all matching rows are resolved. ``bool_and`` over old and new states means a
    resolved row never returns, whatever the order of batches.
    """
    s = seen.select("id_iseq_flowcell_tmp", "id_run", "position", "tag_index")
    cond = [s["id_run"] == listed["id_run"], s["position"] == listed["lane"], s["tag_index"].eqNullSafe(listed["tag_index"])]
    hit = s.join(listed, cond, "left_semi").select("id_iseq_flowcell_tmp", F.lit(False).alias("missing_file"))
    state = (s.select("id_iseq_flowcell_tmp", F.lit(True).alias("missing_file"))
             .unionByName(hit).withColumnRenamed("id_iseq_flowcell_tmp", "id"))
    if pending is not None:
        state = state.unionByName(pending.select("id", "missing_file"))
    return state.groupBy("id").agg(F.bool_and("missing_file").alias("missing_file"))


def archive_raw_json(cat: Catalog, files: DataFrame, flowcells: Optional[DataFrame] = None) -> DataFrame:
    """The stored listing JSON (tag 3575) for catalog files that lack it: ``{"file": ..., "run": ...}``.

    ``files`` has file_id and the listed object columns; ``run`` holds the matched flowcell row's
    fields when there is one (``to_json`` omits it otherwise). One row per file.
    """
    f = without_json(cat, files)
    if flowcells is not None and "id_iseq_flowcell_tmp" in f.columns:
        f = f.join(flowcell_fields(flowcells), "id_iseq_flowcell_tmp", "left")
    return listing_documents(f)


def without_json(cat: Catalog, files: DataFrame) -> DataFrame:
    """The rows whose ``file_id`` has no stored listing JSON."""
    return files.join(cat.file_tag.where(F.col("tag_id") == RAW_JSON).select("file_id"), "file_id", "left_anti")


def flowcell_fields(flowcells: DataFrame) -> DataFrame:
    """Each flowcell row's fields that the stored JSON holds (``flowcell``), still as numbers, which take less room in joins."""
    return flowcells.select("id_iseq_flowcell_tmp", F.struct("id_iseq_flowcell_tmp", *FLOWCELL_TO_TAG).alias("flowcell"))


def listing_documents(files: DataFrame) -> DataFrame:
    """The stored JSON of listed files (with file_id, and ``flowcell`` if there is one) as tag rows, one per file."""
    obj = F.struct("collection", "data_object", F.col("size").cast("string").alias("size"), "avus")
    fields = [x for c in ["id_iseq_flowcell_tmp", *FLOWCELL_TO_TAG] for x in (F.lit(c), F.col(f"flowcell.{c}").cast("string"))]
    run = F.when(F.col("flowcell").isNotNull(), F.create_map(*fields)).alias("run")
    doc = F.struct(obj.alias("file"), *([run] if "flowcell" in files.columns else []))
    rows = files.select("file_id", F.to_json(doc).alias("value"))
    return (rows.groupBy("file_id").agg(F.min("value").alias("value"))
            .select("file_id", F.lit(RAW_JSON).cast("bigint").alias("tag_id"), "value"))


def backfill_from_json(cat: Catalog, tag_id: int, attribute: str) -> DataFrame:
    """Fill a missing file tag from the AVUs kept in the stored JSON (tag 3575).

    Invalid JSON gives nothing; NULL and empty values are dropped; one row per (file, value).
    """
    have = cat.file_tag.where(F.col("tag_id") == tag_id).select("file_id")
    docs = (cat.file_tag.where(F.col("tag_id") == RAW_JSON)
            .join(have, "file_id", "left_anti")
            .select("file_id", strict_json(F.col("value"), STORED_JSON).alias("j")))
    vals = docs.select("file_id", F.explode(F.filter("j.file.avus", lambda a: a["attribute"] == attribute)).alias("a"))
    return (vals.select("file_id", F.col("a.value").alias("value"))
            .where(F.col("value").isNotNull() & (F.col("value") != "")).distinct())


def refetch_missing_json(cat: Catalog) -> DataFrame:
    """Samples with a linked, existing file that lacks the stored JSON, to fetch their listing again."""
    have = cat.file_tag.where(F.col("tag_id") == RAW_JSON).select("file_id")
    lacking = cat.file.select(F.col("id").alias("file_id")).join(have, "file_id", "left_anti")
    per_sample = (cat.sample_file.select("sample_id", "file_id").join(lacking, "file_id", "left_semi")
                  .groupBy("sample_id").agg(F.count_distinct("file_id").alias("files_without_json")))
    lims_id = (cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).groupBy("sample_id")
               .agg(F.min("value").alias("id_sample_lims")))
    return per_sample.join(lims_id, "sample_id", "left").select("sample_id", "id_sample_lims", "files_without_json")


def _id_of_path(file_id: Column, storage: int) -> Column:
    """The id of a listed file: the catalog's, or for a new file the one under which it is registered."""
    return F.coalesce(file_id, stable_id(F.lit(int(storage)), F.col("full_path")))


def missing_file_tags(cat: Catalog, listed: DataFrame, storage: int = STORAGE_SEQ) -> DataFrame:
    """The tags (fetch_id, file_id, tag_id, value) that admitted listed files have and the catalog lacks, once per fetch.

    Files get their id before their attributes become rows, so that paths are not shuffled with each attribute.
    """
    paths = cat.file.where(F.col("storage") == storage).select("full_path", F.col("id").alias("file_id"))
    files = (listed.where(F.col("admitted") & F.col("full_path").isNotNull()).select("fetch_id", "full_path", "size", "avus")
             .join(paths, "full_path", "left").withColumn("full_path", F.struct("fetch_id", _id_of_path(F.col("file_id"), storage).alias("file_id"))))
    stated = listing_to_tags(files, mapping_frame(listed.sparkSession, AVU_TO_FILE_TAG), repeats=True).select("entity_key.*", "tag_id", "value")
    return add_tags(cat, "file", stated, [*AVU_TO_FILE_TAG.values(), STORAGE_SEQ, SIZE], per=["fetch_id"])


def missing_of_listing(cat: Catalog, listed: DataFrame, samples: DataFrame, storage: int = STORAGE_SEQ,
                       file_tags: Optional[DataFrame] = None) -> DataFrame:
    """What the catalog lacks of the listed files of some samples, one row per sample and path.

    ``listed`` holds the files of each sample's latest fetch, ``samples`` catalog samples (sample_id, id_sample_lims).
    Rejected files count only where the catalog has them, and can lack nothing but the stored document. ``new_tags``
    is the number of distinct tags and values (compared in their normal form) that the listing states and the file lacks
    (``file_tags``: these tags, if ``missing_file_tags`` has found them already).
    """
    paths = cat.file.where(F.col("storage") == storage).groupBy("full_path").agg(F.min("id").alias("file_id"))
    files = (listed.where(F.col("full_path").isNotNull()).join(paths, "full_path", "left")
             .where(F.col("admitted") | F.col("file_id").isNotNull()))
    # Several samples can list one path: the tags are those of each sample's own fetch.
    file_tags = missing_file_tags(cat, listed, storage) if file_tags is None else file_tags
    lacking = file_tags.groupBy("fetch_id", F.col("file_id").alias("_id")).agg(F.count(F.lit(1)).alias("new_tags"))
    links = cat.sample_file.select("sample_id", "file_id").distinct().withColumn("_linked", F.lit(True))
    stored = cat.file_tag.where(F.col("tag_id") == RAW_JSON).select("file_id").distinct().withColumn("_stored", F.lit(True))
    rows = (files.join(samples.select("sample_id", "id_sample_lims"), "id_sample_lims").withColumn("_id", _id_of_path(F.col("file_id"), storage))
            .join(lacking, ["fetch_id", "_id"], "left").join(links, ["sample_id", "file_id"], "left").join(stored, "file_id", "left"))
    return rows.select("sample_id", "full_path", "admitted", F.col("file_id").isNull().alias("new_file"),
                       (F.col("admitted") & F.col("_linked").isNull()).alias("new_link"),
                       F.coalesce("new_tags", F.lit(0)).alias("new_tags"), F.col("_stored").isNull().alias("new_json"))


def file_run_lane(cat: Catalog, with_index: bool = False, without: Optional[int] = None) -> DataFrame:
    """Per file, the smallest integer run, lane (and tag index) tag values; non-integer text is ignored.

    With ``without``, only files that lack that tag, found in the same pass.
    """
    tags = [RUN, LANE] + ([TAG_INDEX] if with_index else [])
    aggs = [F.min(F.when(F.col("tag_id") == RUN, as_int("value"))).alias("id_run"),
            F.min(F.when(F.col("tag_id") == LANE, as_int("value"))).alias("lane")]
    if with_index:
        aggs.append(F.min(F.when(F.col("tag_id") == TAG_INDEX, as_int("value"))).alias("tag_index"))
    if without is None:
        return cat.file_tag.where(F.col("tag_id").isin(tags)).groupBy("file_id").agg(*aggs)
    return (cat.file_tag.where(F.col("tag_id").isin(tags + [without])).groupBy("file_id")
            .agg(*aggs, F.bool_or(F.col("tag_id") == without).alias("_has")).where(~F.col("_has")).drop("_has"))


def enrich_lane_metrics(cat: Catalog, lane_metrics: DataFrame) -> DataFrame:
    """Instrument and completion tags for files lacking them, from their (run, lane) metrics."""
    files = cat.file.select(F.col("id").alias("file_id"))
    keys = (file_run_lane(cat, without=INSTRUMENT_NAME).join(files, "file_id", "left_semi")
            .where((F.col("id_run") > 0) & (F.col("lane") > 0)))
    lm = lane_metrics.select(F.col("id_run"), F.col("position").cast("bigint").alias("lane"), *LANE_METRICS_TO_TAG.keys())
    joined = keys.join(lm, ["id_run", "lane"], "inner")

    def text(c: str) -> Column:
        return time_text(c) if c in ("run_complete", "qc_complete") else F.col(c).cast("string")

    rows = unpivot_tags(joined, ["file_id"], LANE_METRICS_TO_TAG, as_text=text)
    return rows.groupBy("file_id", "tag_id").agg(F.min("value").alias("value"))


def lims_samples_of(cat: Catalog, lims_sample: DataFrame) -> DataFrame:
    """Catalog sample ids with their LIMS sample rows, joined through the LIMS sample id tag."""
    ids = cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).select("sample_id", F.col("value").alias("id_sample_lims"))
    return ids.join(lims_sample, "id_sample_lims", "inner")


def backfill_sample_tag(cat: Catalog, lims_sample: DataFrame, tag_id: int, column: str,
                        where: Optional[Column] = None) -> DataFrame:
    """A missing sample tag filled from a non-empty LIMS sample column (values as stored)."""
    have = cat.sample_tag.where(F.col("tag_id") == tag_id).select("sample_id")
    samples = cat.sample.select(F.col("id").alias("sample_id")).join(have, "sample_id", "left_anti")
    src = lims_sample if where is None else lims_sample.where(where)
    rows = lims_samples_of(cat, src).join(samples, "sample_id", "left_semi")
    value = F.col(column).cast("string")
    return (rows.select("sample_id", F.lit(int(tag_id)).cast("bigint").alias("tag_id"), nonempty(value).alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def enrich_study(cat: Catalog, lims_sample: DataFrame, flowcells: DataFrame, lims_study: DataFrame) -> DataFrame:
    """LIMS study id, external study id and study name for samples without a study name tag.

    All three come from one study: the smallest study id among the sample's sequencing-LIMS studies.
    """
    have = cat.sample_tag.where(F.col("tag_id") == STUDY_NAME).select("sample_id")
    samples = cat.sample.select(F.col("id").alias("sample_id")).join(have, "sample_id", "left_anti")
    studies = lims_study.where((F.col("id_lims") == SEQUENCING_LIMS) & F.col("name").isNotNull()).select(
        "id_study_tmp", "id_study_lims", "name")
    rows = (lims_samples_of(cat, lims_sample.select("id_sample_lims", "id_sample_tmp"))
            .join(samples, "sample_id", "left_semi")
            .join(flowcells.select("id_sample_tmp", "id_study_tmp"), "id_sample_tmp", "inner")
            .join(studies, "id_study_tmp", "inner"))
    best = rows.groupBy("sample_id").agg(F.min(F.struct("id_study_tmp", "id_study_lims", "name")).alias("s"))
    out = unpivot_tags(best.select("sample_id", "s.*"), ["sample_id"],
                       {"id_study_lims": LIMS_STUDY_ID, "id_study_lims_": EXTERNAL_STUDY_ID, "name": STUDY_NAME},
                       as_text=lambda c: F.col(c.rstrip("_")).cast("string"))
    return out.where(F.col("value") != "")


# A study name that starts like a study code: four digits, two letters, two letters.
STUDY_CODE_PATTERN = r"^[0-9]{4}-[A-Za-z]{2}-[A-Za-z]{2}"


def infer_study_code(cat: Catalog, pattern: str = STUDY_CODE_PATTERN) -> DataFrame:
    """For samples without a study code, each study name value that starts like one."""
    have = cat.sample_tag.where(F.col("tag_id") == STUDY_CODE).select("sample_id")
    return (cat.sample_tag.where((F.col("tag_id") == STUDY_NAME) & F.col("value").rlike(pattern))
            .join(have, "sample_id", "left_anti").select("sample_id", "value").distinct())


def _accession_rows(chosen: DataFrame, archive: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Per (file, tag), the smallest non-empty value among the chosen archive rows."""
    a = archive.select("sub_id", *[c for c in columns if c != "sub_id"])
    j = chosen.join(a, "sub_id", "inner")
    aggs = [F.min(nonempty(F.col(c).cast("string"))).alias(c) for c in columns]
    return unpivot_tags(j.groupBy("file_id").agg(*aggs), ["file_id"], columns)


def match_submissions(cat: Catalog, archive: DataFrame, fragments: Sequence[str] = ("phix", "_human")) -> DataFrame:
    """Submission id and accessions for BAM/CRAM files without an archived name.

    A submission matches on run and lane; the index must equal ``mux`` only when the file has
    one. Two equi-joins (with and without the index) replace a per-file loop; the smallest
    matching submission id is taken.
    """
    files = (cat.file.select(F.col("id").alias("file_id"), "full_path")
             .where(is_bam_or_cram("full_path") & ~path_has_any("full_path", fragments)))
    keys = (file_run_lane(cat, with_index=True, without=ARCHIVED_NAME).join(files, "file_id", "left_semi")
            .where(F.col("id_run").isNotNull() & F.col("lane").isNotNull()))
    subs = archive.select(F.col("run").alias("id_run"), F.col("lane").cast("bigint").alias("lane"), "mux", "sub_id")
    with_idx = (keys.where(F.col("tag_index").isNotNull())
                .join(subs, (keys["id_run"] == subs["id_run"]) & (keys["lane"] == subs["lane"])
                      & (keys["tag_index"] == subs["mux"]), "inner").select(keys["file_id"], subs["sub_id"]))
    no_idx = (keys.where(F.col("tag_index").isNull()).join(subs, ["id_run", "lane"], "inner").select("file_id", "sub_id"))
    chosen = with_idx.unionByName(no_idx).groupBy("file_id").agg(F.min("sub_id").alias("sub_id"))
    return _accession_rows(chosen, archive, SUBMISSION_TO_TAG)


def refresh_accessions(cat: Catalog, archive: DataFrame) -> DataFrame:
    """Accessions re-read by submission id for files with a submission id but no submission accession."""
    have = cat.file_tag.where(F.col("tag_id") == SUBMISSION_ACCESSION).select("file_id")
    chosen = (cat.file_tag.where(F.col("tag_id") == SUBMISSION_ID).join(have, "file_id", "left_anti")
              .select("file_id", as_int("value").alias("sub_id")).where(F.col("sub_id").isNotNull()).distinct())
    return _accession_rows(chosen, archive, ACCESSION_TO_TAG)


def submission_details(cat: Catalog, archive: DataFrame) -> DataFrame:
    """Archived name and size for files with a submission id, and the sample accession for their samples.

    Output (entity, id, tag_id, value). The name is the submission's smallest file name and the size
    its smallest known size; the sample accession is the smallest non-empty one over the sample's files.
    """
    subs = (cat.file_tag.where(F.col("tag_id") == SUBMISSION_ID)
            .select("file_id", as_int("value").alias("sub_id")).where(F.col("sub_id").isNotNull()).distinct())
    a = archive.select("sub_id", "file_name", "bytes", "ebi_sample_acc")
    j = subs.join(a, "sub_id", "inner")
    per_file = j.groupBy("file_id").agg(
        F.min(F.when(nonempty("file_name").isNotNull(), F.struct("file_name", F.col("bytes").isNull().alias("no_size"), "bytes"))).alias("f"),
        F.min(nonempty("ebi_sample_acc")).alias("acc"))
    file_rows = unpivot_tags(per_file.select("file_id", "f.file_name", "f.bytes"), ["file_id"],
                             {"file_name": ARCHIVED_NAME, "bytes": ARCHIVED_SIZE})
    file_rows = file_rows.where(F.col("value") != "").select(F.lit("file").alias("entity"), F.col("file_id").alias("id"),
                                                           "tag_id", "value")
    sample_rows = (cat.sample_file.select("sample_id", "file_id").join(per_file.where(F.col("acc").isNotNull()), "file_id", "inner")
                   .groupBy("sample_id").agg(F.min("acc").alias("value"))
                   .select(F.lit("sample").alias("entity"), F.col("sample_id").alias("id"),
                           F.lit(SAMPLE_ACCESSION).cast("bigint").alias("tag_id"), "value"))
    return file_rows.unionByName(sample_rows)


def advance_mark(flowcells: DataFrame, old_mark: Column) -> DataFrame:
    """The new high-water mark from the processed flowcell rows; it never moves back.

    One row: new_mark = greatest(old mark, latest processed update), rows = processed rows.
    """
    return flowcells.agg(F.max("last_updated").alias("_latest"), F.count(F.lit(1)).alias("rows")).select(
        F.greatest(old_mark, F.col("_latest")).alias("new_mark"), F.col("rows").cast("bigint").alias("rows"))

"""Jobs for the individual sync stages, each over the whole extracts and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.functions.values import ts_literal
from tagcatalog.jobs.sqlparts import (
    FLOWCELL_RUN_SQL, LATEST_ADMITTED_SQL, LISTED_SQL, sql_avu_int, sql_avu_min, sql_int, sql_stag,
)
from tagcatalog.model import (
    EXTERNAL_SAMPLE_ID, LAB_SAMPLE_NAME, LIBRARY_TYPE, LIMS_SAMPLE_ID, LIMS_STUDY_ID, MD5, FILE_TYPE, MANUAL_QC,
    SEQUENCING_LIMS, STORAGE_SEQ, TAXON, TOTAL_READS, load_catalog, load_sources,
)
from tagcatalog.operators import checks, enrich, writes
from tagcatalog.plans.store import CatalogStore
from tagcatalog.plans.sync import MARK_KEY
from tagcatalog.session import run_dir, stored
from tagcatalog.sources import listing as lst

# Standard sync parameters: the high-water mark of the previous run and the followed sponsor.
SYNC_MARK = "2018-07-01 00:00:00"
SPONSOR_KEYWORD = "venn"
EXTRA_STUDY_IDS = (3005, 3010)


def ingest_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing fetches parsed to one row per listed file with its admission flag.

    Fetches whose body is not a JSON array of listed objects are written whole to a quarantine
    table (fetch_id and raw body) under the shared folder.
    """
    listing = load_sources(spark, base_dir).listing
    lst.rejected_fetches(listing).write.mode("overwrite").parquet(run_dir(spark, "listing-quarantine"))
    return lst.listed_files(listing).select("fetch_id", "id_sample_lims", "full_path", "data_object", "size",
                                            "avu_count", "admitted")


INGEST_LISTING_SQL = f"""
SELECT fetch_id, id_sample_lims, full_path, data_object, size, avu_count, admitted FROM ({LISTED_SQL})
"""


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that appeared, vanished or changed between two fetches of a sample's listing, to find outdated catalog values."""
    return lst.fetch_changes(load_sources(spark, base_dir).listing)


LISTING_CHANGES_SQL = f"""
WITH files AS ({LISTED_SQL}),
 steps AS (SELECT fetch_id, id_sample_lims, lag(fetch_id) OVER (PARTITION BY id_sample_lims ORDER BY fetched_at, fetch_id) AS before
           FROM listing WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
 n AS (SELECT s.fetch_id, s.id_sample_lims, f.full_path, f.size, f.avus FROM steps s JOIN files f ON f.fetch_id = s.fetch_id WHERE s.before IS NOT NULL),
 o AS (SELECT s.fetch_id, s.id_sample_lims, f.full_path, f.size, f.avus FROM steps s JOIN files f ON f.fetch_id = s.before),
 nv AS (SELECT fetch_id, full_path, a.attribute AS attribute, list(DISTINCT a.value ORDER BY a.value) AS vals
        FROM (SELECT fetch_id, full_path, unnest(avus) AS a FROM n) WHERE a.value IS NOT NULL GROUP BY ALL),
 ov AS (SELECT fetch_id, full_path, a.attribute AS attribute, list(DISTINCT a.value ORDER BY a.value) AS vals
        FROM (SELECT fetch_id, full_path, unnest(avus) AS a FROM o) WHERE a.value IS NOT NULL GROUP BY ALL)
SELECT fetch_id, id_sample_lims, full_path, 'appeared' AS change, CAST(NULL AS VARCHAR) AS attribute,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.fetch_id = n.fetch_id AND o.full_path = n.full_path)
UNION ALL
SELECT fetch_id, id_sample_lims, full_path, 'vanished', NULL, NULL, NULL
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.fetch_id = n.fetch_id AND o.full_path = n.full_path)
UNION ALL
SELECT n.fetch_id, n.id_sample_lims, n.full_path, 'resized', NULL, CAST(o.size AS VARCHAR), CAST(n.size AS VARCHAR)
FROM n JOIN o ON o.fetch_id = n.fetch_id AND o.full_path = n.full_path WHERE o.size IS DISTINCT FROM n.size
UNION ALL
SELECT n.fetch_id, n.id_sample_lims, n.full_path, 'changed', v.attribute, array_to_string(v.old_vals, ','), array_to_string(v.new_vals, ',')
FROM n JOIN o ON o.fetch_id = n.fetch_id AND o.full_path = n.full_path
JOIN (SELECT fetch_id, full_path, attribute, ov.vals AS old_vals, nv.vals AS new_vals
      FROM nv FULL JOIN ov USING (fetch_id, full_path, attribute)) v ON v.fetch_id = n.fetch_id AND v.full_path = n.full_path
WHERE v.old_vals IS DISTINCT FROM v.new_vals
"""


def select_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies the sync follows: sponsor mentions the keyword, plus two fixed study ids."""
    return enrich.select_studies(load_sources(spark, base_dir).lims_study, SPONSOR_KEYWORD, EXTRA_STUDY_IDS)


SELECT_STUDIES_SQL = """
SELECT id_study_tmp, name FROM lims_study WHERE contains(lower(faculty_sponsor), 'venn') OR id_study_tmp IN (3005, 3010)
UNION
SELECT x, CAST(NULL AS VARCHAR) FROM (VALUES (3005), (3010)) v(x)
WHERE NOT EXISTS (SELECT 1 FROM lims_study s WHERE s.id_study_tmp = v.x)
"""


def changed_flowcells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowcell rows to look at: changed since the mark in a followed study, or of samples still without files."""
    cat = load_catalog(spark, base_dir)
    src = load_sources(spark, base_dir)
    studies = enrich.select_studies(src.lims_study, SPONSOR_KEYWORD)
    out = enrich.changed_flowcells(cat, src.lims_flowcell, src.lims_sample, studies, ts_literal(SYNC_MARK))
    return out.select("id_iseq_flowcell_tmp", "id_sample_tmp", "reason")


CHANGED_FLOWCELLS_SQL = """
WITH fc AS (
  SELECT f.*, (SELECT min(s.id_sample_lims) FROM lims_sample s WHERE s.id_sample_tmp = f.id_sample_tmp) AS lims_id,
    (f.id_lims = 'SQSCP' AND f.last_updated >= TIMESTAMP '2018-07-01 00:00:00'
     AND EXISTS (SELECT 1 FROM lims_study st WHERE st.id_study_tmp = f.id_study_tmp
                 AND contains(lower(st.faculty_sponsor), 'venn'))) AS changed
  FROM lims_flowcell f),
  bare AS (
  SELECT t.value FROM sample_tag t JOIN catalog_sample s ON s.id = t.sample_id
  WHERE t.tag_id = 1362 AND NOT EXISTS (SELECT 1 FROM sample_file l WHERE l.sample_id = s.id))
SELECT id_iseq_flowcell_tmp, id_sample_tmp, CASE WHEN coalesce(changed, FALSE) THEN 'changed' ELSE 'no_files' END AS reason
FROM fc WHERE coalesce(changed, FALSE) OR lims_id IN (SELECT value FROM bare)
"""


def attach_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flowcell row with its run, looked up by barcode in the lane metrics."""
    src = load_sources(spark, base_dir)
    return enrich.attach_run(src.lims_flowcell, src.lane_metrics).select(
        "id_iseq_flowcell_tmp", "flowcell_barcode", "position", "tag_index", "id_run")


ATTACH_RUN_SQL = f"SELECT id_iseq_flowcell_tmp, flowcell_barcode, position, tag_index, id_run FROM ({FLOWCELL_RUN_SQL})"


def update_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pending table from empty after all listing fetches: sequencing-LIMS flowcell rows still without a file."""
    src = load_sources(spark, base_dir)
    seen = enrich.attach_run(src.lims_flowcell.where(F.col("id_lims") == SEQUENCING_LIMS), src.lane_metrics)
    listed = enrich.listed_lanelets(lst.listed_files(src.listing))
    return enrich.update_pending(None, seen, listed).select(F.col("id").alias("id_iseq_flowcell_tmp"), "missing_file")


UPDATE_PENDING_SQL = f"""
WITH k AS (SELECT DISTINCT {sql_avu_int('o', 'id_run')} AS id_run, {sql_avu_int('o', 'lane')} AS lane,
                  {sql_avu_int('o', 'tag_index')} AS tag_index
           FROM ({LISTED_SQL}) o WHERE admitted)
SELECT f.id_iseq_flowcell_tmp,
       NOT EXISTS (SELECT 1 FROM k WHERE k.id_run = f.id_run AND k.lane = f.position
                   AND k.tag_index IS NOT DISTINCT FROM f.tag_index) AS missing_file
FROM ({FLOWCELL_RUN_SQL}) f WHERE f.id_lims = 'SQSCP'
"""


def advance_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new high-water mark after processing the sequencing-LIMS rows changed since the old mark.

    The mark is saved to a store's state table as the run's last write; it never moves back.
    """
    fc = load_sources(spark, base_dir).lims_flowcell
    mark = ts_literal(SYNC_MARK)
    processed = fc.where((F.col("id_lims") == SEQUENCING_LIMS) & (F.col("last_updated") >= mark))
    result = stored(enrich.advance_mark(processed, mark), "new-mark")
    store = CatalogStore(spark, load_catalog(spark, base_dir), run_dir(spark, "mark"))
    store.put_state("kv", result.select(F.lit(MARK_KEY).alias("kv_key"),
                                        F.date_format("new_mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("kv_value")),
                    "r0001", 17)
    return result


ADVANCE_MARK_SQL = """
SELECT greatest(TIMESTAMP '2018-07-01 00:00:00', max(last_updated)) AS new_mark, CAST(count(*) AS BIGINT) AS rows
FROM lims_flowcell WHERE id_lims = 'SQSCP' AND last_updated >= TIMESTAMP '2018-07-01 00:00:00'
"""


def listing_to_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag rows for the admitted files of each sample's latest listing, through the attribute mapping."""
    listing = load_sources(spark, base_dir).listing
    files = lst.latest_listed_files(listing)
    return enrich.listing_to_tags(files, enrich.mapping_frame(spark, enrich.AVU_TO_FILE_TAG),
                                  enrich.mapping_frame(spark, enrich.AVU_TO_SAMPLE_TAG))


def _mapping_values(mapping: dict) -> str:
    return ", ".join(f"('{k}', {v})" for k, v in mapping.items())


LISTING_TO_TAGS_SQL = f"""
WITH f AS ({LATEST_ADMITTED_SQL}),
     a AS (SELECT full_path, id_sample_lims, unnest(avus) AS a FROM f),
     m(attribute, tag_id) AS (VALUES {_mapping_values(enrich.AVU_TO_FILE_TAG)}),
     sm(attribute, tag_id) AS (VALUES {_mapping_values(enrich.AVU_TO_SAMPLE_TAG)})
SELECT DISTINCT * FROM (
  SELECT 'file' AS entity, a.full_path AS entity_key, CAST(m.tag_id AS BIGINT) AS tag_id, a.a.value AS value
  FROM a JOIN m ON m.attribute = a.a.attribute WHERE a.a.value IS NOT NULL AND a.a.value <> ''
  UNION ALL SELECT 'file', full_path, CAST(1 AS BIGINT), '' FROM f
  UNION ALL SELECT 'file', full_path, CAST(8 AS BIGINT), CAST(size AS VARCHAR) FROM f WHERE size IS NOT NULL
  UNION ALL
  SELECT 'sample', a.id_sample_lims, CAST(sm.tag_id AS BIGINT), a.a.value
  FROM a JOIN sm ON sm.attribute = a.a.attribute WHERE a.a.value IS NOT NULL AND a.a.value <> '')
"""


def _latest_keys(spark: SparkSession, base_dir: str):
    src = load_sources(spark, base_dir)
    files = enrich.lanelet_keys(lst.latest_listed_files(src.listing, admitted_only=False))
    fc = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    return src, files, fc


def match_flowcells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowcell fields copied to file tags for listed files matched on run, lane and index."""
    src, files, fc = _latest_keys(spark, base_dir)
    files = files.where(F.col("admitted") & F.col("id_run").isNotNull() & F.col("lane").isNotNull())
    matched = enrich.match_flowcells(files.select("full_path", "id_run", "lane", "tag_index").distinct(), fc)
    return enrich.flowcell_tags(matched, src.lims_flowcell).select("full_path", "id_iseq_flowcell_tmp", "tag_id", "value")


MATCH_FLOWCELLS_SQL = f"""
WITH f AS (SELECT DISTINCT full_path, {sql_avu_int('o', 'id_run')} AS id_run, {sql_avu_int('o', 'lane')} AS lane,
                  {sql_avu_int('o', 'tag_index')} AS tag_index FROM ({LATEST_ADMITTED_SQL}) o),
     m AS (SELECT f.full_path, c.* FROM f JOIN ({FLOWCELL_RUN_SQL}) c
             ON c.id_run = f.id_run AND c.position = f.lane AND c.tag_index IS NOT DISTINCT FROM f.tag_index
           WHERE f.id_run IS NOT NULL AND f.lane IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY f.full_path, f.id_run, f.lane, f.tag_index
                                      ORDER BY c.last_updated NULLS LAST, c.id_iseq_flowcell_tmp) = 1)
SELECT DISTINCT * FROM (
  SELECT full_path, id_iseq_flowcell_tmp, CAST(3564 AS BIGINT) AS tag_id, CAST(requested_insert_size_from AS VARCHAR) AS value FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3565, CAST(requested_insert_size_to AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3566, CAST(forward_read_length AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3568, CAST(reverse_read_length AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3571, CAST(position AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3582, CAST(is_r_and_d AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3580, CAST(external_release AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3613, CAST(legacy_library_id AS VARCHAR) FROM m
  UNION ALL SELECT full_path, id_iseq_flowcell_tmp, 3614, CAST(id_library_lims AS VARCHAR) FROM m)
WHERE value IS NOT NULL
"""


def archive_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored listing JSON for catalog files lacking it, rejected ones too, with the matched flowcell run when there is one."""
    cat = load_catalog(spark, base_dir)
    src, files, fc = _latest_keys(spark, base_dir)
    catalog_paths = cat.file.where(F.col("storage") == STORAGE_SEQ).groupBy("full_path").agg(F.min("id").alias("file_id"))
    f = files.join(catalog_paths, "full_path", "inner")
    keys = f.select("full_path", "id_run", "lane", "tag_index").distinct()
    matched = enrich.match_flowcells(keys, fc).select("full_path", "id_iseq_flowcell_tmp").distinct()
    f = f.join(matched, "full_path", "left")
    return enrich.archive_raw_json(cat, f, src.lims_flowcell)


def backfill_from_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Library types for files without one, taken from the stored listing JSON."""
    return enrich.backfill_from_json(load_catalog(spark, base_dir), LIBRARY_TYPE, "library_type")


BACKFILL_FROM_JSON_SQL = """
WITH d AS (SELECT file_id, from_json(value, '{"file":{"avus":[{"attribute":"VARCHAR","value":"VARCHAR"}]}}') AS j
           FROM file_tag t WHERE tag_id = 3575 AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND NOT EXISTS (SELECT 1 FROM file_tag x WHERE x.file_id = t.file_id AND x.tag_id = 3592)),
     a AS (SELECT file_id, unnest(j.file.avus) AS a FROM d)
SELECT DISTINCT file_id, a.value AS value FROM a
WHERE a.attribute = 'library_type' AND a.value IS NOT NULL AND a.value <> ''
"""


def enrich_lane_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instrument and completion-time tags for files lacking them, from lane metrics."""
    return enrich.enrich_lane_metrics(load_catalog(spark, base_dir), load_sources(spark, base_dir).lane_metrics)


ENRICH_LANE_METRICS_SQL = f"""
WITH f AS (
  SELECT c.id AS file_id,
         (SELECT min({sql_int('t.value')}) FROM file_tag t WHERE t.file_id = c.id AND t.tag_id = 3578) AS id_run,
         (SELECT min({sql_int('t.value')}) FROM file_tag t WHERE t.file_id = c.id AND t.tag_id = 3571) AS lane
  FROM catalog_file c WHERE NOT EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = c.id AND t.tag_id = 3596)),
  j AS (SELECT f.file_id, m.* FROM f JOIN lane_metrics m ON m.id_run = f.id_run AND m.position = f.lane
        WHERE f.id_run > 0 AND f.lane > 0)
SELECT file_id, tag_id, min(value) AS value FROM (
  SELECT file_id, CAST(3596 AS BIGINT) AS tag_id, instrument_name AS value FROM j
  UNION ALL SELECT file_id, 3597, instrument_model FROM j
  UNION ALL SELECT file_id, 3598, strftime(run_complete, '%Y-%m-%d %H:%M:%S') FROM j
  UNION ALL SELECT file_id, 3599, strftime(qc_complete, '%Y-%m-%d %H:%M:%S') FROM j)
WHERE value IS NOT NULL GROUP BY file_id, tag_id
"""


def backfill_sample_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing lab sample names, external sample ids (sequencing LIMS only) and taxa filled from LIMS samples."""
    cat = load_catalog(spark, base_dir)
    ls = load_sources(spark, base_dir).lims_sample
    return (enrich.backfill_sample_tag(cat, ls, LAB_SAMPLE_NAME, "lab_sample_id")
            .unionByName(enrich.backfill_sample_tag(cat, ls, EXTERNAL_SAMPLE_ID, "name", F.col("id_lims") == SEQUENCING_LIMS))
            .unionByName(enrich.backfill_sample_tag(cat, ls, TAXON, "taxon_id")))


def _backfill_sql(tag: int, expr: str, where: str = "TRUE") -> str:
    return f"""
  SELECT DISTINCT s.id AS sample_id, CAST({tag} AS BIGINT) AS tag_id, {expr} AS value
  FROM catalog_sample s JOIN sample_tag k ON k.sample_id = s.id AND k.tag_id = 1362
  JOIN lims_sample l ON l.id_sample_lims = k.value
  WHERE ({where}) AND {expr} IS NOT NULL AND trim({expr}, ' ') <> ''
    AND NOT EXISTS (SELECT 1 FROM sample_tag x WHERE x.sample_id = s.id AND x.tag_id = {tag})"""


BACKFILL_SAMPLE_TAG_SQL = (_backfill_sql(3586, "l.lab_sample_id") + "\nUNION ALL" +
                           _backfill_sql(3585, "l.name", "l.id_lims = 'SQSCP'") + "\nUNION ALL" +
                           _backfill_sql(3600, "CAST(l.taxon_id AS VARCHAR)"))


def enrich_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIMS study id, external study id and study name for samples without a study name."""
    src = load_sources(spark, base_dir)
    return enrich.enrich_study(load_catalog(spark, base_dir), src.lims_sample, src.lims_flowcell, src.lims_study)


ENRICH_STUDY_SQL = """
WITH c AS (
  SELECT s.id AS sample_id, st.id_study_tmp, st.id_study_lims, st.name
  FROM catalog_sample s JOIN sample_tag k ON k.sample_id = s.id AND k.tag_id = 1362
  JOIN lims_sample l ON l.id_sample_lims = k.value
  JOIN lims_flowcell f ON f.id_sample_tmp = l.id_sample_tmp
  JOIN lims_study st ON st.id_study_tmp = f.id_study_tmp
  WHERE st.id_lims = 'SQSCP' AND st.name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sample_tag x WHERE x.sample_id = s.id AND x.tag_id = 3594)
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY st.id_study_tmp) = 1)
SELECT * FROM (
  SELECT sample_id, CAST(3560 AS BIGINT) AS tag_id, id_study_lims AS value FROM c
  UNION ALL SELECT sample_id, 3593, id_study_lims FROM c
  UNION ALL SELECT sample_id, 3594, name FROM c)
WHERE value IS NOT NULL AND value <> ''
"""


def match_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission id and accessions for BAM/CRAM files not yet archived, matched on run, lane and index."""
    return enrich.match_submissions(load_catalog(spark, base_dir), load_sources(spark, base_dir).archive_submission)


def _file_int(tag: int) -> str:
    return f"(SELECT min({sql_int('t.value')}) FROM file_tag t WHERE t.file_id = c.id AND t.tag_id = {tag})"


def _accession_union(chosen: str, columns: dict) -> str:
    parts = []
    for col, tag in columns.items():
        parts.append(f"SELECT ch.file_id, CAST({tag} AS BIGINT) AS tag_id, "
                     f"min(CASE WHEN trim(CAST(a.{col} AS VARCHAR), ' ') <> '' THEN CAST(a.{col} AS VARCHAR) END) AS value "
                     f"FROM {chosen} ch JOIN archive_submission a ON a.sub_id = ch.sub_id GROUP BY ch.file_id")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL"


MATCH_SUBMISSIONS_SQL = f"""
WITH f AS (
  SELECT c.id AS file_id, {_file_int(3578)} AS id_run, {_file_int(3571)} AS lane, {_file_int(3569)} AS tag_index
  FROM catalog_file c
  WHERE (ends_with(c.full_path, '.bam') OR ends_with(c.full_path, '.cram'))
    AND NOT contains(lower(c.full_path), 'phix') AND NOT contains(lower(c.full_path), '_human')
    AND NOT EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = c.id AND t.tag_id = 3607)),
  chosen AS (
  SELECT f.file_id, min(a.sub_id) AS sub_id FROM f JOIN archive_submission a
    ON a.run = f.id_run AND a.lane = f.lane AND (f.tag_index IS NULL OR a.mux = f.tag_index)
  WHERE f.id_run IS NOT NULL AND f.lane IS NOT NULL GROUP BY f.file_id)
{_accession_union('chosen', enrich.SUBMISSION_TO_TAG)}
"""


def refresh_accessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accessions re-read by submission id for files missing the submission accession."""
    return enrich.refresh_accessions(load_catalog(spark, base_dir), load_sources(spark, base_dir).archive_submission)


REFRESH_ACCESSIONS_SQL = f"""
WITH chosen AS (
  SELECT DISTINCT t.file_id, {sql_int('t.value')} AS sub_id FROM file_tag t
  WHERE t.tag_id = 3608 AND NOT EXISTS (SELECT 1 FROM file_tag x WHERE x.file_id = t.file_id AND x.tag_id = 3610))
{_accession_union('chosen', enrich.ACCESSION_TO_TAG)}
"""


def submission_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived file name and size for submitted files, and the archive sample accession for their samples."""
    return enrich.submission_details(load_catalog(spark, base_dir), load_sources(spark, base_dir).archive_submission)


SUBMISSION_DETAILS_SQL = f"""
WITH s AS (SELECT DISTINCT t.file_id, {sql_int('t.value')} AS sub_id FROM file_tag t WHERE t.tag_id = 3608),
     j AS (SELECT s.file_id, a.* FROM s JOIN archive_submission a ON a.sub_id = s.sub_id),
     nm AS (SELECT file_id, file_name, bytes FROM j WHERE file_name IS NOT NULL AND trim(file_name, ' ') <> ''
            QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY file_name, bytes NULLS LAST) = 1),
     acc AS (SELECT file_id, min(CASE WHEN trim(ebi_sample_acc, ' ') <> '' THEN ebi_sample_acc END) AS acc FROM j GROUP BY file_id)
SELECT * FROM (
  SELECT 'file' AS entity, file_id AS id, CAST(3607 AS BIGINT) AS tag_id, file_name AS value FROM nm
  UNION ALL SELECT 'file', file_id, 3609, CAST(bytes AS VARCHAR) FROM nm
  UNION ALL
  SELECT 'sample', l.sample_id, 3587, min(acc.acc) FROM sample_file l JOIN acc ON acc.file_id = l.file_id
  WHERE acc.acc IS NOT NULL GROUP BY l.sample_id)
WHERE value IS NOT NULL AND value <> ''
"""


def refetch_missing_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples whose files lack the stored listing JSON, so their listing is fetched again."""
    return enrich.refetch_missing_json(load_catalog(spark, base_dir))


REFETCH_MISSING_JSON_SQL = f"""
SELECT l.sample_id, {sql_stag('l.sample_id', 1362)} AS id_sample_lims, CAST(count(DISTINCT l.file_id) AS BIGINT) AS files_without_json
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE NOT EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = f.id AND t.tag_id = 3575)
GROUP BY l.sample_id
"""


def register_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Get-or-create catalog ids for every admitted listed path (storage 1)."""
    cat = load_catalog(spark, base_dir)
    files = lst.listed_files(load_sources(spark, base_dir).listing).where(F.col("admitted"))
    return writes.register_files(cat, files.select("full_path", F.col("data_object").alias("filename")), STORAGE_SEQ).select(
        "full_path", "filename", "existing", "id")


def register_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIMS samples of flowcell rows that have no catalog sample yet, with their latest study.

    Each new sample is appended to a catalog store as a catalog sample row with its LIMS sample id
    (1362) and LIMS study id (3560) tags, under a provenance note.
    """
    cat = load_catalog(spark, base_dir)
    src = load_sources(spark, base_dir)
    new = stored(writes.register_samples(cat, src.lims_flowcell, src.lims_sample, src.lims_study), "new-samples")
    store = CatalogStore(spark, cat, run_dir(spark, "register-samples"))
    req = spark.createDataFrame([("lims", "new samples from flowcell data", None)], "source string, rationale string, day string")
    notes = writes.register_notes(None, req)
    store.append("note", notes.drop("existing"), "r0001", 1)
    note = F.lit(int(notes.first()["id"]))
    rows, tags = writes.new_sample_rows(new, note)
    store.append("sample", rows, "r0001", 2)
    store.append("sample_tag", writes.tag_table_rows(
        writes.add_tags(store.catalog(before=("r0001", 2)), "sample", tags, [LIMS_SAMPLE_ID, LIMS_STUDY_ID]),
        "sample", note), "r0001", 2)
    return new


REGISTER_SAMPLES_SQL = """
WITH fc AS (
  SELECT l.id_sample_lims, f.id_study_tmp FROM lims_flowcell f JOIN lims_sample l ON l.id_sample_tmp = f.id_sample_tmp
  WHERE l.id_sample_lims IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sample_tag t WHERE t.tag_id = 1362 AND t.value = l.id_sample_lims)
  QUALIFY row_number() OVER (PARTITION BY l.id_sample_lims
                             ORDER BY f.last_updated DESC NULLS LAST, f.id_iseq_flowcell_tmp DESC) = 1)
SELECT fc.id_sample_lims, s.id_study_lims FROM fc LEFT JOIN lims_study s ON s.id_study_tmp = fc.id_study_tmp
"""


def link_samples_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-file links implied by the listing that the catalog does not hold yet."""
    cat = load_catalog(spark, base_dir)
    files = lst.listed_files(load_sources(spark, base_dir).listing).where(F.col("admitted"))
    paths = cat.file.where(F.col("storage") == STORAGE_SEQ).select(F.col("id").alias("file_id"), "full_path")
    samples = cat.sample_tag.where(F.col("tag_id") == 1362).select("sample_id", F.col("value").alias("id_sample_lims"))
    pairs = files.select("full_path", "id_sample_lims").join(paths, "full_path", "inner").join(samples, "id_sample_lims", "inner")
    return writes.link_samples_files(cat, pairs)


LINK_SAMPLES_FILES_SQL = f"""
SELECT DISTINCT t.sample_id, c.id AS file_id
FROM ({LISTED_SQL}) o JOIN catalog_file c ON c.full_path = o.full_path AND c.storage = 1
JOIN sample_tag t ON t.tag_id = 1362 AND t.value = o.id_sample_lims
WHERE o.admitted AND NOT EXISTS (SELECT 1 FROM sample_file l WHERE l.sample_id = t.sample_id AND l.file_id = c.id)
"""


def manifest_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed paths missing from the catalog ('listing_only') and catalog paths no longer listed ('catalog_only')."""
    cat = load_catalog(spark, base_dir)
    listed = lst.latest_listed_files(load_sources(spark, base_dir).listing).select("full_path")
    stored = cat.file.where(F.col("storage") == STORAGE_SEQ).select("full_path")
    return checks.manifest_diff(listed, stored, ["full_path"], "listing_only", "catalog_only")


MANIFEST_DIFF_SQL = f"""
WITH l AS (SELECT full_path FROM ({LATEST_ADMITTED_SQL})), c AS (SELECT full_path FROM catalog_file WHERE storage = 1)
SELECT 'listing_only' AS side, full_path FROM l WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.full_path = l.full_path)
UNION ALL
SELECT 'catalog_only', full_path FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.full_path = c.full_path)
"""

# Listing attribute -> catalog tag compared by the agreement check.
AGREEMENT_PAIRS = {"md5": MD5, "total_reads": TOTAL_READS, "manual_qc": MANUAL_QC, "type": FILE_TYPE}


def column_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """For paths in both catalog and listing, how many agree on md5, reads, QC and type."""
    cat = load_catalog(spark, base_dir)
    stated = F.struct(*(lst.avu_value("avus", a).alias(f"l_{a}") for a in AGREEMENT_PAIRS))
    listed = (lst.listed_files(load_sources(spark, base_dir).listing)
              .groupBy("full_path").agg(F.max_by(stated, F.struct("fetched_at", "fetch_id")).alias("l")).select("full_path", "l.*"))
    tags = (cat.file_tag.where(F.col("tag_id").isin(list(AGREEMENT_PAIRS.values())))
            .join(cat.file.select(F.col("id").alias("file_id"), "full_path"), "file_id", "inner")
            .groupBy("full_path").agg(*[F.min(F.when(F.col("tag_id") == t, F.col("value"))).alias(f"c_{a}")
                                        for a, t in AGREEMENT_PAIRS.items()]))
    paths = cat.file.select("full_path").distinct()
    stored = paths.join(tags, "full_path", "left")
    return checks.column_agreement(listed, stored, "full_path", {a: (f"l_{a}", f"c_{a}") for a in AGREEMENT_PAIRS})


def _agree_sql(attr: str, tag: int) -> str:
    return (f"SELECT '{attr}' AS attribute, CAST(count(*) AS BIGINT) AS shared, "
            f"CAST(count(*) FILTER (WHERE {sql_avu_min('o', attr)} = "
            f"(SELECT min(t.value) FROM file_tag t JOIN catalog_file c ON c.id = t.file_id "
            f"WHERE c.full_path = o.full_path AND t.tag_id = {tag})) AS BIGINT) AS agree FROM o")


COLUMN_AGREEMENT_SQL = f"""
WITH o AS (SELECT * FROM ({LISTED_SQL}) x
           WHERE EXISTS (SELECT 1 FROM catalog_file c WHERE c.full_path = x.full_path)
           QUALIFY row_number() OVER (PARTITION BY full_path ORDER BY fetched_at DESC, fetch_id DESC) = 1)
""" + " UNION ALL ".join(_agree_sql(a, t) for a, t in AGREEMENT_PAIRS.items())


def check_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each QC-passed lanelet's LIMS study shows in the listing's study attribute."""
    src = load_sources(spark, base_dir)
    fc = enrich.attach_run(src.lims_flowcell.where(F.col("manual_qc") == 1), src.lane_metrics).where(F.col("id_run").isNotNull())
    fc = fc.join(src.lims_study.select("id_study_tmp", F.col("id_study_lims").alias("lims_study")), "id_study_tmp", "left")
    files = enrich.lanelet_keys(lst.latest_listed_files(src.listing)).withColumn("study", lst.avu_value("avus", "study_id"))
    per_key = files.groupBy("id_run", "lane", "tag_index").agg(F.min("study").alias("listing_study"))
    cond = [fc["id_run"] == per_key["id_run"], fc["position"] == per_key["lane"], fc["tag_index"].eqNullSafe(per_key["tag_index"])]
    j = fc.join(per_key, cond, "left")
    return j.select("id_iseq_flowcell_tmp", "lims_study", "listing_study",
                    F.col("lims_study").eqNullSafe(F.col("listing_study")).alias("agree"))


CHECK_PROPAGATION_SQL = f"""
WITH k AS (SELECT {sql_avu_int('o', 'id_run')} AS id_run, {sql_avu_int('o', 'lane')} AS lane,
                  {sql_avu_int('o', 'tag_index')} AS tag_index, {sql_avu_min('o', 'study_id')} AS study
           FROM ({LATEST_ADMITTED_SQL}) o),
     f AS (SELECT c.id_iseq_flowcell_tmp, c.id_run, c.position, c.tag_index,
                  (SELECT s.id_study_lims FROM lims_study s WHERE s.id_study_tmp = c.id_study_tmp) AS lims_study
           FROM ({FLOWCELL_RUN_SQL}) c WHERE c.manual_qc = 1 AND c.id_run IS NOT NULL)
SELECT f.id_iseq_flowcell_tmp, f.lims_study, s.listing_study, f.lims_study IS NOT DISTINCT FROM s.listing_study AS agree
FROM f LEFT JOIN (SELECT id_run, lane, tag_index, min(study) AS listing_study FROM k GROUP BY 1, 2, 3) s
  ON s.id_run = f.id_run AND s.lane = f.position AND s.tag_index IS NOT DISTINCT FROM f.tag_index
"""

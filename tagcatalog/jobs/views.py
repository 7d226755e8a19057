"""View, filter and report jobs over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.jobs.sqlparts import sql_fhas, sql_ftag, sql_int, sql_norm, sql_num, sql_shas, sql_stag, sql_superseded
from tagcatalog.model import (
    FILE_TYPE, LANE, MANUAL_QC, RUN, SAMPLE_CODE, STUDY_CODE, STUDY_NAME, SUPPLIER_NAME, TAG_INDEX, TAXON, TOTAL_READS,
    COMMON_NAME, load_catalog,
)
from tagcatalog.operators import filters, reports, views, writes, enrich
from tagcatalog.plans import manifest as mf

WANTED_TAXA = ("5833", "36329")


def tag_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """File tag rows with the tag's name and type; rows of missing files or unknown tags drop out."""
    return views.tag_view(load_catalog(spark, base_dir), "file")


TAG_VIEW_SQL = """
SELECT t.id, t.file_id, t.tag_id, d.name AS tag_name, d.type AS tag_type, t.value, t.note_id
FROM file_tag t JOIN tag_dict d ON d.id = t.tag_id
WHERE EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = t.file_id)
"""


def sample_file_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-file links with the file path, name and size."""
    return views.sample_file_view(load_catalog(spark, base_dir), with_size=True)


SAMPLE_FILE_VIEW_SQL = f"""
SELECT l.id AS link_id, l.sample_id, l.file_id, f.full_path, f.filename,
       (SELECT min({sql_int('t.value')}) FROM file_tag t WHERE t.file_id = f.id AND t.tag_id = 8) AS size
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
"""


def pivot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both pivot views in one frame: one row per file or sample (``entity``, ``entity_id``).

    Tag columns are the union of both views' columns; a tag that only one kind of entity carries
    is NULL on the other kind's rows. Files also carry ``full_path``.
    """
    cat = load_catalog(spark, base_dir)
    files = views.pivot_tags(cat, "file").withColumnRenamed("file_id", "entity_id")
    samples = views.pivot_tags(cat, "sample").withColumnRenamed("sample_id", "entity_id")
    return (files.select(F.lit("file").alias("entity"), "*")
            .unionByName(samples.select(F.lit("sample").alias("entity"), "*"), allowMissingColumns=True))


def pivot_file_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalog file, one column per pivoted tag in use, multi-values joined with '|'."""
    return views.pivot_tags(load_catalog(spark, base_dir), "file")


def pivot_sample_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalog sample, one column per pivoted tag in use, multi-values joined with '|'."""
    return views.pivot_tags(load_catalog(spark, base_dir), "sample")


def files_with_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that have a read count, with that count as a number."""
    return views.files_with_reads(load_catalog(spark, base_dir))


FILES_WITH_READS_SQL = f"""
SELECT DISTINCT f.id AS file_id, f.full_path, t.value, {sql_int('t.value')} AS reads
FROM catalog_file f JOIN file_tag t ON t.file_id = f.id AND t.tag_id = 3577
"""

TAG_VALUE_COLUMNS = {"run": RUN, "lane": LANE, "tag_index": TAG_INDEX, "file_type": FILE_TYPE,
                     "reads": TOTAL_READS, "manual_qc": MANUAL_QC}


def tag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run, lane, index, type, reads and QC of every catalog file as columns (smallest value, NULL when absent)."""
    return views.tag_values(load_catalog(spark, base_dir), "file", TAG_VALUE_COLUMNS)


TAG_VALUES_SQL = "SELECT f.id AS file_id, " + ", ".join(
    f"{sql_ftag('f.id', t)} AS {n}" for n, t in TAG_VALUE_COLUMNS.items()) + " FROM catalog_file f"


def tag_coalesce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample's display code: its sample code, else its supplier name, and which tag supplied it."""
    return views.tag_coalesce(load_catalog(spark, base_dir), "sample", [SAMPLE_CODE, SUPPLIER_NAME])


TAG_COALESCE_SQL = f"""
SELECT s.id AS sample_id, coalesce({sql_stag('s.id', 3561)}, {sql_stag('s.id', 3589)}) AS code,
       CAST(CASE WHEN {sql_stag('s.id', 3561)} IS NOT NULL THEN 3561
                 WHEN {sql_stag('s.id', 3589)} IS NOT NULL THEN 3589 END AS BIGINT) AS source
FROM catalog_sample s
"""


def with_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog samples of the wanted taxa (any of their taxon values)."""
    cat = load_catalog(spark, base_dir)
    return filters.with_tag_in(cat.sample.select(F.col("id").alias("sample_id")), cat, "sample", TAXON, WANTED_TAXA)


WITH_TAG_SQL = f"""
SELECT s.id AS sample_id FROM catalog_sample s WHERE {sql_shas('s.id', 3600, "t.value IN ('5833', '36329')")}
"""


def without_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog files with no blocked value: GBS library, R&D, zero size or zero reads."""
    cat = load_catalog(spark, base_dir)
    tests = [*filters.blocked_file_tests().values(), filters.size_zero_test()]
    return filters.without_tag(cat.file.select(F.col("id").alias("file_id")), cat, "file", tests)


WITHOUT_TAG_SQL = f"""
SELECT f.id AS file_id FROM catalog_file f
WHERE NOT {sql_fhas('f.id', 3592, sql_norm('t.value') + " = 'gbs'")}
  AND NOT {sql_fhas('f.id', 3582, sql_num('t.value') + ' = 1')}
  AND NOT {sql_fhas('f.id', 8, sql_num('t.value') + ' = 0')}
  AND NOT {sql_fhas('f.id', 3577, sql_num('t.value') + ' = 0')}
"""

# Files over a million reads that are not BAM, in samples of the wanted taxa or of P. vivax.
SELECT_BY_TAGS_PREDICATE = mf.AllOf((
    mf.AnyOf((mf.Leaf("sample", TAXON, "IN", WANTED_TAXA), mf.Leaf("sample", COMMON_NAME, "=", "Plasmodium vivax"))),
    mf.Leaf("file", TOTAL_READS, ">", 1000000),
    mf.Leaf("file", FILE_TYPE, "!=", "bam"),
))


def select_by_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links satisfying a boolean tree of tag comparisons, each leaf true if any value satisfies it."""
    return mf.select_by_tags(load_catalog(spark, base_dir), SELECT_BY_TAGS_PREDICATE)


SELECT_BY_TAGS_SQL = f"""
SELECT l.sample_id, l.file_id FROM sample_file l
WHERE EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
  AND EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = l.file_id)
  AND ({sql_shas('l.sample_id', 3600, "t.value IN ('5833', '36329')")}
       OR {sql_shas('l.sample_id', 3591, "t.value = 'Plasmodium vivax'")})
  AND {sql_fhas('l.file_id', 3577, sql_num('t.value') + ' > 1000000')}
  AND {sql_fhas('l.file_id', 3576, "t.value <> 'bam'")}
"""


def exclude_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog files whose path has no phiX or human split fragment."""
    cat = load_catalog(spark, base_dir)
    return filters.exclude_paths(cat.file.select(F.col("id").alias("file_id"), "full_path"), mf.SPLIT_PATH_FRAGMENTS)


EXCLUDE_PATHS_SQL = """
SELECT id AS file_id, full_path FROM catalog_file
WHERE NOT contains(lower(full_path), '_phix') AND NOT contains(lower(full_path), '_human')
"""


def drop_superseded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog files that are not a BAM with a CRAM twin holding the same data."""
    cat = load_catalog(spark, base_dir)
    return filters.drop_superseded(cat.file.select(F.col("id").alias("file_id")), cat)


DROP_SUPERSEDED_SQL = f"SELECT f.id AS file_id FROM catalog_file f WHERE NOT {sql_superseded('f.id')}"


def link_same_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-data relations: each storage-1 BAM is the parent of the CRAM at the same path."""
    return writes.link_same_data(load_catalog(spark, base_dir))


LINK_SAME_DATA_SQL = """
SELECT p.id AS parent, c.id AS child, CAST(3595 AS BIGINT) AS relation
FROM catalog_file p JOIN catalog_file c ON c.full_path = replace(p.full_path, '.bam', '.cram')
WHERE p.storage = 1 AND c.storage = 1 AND contains(p.full_path, '.bam')
"""


def release_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog files allowed into release 6.2."""
    cat = load_catalog(spark, base_dir)
    return filters.release_gate(cat.file.select(F.col("id").alias("file_id")), cat, "6.2")


RELEASE_GATE_SQL = f"""
SELECT f.id AS file_id FROM catalog_file f
WHERE {sql_fhas('f.id', 3605, "rtrim(t.value, ' ') = '6.2'")}
   OR (NOT {sql_fhas('f.id', 3581, "rtrim(t.value, ' ') = '0'")} AND NOT {sql_fhas('f.id', 3606, "rtrim(t.value, ' ') = '6.2'")})
"""

# Block lists of the study exclusion job; a NULL entry blocks nothing.
BLOCKED_STUDY_CODES = ("1005-AB-CD", None)
BLOCKED_STUDY_NAMES = ("Malaria Vector Kwale", None)


def exclude_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links whose projected study code and study name are not blocked; a NULL study passes."""
    cat = load_catalog(spark, base_dir)
    studies = views.tag_values(cat, "sample", {"study": STUDY_CODE, "study_name": STUDY_NAME}, keep_untagged=False)
    links = cat.sample_file.select("sample_id", "file_id").join(studies, "sample_id", "left")
    return filters.exclude_studies(links, BLOCKED_STUDY_CODES, BLOCKED_STUDY_NAMES)


EXCLUDE_STUDIES_SQL = f"""
SELECT * FROM (
  SELECT l.sample_id, l.file_id, {sql_stag('l.sample_id', 3604)} AS study, {sql_stag('l.sample_id', 3594)} AS study_name
  FROM sample_file l)
WHERE (study IS NULL OR study <> '1005-AB-CD') AND (study_name IS NULL OR study_name <> 'Malaria Vector Kwale')
"""


def files_for_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linked files of the samples whose study code starts with '10'."""
    cat = load_catalog(spark, base_dir)
    samples = (cat.sample_tag.where((F.col("tag_id") == STUDY_CODE) & F.col("value").startswith("10"))
               .select("sample_id").distinct())
    return filters.files_for_samples(cat, samples)


FILES_FOR_SAMPLES_SQL = f"""
SELECT DISTINCT l.sample_id, l.file_id, f.full_path FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE {sql_shas('l.sample_id', 3604, "starts_with(t.value, '10')")}
"""


def samples_for_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linked samples of the files that failed QC."""
    cat = load_catalog(spark, base_dir)
    files = cat.file_tag.where((F.col("tag_id") == MANUAL_QC) & (F.col("value") == "0")).select("file_id").distinct()
    return filters.samples_for_files(cat, files).select("file_id", "sample_id")


SAMPLES_FOR_FILES_SQL = f"""
SELECT DISTINCT l.file_id, l.sample_id FROM sample_file l JOIN catalog_sample s ON s.id = l.sample_id
WHERE {sql_fhas('l.file_id', 3581, "t.value = '0'")}
"""


def count_by_tag_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per species (taxon value), largest first, with the species' common name when known."""
    return reports.count_by_tag_value(load_catalog(spark, base_dir), "sample", TAXON, COMMON_NAME)


COUNT_BY_TAG_VALUE_SQL = """
WITH tx AS (SELECT DISTINCT t.sample_id, t.value FROM sample_tag t
            WHERE t.tag_id = 3600 AND EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = t.sample_id))
SELECT tx.value, CAST(count(DISTINCT tx.sample_id) AS BIGINT) AS samples,
       (SELECT min(n.value) FROM sample_tag n WHERE n.tag_id = 3591
          AND n.sample_id IN (SELECT x.sample_id FROM tx x WHERE x.value = tx.value)) AS name
FROM tx GROUP BY tx.value ORDER BY samples DESC, tx.value
"""


def concat_tag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sample, its distinct sample codes and supplier names, sorted and comma-joined."""
    return reports.concat_tag_values(load_catalog(spark, base_dir), "sample", [SAMPLE_CODE, SUPPLIER_NAME]).select(
        "sample_id", "values")


CONCAT_TAG_VALUES_SQL = """
SELECT s.id AS sample_id,
       (SELECT string_agg(DISTINCT t.value, ',' ORDER BY t.value) FROM sample_tag t
        WHERE t.sample_id = s.id AND t.tag_id IN (3561, 3589)) AS "values"
FROM catalog_sample s
"""


def tag_usage_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag and entity kind: rows, distinct entities and distinct values, unused tags with zeros."""
    return reports.tag_usage_stats(load_catalog(spark, base_dir))


TAG_USAGE_STATS_SQL = """
SELECT d.id AS tag_id, d.name, e.entity,
       CAST(CASE e.entity WHEN 'file' THEN (SELECT count(*) FROM file_tag t WHERE t.tag_id = d.id)
                          ELSE (SELECT count(*) FROM sample_tag t WHERE t.tag_id = d.id) END AS BIGINT) AS rows,
       CAST(CASE e.entity WHEN 'file' THEN (SELECT count(DISTINCT file_id) FROM file_tag t WHERE t.tag_id = d.id)
                          ELSE (SELECT count(DISTINCT sample_id) FROM sample_tag t WHERE t.tag_id = d.id) END AS BIGINT) AS entities,
       CAST(CASE e.entity WHEN 'file' THEN (SELECT count(DISTINCT value) FROM file_tag t WHERE t.tag_id = d.id)
                          ELSE (SELECT count(DISTINCT value) FROM sample_tag t WHERE t.tag_id = d.id) END AS BIGINT) AS "values"
FROM tag_dict d, (VALUES ('file'), ('sample')) e(entity)
"""


def study_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study code: samples, linked files, QC-passed files and their total reads."""
    return reports.study_overview(load_catalog(spark, base_dir))


STUDY_OVERVIEW_SQL = f"""
WITH s AS (SELECT sample_id, min(value) FILTER (WHERE tag_id = 3604) AS study FROM sample_tag GROUP BY sample_id),
     sf AS (SELECT DISTINCT s.study, l.file_id FROM s JOIN sample_file l ON l.sample_id = s.sample_id
            WHERE EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = l.file_id)),
     fq AS (SELECT sf.study, sf.file_id, {sql_fhas('sf.file_id', 3581, "t.value = '1'")} AS qc_ok,
                   (SELECT min({sql_int('t.value')}) FROM file_tag t WHERE t.file_id = sf.file_id AND t.tag_id = 3577) AS reads
            FROM sf),
     ps AS (SELECT study, count(*) AS samples FROM s GROUP BY study),
     pf AS (SELECT study, count(*) AS files, count(*) FILTER (WHERE qc_ok) AS qc_passed,
                   sum(reads) AS reads FROM fq GROUP BY study)
SELECT ps.study, CAST(ps.samples AS BIGINT) AS samples, CAST(coalesce(pf.files, 0) AS BIGINT) AS files,
       CAST(coalesce(pf.qc_passed, 0) AS BIGINT) AS qc_passed, CAST(pf.reads AS BIGINT) AS reads
FROM ps LEFT JOIN pf ON ps.study IS NOT DISTINCT FROM pf.study
"""


def infer_file_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """File type tags for files without one: the text after the last dot of the name."""
    return writes.infer_file_type(load_catalog(spark, base_dir))


INFER_FILE_TYPE_SQL = """
SELECT f.id AS file_id, coalesce(regexp_extract(f.filename, '\\.([^.]*)$', 1), '') AS value FROM catalog_file f
WHERE NOT EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = f.id AND t.tag_id = 3576)
"""


def propagate_file_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common and supplier names of files copied to their linked samples, insert-if-absent."""
    return writes.propagate_file_tags(load_catalog(spark, base_dir), [COMMON_NAME, SUPPLIER_NAME])


PROPAGATE_FILE_TAGS_SQL = f"""
WITH cand AS (
  SELECT l.sample_id, t.tag_id, t.value FROM sample_file l JOIN file_tag t ON t.file_id = l.file_id
  WHERE t.tag_id IN (3591, 3589) AND t.value IS NOT NULL
    AND EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id))
SELECT sample_id, tag_id, min(value) AS value FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM sample_tag x WHERE x.sample_id = c.sample_id AND x.tag_id = c.tag_id
                  AND {sql_norm('x.value')} = {sql_norm('c.value')})
GROUP BY sample_id, tag_id, {sql_norm('value')}
"""

# Provenance ranking for sample tags: note id -> rank, 1 best; other notes rank last.
NOTE_RANKS = {4: 1, 2: 2, 1: 3, 3: 4}


def resolve_by_precedence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sample and tag, only the values written under the best-ranked provenance note."""
    return writes.resolve_by_precedence(load_catalog(spark, base_dir), "sample", NOTE_RANKS).select(
        "id", "sample_id", "tag_id", "value", "note_id")


RESOLVE_BY_PRECEDENCE_SQL = """
WITH r AS (SELECT *, CASE note_id WHEN 4 THEN 1 WHEN 2 THEN 2 WHEN 1 THEN 3 WHEN 3 THEN 4 ELSE 5 END AS rk FROM sample_tag)
SELECT id, sample_id, tag_id, value, note_id FROM r
WHERE rk = (SELECT min(q.rk) FROM r q WHERE q.sample_id = r.sample_id AND q.tag_id = r.tag_id)
"""


def infer_study_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study codes for samples without one, copied from study names that start like a code."""
    return enrich.infer_study_code(load_catalog(spark, base_dir))


INFER_STUDY_CODE_SQL = """
SELECT DISTINCT t.sample_id, t.value FROM sample_tag t
WHERE t.tag_id = 3594 AND regexp_matches(t.value, '^[0-9]{4}-[A-Za-z]{2}-[A-Za-z]{2}')
  AND NOT EXISTS (SELECT 1 FROM sample_tag c WHERE c.sample_id = t.sample_id AND c.tag_id = 3604)
"""


def accession_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study code: samples with and without an archive sample accession, linked files with and without a run accession."""
    return reports.accession_coverage(load_catalog(spark, base_dir))


ACCESSION_COVERAGE_SQL = """
WITH s AS (SELECT sample_id, min(value) FILTER (WHERE tag_id = 3604) AS study,
                  bool_or(tag_id = 3587) AS has_acc FROM sample_tag GROUP BY sample_id),
     sf AS (SELECT DISTINCT s.study, l.file_id FROM s JOIN sample_file l ON l.sample_id = s.sample_id
            WHERE EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = l.file_id)),
     ps AS (SELECT study, count(*) AS samples, count(*) FILTER (WHERE has_acc) AS with_acc FROM s GROUP BY study),
     pf AS (SELECT study, count(*) AS files,
                   count(*) FILTER (WHERE EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = sf.file_id AND t.tag_id = 3602)) AS with_run
            FROM sf GROUP BY study)
SELECT ps.study, CAST(ps.samples AS BIGINT) AS samples, CAST(ps.with_acc AS BIGINT) AS samples_with_accession,
       CAST(coalesce(pf.files, 0) AS BIGINT) AS files, CAST(coalesce(pf.with_run, 0) AS BIGINT) AS files_with_run_accession
FROM ps LEFT JOIN pf ON ps.study IS NOT DISTINCT FROM pf.study
"""

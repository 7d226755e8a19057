"""Catalog check jobs: orphans, tag counts, key constraints, duplicates and the sanity report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcatalog.model import load_catalog, load_sources
from tagcatalog.operators import checks, enrich, reports


def orphan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog files linked to no sample."""
    return checks.orphan_files(load_catalog(spark, base_dir))


ORPHAN_FILES_SQL = """
SELECT f.id AS file_id, f.full_path FROM catalog_file f
WHERE NOT EXISTS (SELECT 1 FROM sample_file l WHERE l.file_id = f.id)
"""


def orphan_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog samples linked to no file."""
    return checks.orphan_samples(load_catalog(spark, base_dir))


ORPHAN_SAMPLES_SQL = """
SELECT s.id AS sample_id, s.name FROM catalog_sample s
WHERE NOT EXISTS (SELECT 1 FROM sample_file l WHERE l.sample_id = s.id)
"""


def tag_cardinality_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and samples breaking the dictionary's per-entity tag count bounds."""
    cat = load_catalog(spark, base_dir)
    return checks.tag_cardinality_violations(cat, "file").unionByName(checks.tag_cardinality_violations(cat, "sample"))


TAG_CARDINALITY_VIOLATIONS_SQL = """
WITH fc AS (SELECT file_id AS entity_id, tag_id, count(*) AS n FROM file_tag GROUP BY 1, 2),
     sc AS (SELECT sample_id AS entity_id, tag_id, count(*) AS n FROM sample_tag GROUP BY 1, 2),
     over_under AS (
       SELECT 'file' AS entity, c.entity_id, c.tag_id, c.n AS count,
              CASE WHEN t.max_file IS NOT NULL AND c.n > t.max_file THEN 'max' ELSE 'min' END AS bound
       FROM fc c JOIN tag_dict t ON t.id = c.tag_id
       WHERE (t.max_file IS NOT NULL AND c.n > t.max_file) OR (t.min_file IS NOT NULL AND c.n < t.min_file)
       UNION ALL
       SELECT 'sample', c.entity_id, c.tag_id, c.n,
              CASE WHEN t.max_sample IS NOT NULL AND c.n > t.max_sample THEN 'max' ELSE 'min' END
       FROM sc c JOIN tag_dict t ON t.id = c.tag_id
       WHERE (t.max_sample IS NOT NULL AND c.n > t.max_sample) OR (t.min_sample IS NOT NULL AND c.n < t.min_sample)),
     zero AS (
       SELECT 'file' AS entity, f.id AS entity_id, t.id AS tag_id, 0 AS count, 'min' AS bound
       FROM catalog_file f, tag_dict t
       WHERE t.min_file >= 1 AND NOT EXISTS (SELECT 1 FROM file_tag x WHERE x.file_id = f.id AND x.tag_id = t.id)
       UNION ALL
       SELECT 'sample', s.id, t.id, 0, 'min'
       FROM catalog_sample s, tag_dict t
       WHERE t.min_sample >= 1 AND NOT EXISTS (SELECT 1 FROM sample_tag x WHERE x.sample_id = s.id AND x.tag_id = t.id))
SELECT entity, entity_id, tag_id, CAST(count AS BIGINT) AS count, bound FROM over_under
UNION ALL SELECT entity, entity_id, tag_id, CAST(count AS BIGINT), bound FROM zero
"""


def multi_sample_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files linked to more than one sample."""
    return checks.multi_sample_files(load_catalog(spark, base_dir))


MULTI_SAMPLE_FILES_SQL = """
SELECT file_id, CAST(count(DISTINCT sample_id) AS BIGINT) AS samples FROM sample_file
GROUP BY file_id HAVING count(DISTINCT sample_id) > 1
"""


def sanity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog check job: one row per check with its violation count; findings are not failures."""
    return checks.sanity_report(load_catalog(spark, base_dir))


SANITY_REPORT_SQL = """
WITH v AS (""" + TAG_CARDINALITY_VIOLATIONS_SQL + """)
SELECT 'orphan_files' AS "check", CAST((SELECT count(*) FROM (""" + ORPHAN_FILES_SQL + """)) AS BIGINT) AS violations
UNION ALL
SELECT 'orphan_samples', CAST((SELECT count(*) FROM (""" + ORPHAN_SAMPLES_SQL + """)) AS BIGINT)
UNION ALL
SELECT 'file:' || CAST(t.id AS VARCHAR),
       CAST((SELECT count(DISTINCT entity_id) FROM v WHERE v.entity = 'file' AND v.tag_id = t.id) AS BIGINT)
FROM tag_dict t WHERE t.min_file IS NOT NULL OR t.max_file IS NOT NULL
UNION ALL
SELECT 'sample:' || CAST(t.id AS VARCHAR),
       CAST((SELECT count(DISTINCT entity_id) FROM v WHERE v.entity = 'sample' AND v.tag_id = t.id) AS BIGINT)
FROM tag_dict t WHERE t.min_sample IS NOT NULL OR t.max_sample IS NOT NULL
"""


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate natural keys and dangling references across the catalog tables."""
    return checks.constraint_violations(load_catalog(spark, base_dir))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT "check", row_id FROM (
  SELECT 'duplicate_file_path' AS "check", id AS row_id FROM catalog_file f
  WHERE (SELECT count(*) FROM catalog_file g WHERE g.storage IS NOT DISTINCT FROM f.storage
         AND g.full_path IS NOT DISTINCT FROM f.full_path) > 1
  UNION ALL
  SELECT 'duplicate_file_tag', id FROM file_tag t
  WHERE (SELECT count(*) FROM file_tag u WHERE u.file_id = t.file_id AND u.tag_id = t.tag_id
         AND lower(rtrim(u.value, ' ')) IS NOT DISTINCT FROM lower(rtrim(t.value, ' '))) > 1
  UNION ALL
  SELECT 'duplicate_sample_tag', id FROM sample_tag t
  WHERE (SELECT count(*) FROM sample_tag u WHERE u.sample_id = t.sample_id AND u.tag_id = t.tag_id
         AND lower(rtrim(u.value, ' ')) IS NOT DISTINCT FROM lower(rtrim(t.value, ' '))) > 1
  UNION ALL
  SELECT 'duplicate_link', id FROM sample_file l
  WHERE (SELECT count(*) FROM sample_file m WHERE m.sample_id = l.sample_id AND m.file_id = l.file_id) > 1
  UNION ALL
  SELECT 'dangling_link_file', id FROM sample_file l WHERE NOT EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = l.file_id)
  UNION ALL
  SELECT 'dangling_link_sample', id FROM sample_file l WHERE NOT EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
  UNION ALL
  SELECT 'dangling_file_tag_file', id FROM file_tag t WHERE NOT EXISTS (SELECT 1 FROM catalog_file f WHERE f.id = t.file_id)
  UNION ALL
  SELECT 'dangling_sample_tag_sample', id FROM sample_tag t WHERE NOT EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = t.sample_id)
  UNION ALL
  SELECT 'unknown_file_tag', id FROM file_tag t WHERE NOT EXISTS (SELECT 1 FROM tag_dict d WHERE d.id = t.tag_id)
  UNION ALL
  SELECT 'unknown_sample_tag', id FROM sample_tag t WHERE NOT EXISTS (SELECT 1 FROM tag_dict d WHERE d.id = t.tag_id)
)
"""


def id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row ids that several rows of one catalog table share."""
    return checks.id_collisions(load_catalog(spark, base_dir))


ID_COLLISIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY id HAVING count(*) > 1"
    for t in ("catalog_file", "catalog_sample", "file_tag", "sample_tag", "sample_file"))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive row whose lanelet key (run, lane, mux) repeats, NULL mux equal to NULL mux."""
    arch = load_sources(spark, base_dir).archive_submission
    return checks.duplicate_rows(arch.select("sub_id", "run", "lane", "mux", "file_name", "bytes"),
                                 ["run", "lane", "mux"], "rows")


DUPLICATE_ROWS_SQL = """
SELECT a.sub_id, a.run, a.lane, a.mux, a.file_name, a.bytes, CAST(c.n AS BIGINT) AS rows
FROM archive_submission a
JOIN (SELECT run, lane, mux, count(*) AS n FROM archive_submission GROUP BY run, lane, mux HAVING count(*) > 1) c
  ON a.run IS NOT DISTINCT FROM c.run AND a.lane IS NOT DISTINCT FROM c.lane AND a.mux IS NOT DISTINCT FROM c.mux
"""


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows against distinct lanelet keys (barcode, position, index) of the flowcell extract."""
    fc = load_sources(spark, base_dir).lims_flowcell
    return reports.key_uniqueness(fc, ["flowcell_barcode", "position", "tag_index"])


KEY_UNIQUENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT flowcell_barcode, position, tag_index FROM lims_flowcell
             WHERE flowcell_barcode IS NOT NULL AND position IS NOT NULL AND tag_index IS NOT NULL)) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE flowcell_barcode IS NULL OR position IS NULL OR tag_index IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT flowcell_barcode, position, tag_index FROM lims_flowcell
             WHERE flowcell_barcode IS NOT NULL AND position IS NOT NULL AND tag_index IS NOT NULL
             GROUP BY 1, 2, 3 HAVING count(*) > 1)) AS BIGINT) AS duplicated_keys
FROM lims_flowcell
"""


def missing_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowcell rows without a QC value, counted per run and study; groups with a missing key dropped."""
    src = load_sources(spark, base_dir)
    fc = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    return reports.missing_by_group(fc, "manual_qc", ["id_run", "id_study_tmp"], "rows")


MISSING_BY_GROUP_SQL = """
WITH fc AS (
  SELECT f.*, (SELECT min(m.id_run) FROM lane_metrics m WHERE m.flowcell_barcode = f.flowcell_barcode) AS id_run
  FROM lims_flowcell f)
SELECT id_run, id_study_tmp, CAST(count(*) AS BIGINT) AS rows FROM fc
WHERE manual_qc IS NULL AND id_run IS NOT NULL AND id_study_tmp IS NOT NULL
GROUP BY id_run, id_study_tmp
"""


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent LIMS supplier names, NULL as its own group."""
    return reports.value_counts(load_sources(spark, base_dir).lims_sample, "supplier_name", 20, "rows")


VALUE_COUNTS_SQL = """
SELECT supplier_name AS value, CAST(count(*) AS BIGINT) AS rows FROM lims_sample
GROUP BY supplier_name ORDER BY rows DESC, value ASC NULLS LAST LIMIT 20
"""


def taxon_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog samples whose LIMS taxon is not among their taxon tags, with both sides."""
    return checks.taxon_disagreements(load_catalog(spark, base_dir), load_sources(spark, base_dir).lims_sample)


TAXON_DISAGREEMENTS_SQL = """
WITH ids AS (SELECT DISTINCT k.sample_id, k.value AS id_sample_lims FROM sample_tag k
             WHERE k.tag_id = 1362 AND EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = k.sample_id)),
     l AS (SELECT DISTINCT ids.sample_id, ids.id_sample_lims, CAST(ls.taxon_id AS VARCHAR) AS lims_taxon
           FROM ids JOIN lims_sample ls ON ls.id_sample_lims = ids.id_sample_lims WHERE ls.taxon_id IS NOT NULL)
SELECT l.sample_id, l.id_sample_lims, l.lims_taxon,
       (SELECT string_agg(DISTINCT t.value, ',' ORDER BY t.value) FROM sample_tag t
        WHERE t.sample_id = l.sample_id AND t.tag_id = 3600) AS catalog_taxa
FROM l
WHERE NOT EXISTS (SELECT 1 FROM sample_tag t WHERE t.sample_id = l.sample_id AND t.tag_id = 3600 AND t.value = l.lims_taxon)
"""

"""Jobs over the definitive values of stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcatalog.jobs.manifests import LANELET_NAME_SQL, MAP_STUDY_CODES_SQL
from tagcatalog.jobs.sqlparts import sql_norm
from tagcatalog.model import FILE_EXCEPTION_SCHEMA, MISSING_LANELET_SCHEMA, load_catalog, load_sources, read_table
from tagcatalog.plans import truth


def truth_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The definitive sample, study and taxon of every stored file, and where the catalog disagrees."""
    return truth.truth_set(load_catalog(spark, base_dir), load_sources(spark, base_dir),
                           read_table(spark, base_dir, "file_exception", FILE_EXCEPTION_SCHEMA),
                           read_table(spark, base_dir, "missing_lanelet", MISSING_LANELET_SCHEMA))


def _exception(kind: str, value: str) -> str:
    return (f"(SELECT arg_max(x.{value}, x.exception_id) FROM file_exception x "
            f"WHERE x.kind = '{kind}' AND x.filename = t.filename AND CAST(x.{value} AS VARCHAR) <> '')")


def _conflict(kind: str, value: str, tags: str) -> str:
    return (f"CASE WHEN t.{value} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held h WHERE h.filename = t.filename AND h.tag_id IN ({tags}) "
            f"AND h.value = {sql_norm(f'CAST(t.{value} AS VARCHAR)')}) THEN '{kind}' END")


STATED_SQL = f"""
SELECT filename, id_run, position, tag_index, sample, study, taxon_id FROM (
  SELECT n.name AS filename, 1 AS source, n.id_iseq_flowcell_tmp AS id, n.id_run, f.position, f.tag_index,
         (SELECT coalesce(nullif(s.supplier_name, ''), nullif(s.name, '')) FROM lims_sample s WHERE s.id_sample_tmp = f.id_sample_tmp) AS sample,
         (SELECT c.code FROM ({MAP_STUDY_CODES_SQL}) c WHERE c.id_study_tmp = f.id_study_tmp) AS study, n.taxon_id
  FROM ({LANELET_NAME_SQL}) n JOIN lims_flowcell f ON f.id_iseq_flowcell_tmp = n.id_iseq_flowcell_tmp
  UNION ALL
  SELECT filename, 0, missing_id, id_run, position, tag_index, nullif(sample_code, ''), nullif(study_code, ''), taxon_id FROM missing_lanelet)
WHERE filename IS NOT NULL QUALIFY row_number() OVER (PARTITION BY filename ORDER BY source, id) = 1
"""

TRUTH_SET_SQL = f"""
WITH held AS (SELECT DISTINCT f.filename, t.tag_id, {sql_norm('t.value')} AS value
              FROM catalog_file f JOIN sample_file l ON l.file_id = f.id JOIN sample_tag t ON t.sample_id = l.sample_id),
 t AS (SELECT filename, id_run, position, tag_index, coalesce({_exception('sample', 'sample_code')}, sample) AS sample,
              coalesce({_exception('study', 'study_code')}, study) AS study, coalesce({_exception('taxon', 'taxon_id')}, taxon_id) AS taxon_id
       FROM ({STATED_SQL}) t)
SELECT filename, id_run, position, tag_index, '/seq/' || CAST(id_run AS VARCHAR) || '/' || filename AS stored_path, sample, study, taxon_id,
       CASE WHEN filename IN (SELECT filename FROM catalog_file) THEN
         concat_ws(',', {_conflict('sample', 'sample', '3561, 3589')}, {_conflict('study', 'study', '3604, 3594')}, {_conflict('taxon', 'taxon_id', '3600')}) END AS conflicts
FROM t
"""

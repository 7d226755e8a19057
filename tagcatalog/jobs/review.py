"""Reviews for the people who curate the catalog and build its releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcatalog.jobs.manifests import LANELET_NAME_SQL, RELEASE_MANIFEST_SQL, TRACE_EXCLUSIONS_SQL
from tagcatalog.jobs.sqlparts import LATEST_ADMITTED_SQL, sql_norm
from tagcatalog.jobs.sync import TAG_OF_ATTRIBUTE
from tagcatalog.jobs.truth import STATED_SQL, TRUTH_SET_SQL
from tagcatalog.model import FILE_EXCEPTION_SCHEMA, MISSING_LANELET_SCHEMA, load_catalog, load_sources, read_table
from tagcatalog.plans import review
from tagcatalog.session import run_dir
from tagcatalog.sources.files import read_delimited

REVIEWED_AT = "2019-01-29 09:00:00"


def review_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which curated exceptions are still needed, and why the others are not.

    The list is kept by hand as tab-separated text with a header; it is brought into that form first and read from it.
    """
    kept = run_dir(spark, "exceptions")
    (read_table(spark, base_dir, "file_exception", FILE_EXCEPTION_SCHEMA).write.option("header", "true").option("sep", "\t").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(kept))
    return review.review_exceptions(load_catalog(spark, base_dir), load_sources(spark, base_dir), read_delimited(spark, kept, FILE_EXCEPTION_SCHEMA),
                                    read_table(spark, base_dir, "missing_lanelet", MISSING_LANELET_SCHEMA))


REVIEW_EXCEPTIONS_SQL = f"""
WITH x AS (SELECT *, nullif(CASE kind WHEN 'study' THEN study_code WHEN 'taxon' THEN CAST(taxon_id AS VARCHAR) WHEN 'sample' THEN sample_code END, '') AS value
           FROM file_exception),
 s AS ({STATED_SQL}),
 v AS (SELECT x.*, s.filename IS NOT NULL AS known,
              CASE kind WHEN 'study' THEN s.study WHEN 'taxon' THEN CAST(s.taxon_id AS VARCHAR) WHEN 'sample' THEN s.sample END AS source_value
       FROM x LEFT JOIN s ON s.filename = x.filename)
SELECT exception_id, kind, filename,
       CASE WHEN value IS NULL THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM x WHERE x.kind = v.kind AND x.filename = v.filename AND x.exception_id > v.exception_id AND x.value IS NOT NULL) THEN 'replaced'
            WHEN NOT known THEN 'unmatched'
            WHEN {sql_norm('value')} = {sql_norm('source_value')} THEN 'redundant' ELSE 'needed' END AS status, source_value
FROM v
"""


def propose_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits that would bring outdated file tags up to date with the storage listing.

    They are also written in the form in which manual edits are kept, for review. The catalog stays as it is.
    """
    changes = review.outdated_values(load_catalog(spark, base_dir), load_sources(spark, base_dir).listing)
    edits = run_dir(spark, "proposed-edits")
    changes.write.parquet(f"{edits}/changes")
    changes = spark.read.parquet(f"{edits}/changes")
    review.as_manual_edits(changes, REVIEWED_AT, "listing review", "the storage listing states otherwise").write.parquet(f"{edits}/manual_edit.parquet")
    return changes


PROPOSE_CORRECTIONS_SQL = f"""
WITH o AS (SELECT c.id AS file_id, x.size, x.avus FROM ({LATEST_ADMITTED_SQL}) x JOIN catalog_file c ON c.full_path = x.full_path AND c.storage = 1
           QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY x.fetched_at DESC, x.fetch_id DESC) = 1),
 m(attribute, tag_id) AS (VALUES {TAG_OF_ATTRIBUTE}),
 l AS (SELECT file_id, m.tag_id, a.value FROM (SELECT file_id, unnest(avus) AS a FROM o) JOIN m ON m.attribute = a.attribute
       WHERE a.value <> '' AND m.tag_id NOT IN (1, 3602, 3613)
       UNION ALL SELECT file_id, 8, CAST(size AS VARCHAR) FROM o WHERE size IS NOT NULL),
 ln AS (SELECT file_id, tag_id, {sql_norm('value')} AS n, min(value) AS value FROM l GROUP BY ALL),
 cn AS (SELECT file_id, tag_id, {sql_norm('value')} AS n, min(value) AS value FROM file_tag WHERE value IS NOT NULL GROUP BY ALL),
 gone AS (SELECT * FROM cn WHERE EXISTS (SELECT 1 FROM ln WHERE ln.file_id = cn.file_id AND ln.tag_id = cn.tag_id)
          AND NOT EXISTS (SELECT 1 FROM ln WHERE ln.file_id = cn.file_id AND ln.tag_id = cn.tag_id AND ln.n = cn.n))
SELECT 'delete' AS action, file_id, tag_id, value FROM gone
UNION ALL
SELECT 'insert', file_id, CAST(tag_id AS BIGINT), value FROM ln
WHERE EXISTS (SELECT 1 FROM gone g WHERE g.file_id = ln.file_id AND g.tag_id = ln.tag_id)
  AND NOT EXISTS (SELECT 1 FROM cn WHERE cn.file_id = ln.file_id AND cn.tag_id = ln.tag_id AND cn.n = ln.n)
"""


def release_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each row of the release manifest still lacks before the release can be built and published."""
    return review.release_problems(load_catalog(spark, base_dir), load_sources(spark, base_dir).archive_submission)


# The release manifest with the ids of its links. Its own SQL selects from sample_file l and catalog_file f.
_LINKS_SQL = RELEASE_MANIFEST_SQL.replace("SELECT ", "SELECT l.sample_id, l.file_id, f.filename, ", 1)
_FILLED = "regexp_matches({}, '[^\\x20\\x09-\\x0D]')"
_ARCHIVED = "FROM archive_submission a WHERE split_part(a.file_name, '.', 1) = split_part(r.filename, '.', 1)"


def _blank_sql(column: str) -> str:
    return f"NOT coalesce({_FILLED.format(column)}, FALSE)"


RELEASE_PROBLEMS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_LINKS_SQL}))
""" + " UNION ALL ".join(f"SELECT sample_id, file_id, {problem} AS problem, stored_path FROM r WHERE {test}" for problem, test in {
    "'no_sample'": _blank_sql("sample"), "'no_study'": _blank_sql("study"), "'no_qc'": _blank_sql("manual_qc"), "'no_qc_date'": _blank_sql("qc_complete"),
    "'invalid_study'": f"{_FILLED.format('study')} AND NOT regexp_matches(study, '^[0-9]{{4}}')",
    "'no_sample_accession'": f"NOT EXISTS (SELECT 1 FROM sample_tag t WHERE t.sample_id = r.sample_id AND t.tag_id = 3587 AND {_FILLED.format('t.value')})",
    f"CASE WHEN NOT EXISTS (SELECT 1 {_ARCHIVED}) THEN 'not_archived' WHEN EXISTS (SELECT 1 {_ARCHIVED} AND {_FILLED.format('a.ebi_run_acc')}) "
    "THEN 'not_copied' ELSE 'not_accessioned' END": _blank_sql("ebi_run_acc"),
    "'duplicate_lane'": "EXISTS (SELECT 1 FROM r o WHERE o.lane = r.lane AND o.file_id <> r.file_id)",
    "'several_samples'": "EXISTS (SELECT 1 FROM r o WHERE o.file_id = r.file_id AND o.sample_id <> r.sample_id)",
}.items())


def manifest_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the catalog's release manifest and the one that the sources call for differ, file by file."""
    return review.manifest_discrepancies(load_catalog(spark, base_dir), load_sources(spark, base_dir),
                                         read_table(spark, base_dir, "file_exception", FILE_EXCEPTION_SCHEMA),
                                         read_table(spark, base_dir, "missing_lanelet", MISSING_LANELET_SCHEMA))


MANIFEST_DISCREPANCIES_SQL = f"""
WITH c AS (SELECT DISTINCT filename FROM ({_LINKS_SQL})),
 q AS (SELECT name, arg_min(manual_qc IS NOT DISTINCT FROM 1, id_iseq_flowcell_tmp) AS ok FROM ({LANELET_NAME_SQL}) GROUP BY name),
 t AS (SELECT filename, CASE WHEN taxon_id IS NULL OR taxon_id NOT IN (5833, 36329) THEN 'taxon'
                             WHEN study IS NULL OR NOT regexp_matches(study, '^[0-9]{{4}}') THEN 'study'
                             WHEN starts_with(sample, 'C') OR sample = 'control' THEN 'control'
                             WHEN filename NOT IN (SELECT filename FROM missing_lanelet) AND NOT (SELECT ok FROM q WHERE q.name = s.filename) THEN 'qc' END AS failed
       FROM ({TRUTH_SET_SQL}) s),
 k AS (SELECT f.filename, l.file_id, l.sample_id FROM catalog_file f JOIN sample_file l ON l.file_id = f.id JOIN catalog_sample s ON s.id = l.sample_id),
 d AS (SELECT k.filename, max(CASE x.dropped_at WHEN 'phix_human' THEN 1 WHEN 'size_zero' THEN 2 WHEN 'type' THEN 3 WHEN 'superseded' THEN 4
                                                WHEN 'without_tag' THEN 5 WHEN 'release_gate' THEN 6 END) AS stage
       FROM ({TRACE_EXCLUSIONS_SQL}) x JOIN k ON k.file_id = x.file_id AND k.sample_id = x.sample_id GROUP BY k.filename)
SELECT filename, 'catalog_only' AS side, coalesce((SELECT failed FROM t WHERE t.filename = c.filename), 'unknown') AS reason
FROM c WHERE filename NOT IN (SELECT filename FROM t WHERE failed IS NULL)
UNION ALL
SELECT filename, 'source_only',
       CASE WHEN filename NOT IN (SELECT filename FROM catalog_file) THEN 'unregistered'
            WHEN filename NOT IN (SELECT filename FROM k) THEN 'unlinked'
            WHEN NOT EXISTS (SELECT 1 FROM k JOIN sample_tag g ON g.sample_id = k.sample_id AND g.tag_id = 3600 AND g.value IN ('5833', '36329')
                             WHERE k.filename = t.filename) THEN 'taxon'
            ELSE ['phix_human', 'size_zero', 'type', 'superseded', 'without_tag', 'release_gate'][(SELECT stage FROM d WHERE d.filename = t.filename)] END
FROM t WHERE failed IS NULL AND filename NOT IN (SELECT filename FROM c)
"""

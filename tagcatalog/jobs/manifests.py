"""Manifest jobs: from the catalog, from the sources, and the checks that compare them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.jobs.sqlparts import sql_fhas, sql_ftag, sql_norm, sql_num, sql_shas, sql_stag, sql_superseded
from tagcatalog.model import FILE_EXCEPTION_SCHEMA, MISSING_LANELET_SCHEMA, load_catalog, load_sources, read_table
from tagcatalog.operators import checks
from tagcatalog.plans import manifest as mf
from tagcatalog.plans import source_manifest as sm
from tagcatalog.session import run_dir, stored
from tagcatalog.sources.files import manifest_lines, numbered_lines, read_key_list, write_lines, write_manifest

RELEASE = mf.ReleaseConfig()
SPECIES_SPELLINGS = ("Anopheles gambiae", "anopheles gambiae")


def build_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """General manifest of the wanted taxa: path, sample, study, taxon, QC, QC date and accessions."""
    return mf.build_manifest(load_catalog(spark, base_dir), mf.DEFAULT_TAXA)


BUILD_MANIFEST_SQL = f"""
SELECT l.sample_id, l.file_id, f.full_path AS path,
       coalesce({sql_stag('l.sample_id', 3561)}, {sql_stag('l.sample_id', 3589)}) AS sample,
       {sql_stag('l.sample_id', 3604)} AS study, {sql_stag('l.sample_id', 3600)} AS taxon,
       {sql_ftag('l.file_id', 3581)} AS qc, {sql_ftag('l.file_id', 3599)} AS qc_date,
       {sql_ftag('l.file_id', 3602)} AS run_acc, {sql_stag('l.sample_id', 3587)} AS sample_acc
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
  AND {sql_shas('l.sample_id', 3600, "t.value IN ('5833', '36329')")}
"""


def release_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship release manifest (release 6.2, taxa 5833 and 36329), 27 columns.

    The manifest is also written under the shared folder as gzip-compressed tab-separated text
    with a header, sorted by stored path then sample. Its rows are stored first, so that the sort,
    the text and the caller's use of the returned frame compute them once.
    """
    df = stored(mf.release_manifest(load_catalog(spark, base_dir), RELEASE), "release-rows")
    write_manifest(df, run_dir(spark, "release-manifest"), ["stored_path", "sample"], gzip=True)
    return df


RELEASE_FILTERS_SQL = f"""
      EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
  AND {sql_shas('l.sample_id', 3600, "t.value IN ('5833', '36329')")}
  AND NOT contains(lower(f.full_path), 'phix') AND NOT contains(lower(f.full_path), '_human')
  AND NOT {sql_fhas('l.file_id', 8, sql_num('t.value') + ' = 0')}
  AND {sql_fhas('l.file_id', 3576, "lower(t.value) IN ('bam', 'cram')")}
  AND NOT {sql_superseded('l.file_id')}
  AND NOT {sql_fhas('l.file_id', 3592, sql_norm('t.value') + " = 'gbs'")}
  AND NOT {sql_fhas('l.file_id', 3582, sql_num('t.value') + ' = 1')}
  AND NOT {sql_fhas('l.file_id', 3577, sql_num('t.value') + ' = 0')}
"""


def _release_gate_sql(release: str) -> str:
    marked = sql_fhas("l.file_id", 3605, f"rtrim(t.value, ' ') = '{release}'")
    failed = sql_fhas("l.file_id", 3581, "rtrim(t.value, ' ') = '0'")
    skipped = sql_fhas("l.file_id", 3606, f"rtrim(t.value, ' ') = '{release}'")
    return f"({marked} OR (NOT {failed} AND NOT {skipped}))"


def _release_sql(release: str) -> str:
    s, f = "l.sample_id", "l.file_id"
    return f"""
SELECT '/data/in/' || f.filename AS path, {sql_stag(s, 3604)} AS study,
       coalesce({sql_stag(s, 3561)}, {sql_stag(s, 3589)}) AS sample,
       regexp_replace(f.filename, '\\.(cram|bam)$', '') AS lane,
       {sql_ftag(f, 3577)} AS reads, {sql_ftag(f, 3584)} AS paired, f.full_path AS stored_path,
       {sql_stag(s, 3586)} AS lab_sample_id, {sql_stag(s, 3600)} AS taxon_id, {sql_stag(s, 3593)} AS study_lims,
       {sql_stag(s, 3594)} AS study_name, {sql_ftag(f, 3578)} AS id_run, {sql_ftag(f, 3571)} AS position,
       {sql_ftag(f, 3569)} AS tag_index, {sql_ftag(f, 3599)} AS qc_complete, {sql_ftag(f, 3581)} AS manual_qc,
       {sql_ftag(f, 3599)} AS description, {sql_ftag(f, 3596)} AS instrument_name,
       {sql_ftag(f, 3597)} AS instrument_model, {sql_ftag(f, 3566)} AS forward_read_length,
       {sql_ftag(f, 3564)} AS requested_insert_size_from, {sql_ftag(f, 3565)} AS requested_insert_size_to,
       'TODO' AS human_percent_mapped, {sql_ftag(f, 3607)} AS archived_filename,
       {sql_ftag(f, 3609)} AS archived_bytes, {sql_ftag(f, 3602)} AS ebi_run_acc, 'UNKNOWN' AS previous_release
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE {RELEASE_FILTERS_SQL} AND {_release_gate_sql(release)}
"""


RELEASE_MANIFEST_SQL = _release_sql("6.2")
RELEASE_COLUMNS = (
    "path", "study", "sample", "lane", "reads", "paired", "stored_path", "lab_sample_id", "taxon_id", "study_lims", "study_name", "id_run",
    "position", "tag_index", "qc_complete", "manual_qc", "description", "instrument_name", "instrument_model", "forward_read_length",
    "requested_insert_size_from", "requested_insert_size_to", "human_percent_mapped", "archived_filename", "archived_bytes", "ebi_run_acc",
    "previous_release",
)


def release_manifest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbered lines of the release manifest's file, header first, to check the written file itself."""
    folder = run_dir(spark, "release-manifest-lines")
    manifest = stored(mf.release_manifest(load_catalog(spark, base_dir), RELEASE), "release-rows")
    lines = numbered_lines(manifest_lines(manifest, ["stored_path", "sample"]), f"{folder}/numbered")
    write_lines(lines.orderBy("line_no").select("line"), f"{folder}/manifest", gzip=True)
    return lines


def _field_sql(column: str) -> str:
    text = f"coalesce(CAST({column} AS VARCHAR), '')"
    return f"""CASE WHEN regexp_matches({text}, '[\\t"\\r\\n]') THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


RELEASE_MANIFEST_LINES_SQL = f"""
WITH l AS (
  SELECT 1 AS part, coalesce(stored_path, '') AS a, coalesce(sample, '') AS b,
         {" || chr(9) || ".join(map(_field_sql, RELEASE_COLUMNS))} AS line FROM ({RELEASE_MANIFEST_SQL})
  UNION ALL SELECT 0, '', '', replace('{" ".join(RELEASE_COLUMNS)}', ' ', chr(9)))
SELECT row_number() OVER (ORDER BY part, a, b, line) AS line_no, line FROM l
"""


def release_to_release_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files entering ('added') and leaving ('removed') between releases 6.1 and 6.2."""
    return mf.release_changes(load_catalog(spark, base_dir), "6.1", "6.2", RELEASE)


RELEASE_TO_RELEASE_DIFF_SQL = f"""
WITH o AS (SELECT DISTINCT stored_path, sample FROM ({_release_sql('6.1')})),
     n AS (SELECT DISTINCT stored_path, sample FROM ({_release_sql('6.2')}))
SELECT 'added' AS change, stored_path, sample FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT 'removed', stored_path, sample FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""


def trace_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each link of the wanted taxa, the first release stage that drops it (NULL if it survives)."""
    return mf.trace_exclusions(load_catalog(spark, base_dir), RELEASE)


TRACE_EXCLUSIONS_SQL = f"""
SELECT l.sample_id, l.file_id,
  CASE WHEN contains(lower(f.full_path), 'phix') OR contains(lower(f.full_path), '_human') THEN 'phix_human'
       WHEN {sql_fhas('l.file_id', 8, sql_num('t.value') + ' = 0')} THEN 'size_zero'
       WHEN NOT {sql_fhas('l.file_id', 3576, "lower(t.value) IN ('bam', 'cram')")} THEN 'type'
       WHEN {sql_superseded('l.file_id')} THEN 'superseded'
       WHEN {sql_fhas('l.file_id', 3592, sql_norm('t.value') + " = 'gbs'")}
         OR {sql_fhas('l.file_id', 3582, sql_num('t.value') + ' = 1')}
         OR {sql_fhas('l.file_id', 3577, sql_num('t.value') + ' = 0')} THEN 'without_tag'
       WHEN NOT {_release_gate_sql('6.2')} THEN 'release_gate'
  END AS dropped_at
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
WHERE EXISTS (SELECT 1 FROM catalog_sample s WHERE s.id = l.sample_id)
  AND {sql_shas('l.sample_id', 3600, "t.value IN ('5833', '36329')")}
"""


def manifest_for_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct (code, path) pairs for a list of sample codes, read from a text file.

    The list holds every sample code ending in '-0' whose number is even, plus every supplier
    name starting with 'Kwale-'. It is written as tab-separated lines (code, source tag) under the
    shared folder and read back as a key list, as a hand-made list would be.
    """
    cat = load_catalog(spark, base_dir)
    number = F.regexp_extract("value", r"([0-9]+)-0$", 1)
    chosen = cat.sample_tag.where(
        ((F.col("tag_id") == 3561) & F.col("value").endswith("-0") & (number != "")
         & (F.pmod(number.cast("decimal(38,0)"), F.lit(2)) == 0))
        | ((F.col("tag_id") == 3589) & F.col("value").startswith("Kwale-")))
    path = run_dir(spark, "code-list")
    chosen.select(F.concat_ws("\t", "value", F.col("tag_id").cast("string")).alias("value")).distinct().write.text(path)
    return mf.manifest_for_codes(cat, read_key_list(spark, path, "code"))


MANIFEST_FOR_CODES_SQL = f"""
WITH codes AS (
  SELECT DISTINCT value AS code FROM sample_tag
  WHERE (tag_id = 3561 AND value LIKE '%-0' AND regexp_extract(value, '([0-9]+)-0$', 1) <> ''
         AND TRY_CAST(regexp_extract(value, '([0-9]+)-0$', 1) AS HUGEINT) % 2 = 0)
     OR (tag_id = 3589 AND starts_with(value, 'Kwale-')))
SELECT DISTINCT t.value AS code, f.full_path AS path
FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
JOIN sample_tag t ON t.sample_id = l.sample_id AND t.tag_id IN (3561, 3589)
WHERE t.value IN (SELECT code FROM codes)
  AND (f.full_path LIKE '%.bam' OR f.full_path LIKE '%.cram')
  AND NOT contains(lower(f.full_path), '_phix') AND NOT contains(lower(f.full_path), '_human')
  AND NOT contains(lower(f.full_path), '#0.')
  AND NOT {sql_superseded('l.file_id')}
  AND {sql_fhas('l.file_id', 3581, "t.value = '1'")}
ORDER BY code, path
"""


def manifest_by_species_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per storage-1 file of samples spelled as Anopheles gambiae, with codes, names and taxa joined."""
    return mf.manifest_by_species_name(load_catalog(spark, base_dir), SPECIES_SPELLINGS)


def _joined(tag: int) -> str:
    return (f"(SELECT string_agg(DISTINCT t.value, ',' ORDER BY t.value) FROM sample_file k JOIN sample_tag t "
            f"ON t.sample_id = k.sample_id WHERE k.file_id = f.id AND t.tag_id = {tag})")


MANIFEST_BY_SPECIES_NAME_SQL = f"""
SELECT f.id AS file_id, f.full_path, {_joined(3561)} AS codes, {_joined(3589)} AS names, {_joined(3600)} AS taxa
FROM catalog_file f
WHERE f.storage = 1
  AND EXISTS (SELECT 1 FROM sample_file l JOIN sample_tag t ON t.sample_id = l.sample_id
              WHERE l.file_id = f.id AND t.tag_id = 3591 AND t.value IN ('Anopheles gambiae', 'anopheles gambiae'))
  AND (ends_with(f.full_path, '.bam') OR ends_with(f.full_path, '.cram'))
  AND {sql_fhas('f.id', 3581, "t.value = '1'")}
  AND NOT {sql_fhas('f.id', 3582, "t.value = '1'")}
  AND NOT contains(lower(f.full_path), '_phix') AND NOT contains(lower(f.full_path), '_human')
  AND NOT {sql_superseded('f.id')}
"""


def study_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accession manifest of the studies whose name mentions malaria."""
    return mf.study_manifest(load_catalog(spark, base_dir), "malaria", mf.DEFAULT_TAXA)


STUDY_MANIFEST_SQL = f"""
SELECT * FROM (
  SELECT l.sample_id, l.file_id, f.full_path AS path,
         coalesce({sql_stag('l.sample_id', 3561)}, {sql_stag('l.sample_id', 3589)}) AS sample,
         {sql_stag('l.sample_id', 3594)} AS study_name, {sql_ftag('l.file_id', 3602)} AS run_acc,
         {sql_stag('l.sample_id', 3587)} AS sample_acc
  FROM sample_file l JOIN catalog_file f ON f.id = l.file_id
  WHERE {RELEASE_FILTERS_SQL} AND NOT {sql_fhas('l.file_id', 3581, "t.value = '0'")})
WHERE contains(lower(study_name), 'malaria')
"""


def derive_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each LIMS lanelet with a known run and its stored file name by the naming rules."""
    return sm.lanelet_names(load_sources(spark, base_dir)).select("id_iseq_flowcell_tmp", "id_run", "name")


LANELET_NAME_SQL = """
WITH fc AS (
  SELECT f.*, (SELECT min(m.id_run) FROM lane_metrics m WHERE m.flowcell_barcode = f.flowcell_barcode) AS id_run,
         (SELECT min(s.taxon_id) FROM lims_sample s WHERE s.id_sample_tmp = f.id_sample_tmp) AS taxon_id
  FROM lims_flowcell f)
SELECT id_iseq_flowcell_tmp, id_run, manual_qc, taxon_id,
  CAST(id_run AS VARCHAR) || '_' || CAST(position AS VARCHAR)
  || CASE WHEN (taxon_id IN (7165, 7173, 30066, 62324) AND id_run <= 6750)
            OR ((taxon_id IS NULL OR taxon_id NOT IN (7165, 7173, 30066, 62324)) AND id_run <= 7100)
          THEN '_nonhuman' ELSE '' END
  || CASE WHEN tag_index IS NOT NULL THEN '#' || CAST(tag_index AS VARCHAR) ELSE '' END
  || CASE WHEN id_run <= 10300 THEN '.bam' ELSE '.cram' END AS name
FROM fc WHERE id_run IS NOT NULL
"""

DERIVE_FILENAME_SQL = f"SELECT id_iseq_flowcell_tmp, id_run, name FROM ({LANELET_NAME_SQL})"


def join_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive accessions and sizes of derived lanelet names, by exact name and by base name."""
    src = load_sources(spark, base_dir)
    names = sm.lanelet_names(src).select("id_iseq_flowcell_tmp", "id_run", "name")
    cols = ["id_iseq_flowcell_tmp", "name", "sub_id", "file_name", "bytes", "ebi_run_acc"]
    by_name = sm.join_archive(names, src.archive_submission, "name").select(F.lit("name").alias("mode"), *cols)
    by_base = sm.join_archive(names, src.archive_submission, "basename").select(F.lit("basename").alias("mode"), *cols)
    return by_name.unionByName(by_base)


JOIN_ARCHIVE_SQL = f"""
WITH n AS ({DERIVE_FILENAME_SQL})
SELECT 'name' AS mode, n.id_iseq_flowcell_tmp, n.name, a.sub_id, a.file_name, a.bytes, a.ebi_run_acc
FROM n LEFT JOIN archive_submission a
  ON a.file_name = CASE WHEN n.id_run < 5750 THEN replace(n.name, '.bam', '.srf') ELSE n.name END
UNION ALL
SELECT 'basename', n.id_iseq_flowcell_tmp, n.name, a.sub_id, a.file_name, a.bytes, a.ebi_run_acc
FROM n LEFT JOIN archive_submission a ON split_part(a.file_name, '.', 1) = split_part(n.name, '.', 1)
"""


def split_valid_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowcell rows per invalid study code (first word of the study name), valid rows counted as '*valid*'."""
    src = load_sources(spark, base_dir)
    fc = src.lims_flowcell.join(src.lims_study.select("id_study_tmp", "name"), "id_study_tmp", "left")
    coded = fc.withColumn("study", F.substring_index(F.col("name"), " ", 1))
    return sm.study_code_counts(coded, "study")


SPLIT_VALID_STUDIES_SQL = """
WITH c AS (SELECT split_part(s.name, ' ', 1) AS code FROM lims_flowcell f LEFT JOIN lims_study s ON s.id_study_tmp = f.id_study_tmp)
SELECT CASE WHEN regexp_matches(code, '^[0-9]{4}') THEN '*valid*' ELSE code END AS code, CAST(count(*) AS BIGINT) AS rows
FROM c GROUP BY 1
"""


def map_study_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each LIMS study's code: the catalog's curated code for the study, else the study name."""
    cat = load_catalog(spark, base_dir)
    studies = load_sources(spark, base_dir).lims_study
    coded = sm.map_study_codes(studies, sm.catalog_study_mapping(cat), study_id="id_study_lims", name="name")
    return coded.select("id_study_tmp", F.col("study").alias("code"))


MAP_STUDY_CODES_SQL = """
WITH m AS (
  SELECT a.value AS study_id, min(nullif(b.value, '')) AS code
  FROM sample_tag a JOIN sample_tag b ON b.sample_id = a.sample_id AND b.tag_id = 3604
  WHERE a.tag_id = 3560 GROUP BY a.value)
SELECT s.id_study_tmp, coalesce((SELECT m.code FROM m WHERE m.study_id = s.id_study_lims), nullif(s.name, '')) AS code
FROM lims_study s
"""


def _curated_lanelets(spark: SparkSession, base_dir: str, cfg: sm.SourceConfig) -> DataFrame:
    study, taxon, sample = sm.curated_exceptions(read_table(spark, base_dir, "file_exception", FILE_EXCEPTION_SCHEMA))
    mapping = sm.catalog_study_mapping(load_catalog(spark, base_dir))
    named = (sm.lanelet_facts(load_sources(spark, base_dir), cfg, taxon).transform(lambda d: sm.derive_filename(d, cfg.rules))
             .transform(lambda d: sm.map_study_codes(d, mapping)))
    return sm.apply_exceptions(named, cfg, study, taxon, sample)


def apply_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-built lanelets with the hand-kept study, taxon and sample exceptions applied by file name.

    A listed value replaces the LIMS one. A file reassigned to a taxon that is not wanted is dropped; a lanelet outside
    the wanted taxa is kept when a taxon exception rescues it.
    """
    return _curated_lanelets(spark, base_dir, sm.SourceConfig()).select(
        "id_iseq_flowcell_tmp", "name", "study", "taxon_id", "sample", "id_run", "position", "tag_index")


def append_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-built lanelets plus the hand-listed files of the wanted taxa that the LIMS lacks.

    The listed files are appended as they are, without de-duplication, marked ``origin = 'listed'`` (LIMS rows are
    ``'lims'``). ``num_reads`` is the listed read count, NULL for LIMS rows.
    """
    cfg = sm.SourceConfig()
    lims = _curated_lanelets(spark, base_dir, cfg).withColumn("origin", F.lit("lims"))
    missing = sm.curated_missing_files(read_table(spark, base_dir, "missing_lanelet", MISSING_LANELET_SCHEMA))
    out = sm.append_missing(lims, missing.withColumn("origin", F.lit("listed")), cfg.taxa)
    return out.select("origin", "name", "study", "taxon_id", "sample", "id_run", "position", "tag_index", "num_reads")


def lanelet_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """QC-passed LIMS lanelets of the followed sponsor and the wanted taxa, with run, study and metrics."""
    return sm.lanelet_facts(load_sources(spark, base_dir), sm.SourceConfig())


def finalize_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final stage of the source-built manifest over the named, study-coded lanelets."""
    src = load_sources(spark, base_dir)
    cfg = sm.SourceConfig()
    df = sm.lanelet_facts(src, cfg).transform(sm.derive_filename).transform(lambda d: sm.map_study_codes(d, None))
    df = sm.apply_exceptions(df, cfg)
    df = sm.join_archive(df, src.archive_submission, "name").join(sm.listed_reads(src.listing), "name", "left")
    return sm.finalize_manifest(df, cfg)


def source_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The release manifest built straight from LIMS, listing and archive, without the catalog.

    The hand-kept exceptions and the files that the LIMS lacks are applied. Curated study codes are known to the catalog
    alone: here a study's code is its LIMS name.
    """
    study, taxon, sample = sm.curated_exceptions(read_table(spark, base_dir, "file_exception", FILE_EXCEPTION_SCHEMA))
    missing = sm.curated_missing_files(read_table(spark, base_dir, "missing_lanelet", MISSING_LANELET_SCHEMA))
    return sm.source_manifest(load_sources(spark, base_dir), sm.SourceConfig(), sm.Exceptions(taxon, study, sample, missing))


def catalog_vs_source_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """File names in the catalog's release manifest against names derived from QC-passed LIMS lanelets."""
    cat = load_catalog(spark, base_dir)
    src = load_sources(spark, base_dir)
    prefix_len = len(RELEASE.input_dir)
    cat_names = (mf.release_manifest(cat, RELEASE)
                 .select(F.expr(f"substring(path, {prefix_len + 1})").alias("name")).distinct())
    fc = src.lims_flowcell.where(F.col("manual_qc") == 1)
    named = sm.lanelet_names(replace(src, lims_flowcell=fc))
    src_names = named.where(F.col("taxon_id").isin(5833, 36329)).select("name").distinct()
    return checks.manifest_diff(cat_names, src_names, ["name"], "catalog_only", "source_only")




CATALOG_VS_SOURCE_MANIFEST_SQL = f"""
WITH c AS (SELECT DISTINCT substring(path, {len(RELEASE.input_dir) + 1}) AS name FROM ({RELEASE_MANIFEST_SQL})),
     s AS (SELECT DISTINCT name FROM ({LANELET_NAME_SQL}) WHERE manual_qc = 1 AND taxon_id IN (5833, 36329))
SELECT 'catalog_only' AS side, name FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.name = c.name)
UNION ALL
SELECT 'source_only', name FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.name = s.name)
"""

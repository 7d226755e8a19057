"""Provenance, corrections, audit and identifier jobs over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.functions.values import ts_literal
from tagcatalog.jobs.sqlparts import sql_norm
from tagcatalog.jobs.sync import SYNC_PARAMS
from tagcatalog.model import (
    CURATED_PATH_CODE_SCHEMA, FILE_RELATION_SCHEMA, MANUAL_EDIT_SCHEMA, load_catalog, load_sources, read_table,
)
from tagcatalog.operators import checks, writes
from tagcatalog.plans import edits
from tagcatalog.plans.store import CatalogStore
from tagcatalog.plans.sync import sync_catalog as run_sync
from tagcatalog.session import run_dir

# The day the catalog was last synced: notes of earlier days already exist.
SYNCED_UNTIL = "2018-07-01"
# When the corrections were applied, and by whom.
CORRECTIONS_AT = "2019-01-15 09:00:00"
CORRECTIONS_USER = "curator"


def identifier_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths whose curated sample code is neither one of the catalog's codes for the path nor such a code plus 'X'."""
    curated = read_table(spark, base_dir, "curated_path_code", CURATED_PATH_CODE_SCHEMA)
    return checks.identifier_mismatches(load_catalog(spark, base_dir), curated, code_col="sample_code")


IDENTIFIER_MISMATCHES_SQL = """
WITH k AS (
  SELECT f.full_path, t.value AS code FROM catalog_file f JOIN sample_file l ON l.file_id = f.id
  JOIN sample_tag t ON t.sample_id = l.sample_id AND t.tag_id = 3561 WHERE t.value IS NOT NULL)
SELECT DISTINCT c.full_path, c.sample_code,
       (SELECT string_agg(DISTINCT k.code, ',' ORDER BY k.code) FROM k WHERE k.full_path = c.full_path) AS catalog_codes
FROM curated_path_code c
WHERE c.sample_code IS NOT NULL AND EXISTS (SELECT 1 FROM k WHERE k.full_path = c.full_path)
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.full_path = c.full_path AND c.sample_code IN (k.code, k.code || 'X'))
"""


def import_note_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One note request per source and day that brought data: listing fetches, LIMS updates, archive submissions."""
    src = load_sources(spark, base_dir)
    return (src.listing.select(F.lit("listing").alias("source"), F.lit("storage listing fetch").alias("rationale"),
                               F.to_date("fetched_at").alias("day"))
            .unionByName(src.lims_flowcell.where(F.col("last_updated").isNotNull()).select(
                F.lit("lims").alias("source"), F.lit("flowcell update").alias("rationale"),
                F.to_date("last_updated").alias("day")))
            .unionByName(src.archive_submission.where(F.col("created").isNotNull()).select(
                F.lit("archive").alias("source"), F.lit("archive submission").alias("rationale"),
                F.to_date("created").alias("day"))))


def register_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Get-or-create the provenance note of every source and day that brought data.

    Notes of days before the last sync already exist (registered by that sync); the call
    returns every requested note with its id and whether it existed.
    """
    requests = import_note_requests(spark, base_dir)
    earlier = writes.register_notes(None, requests.where(F.col("day") < F.lit(SYNCED_UNTIL).cast("date"))).drop("existing")
    return writes.register_notes(earlier, requests)


def manual_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-kept edits of the catalog."""
    return read_table(spark, base_dir, "manual_edit", MANUAL_EDIT_SCHEMA)


def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's tags and links after the hand-kept edits, as a new snapshot: the rows of the three tables, each
    with its ``table_name``."""
    cat = load_catalog(spark, base_dir)
    layers = edits.layers_of_edits(cat, edits.accepted_edits(edits.judge_edits(cat, manual_edits(spark, base_dir))))
    columns = {"id": "bigint", "sample_id": "bigint", "file_id": "bigint", "tag_id": "bigint", "value": "string", "note_id": "bigint"}
    out = None
    for table, layer in layers.items():
        df = writes.with_edits(getattr(cat, table), layer)
        rows = df.select(F.lit(table).alias("table_name"), *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()])
        out = rows if out is None else out.unionByName(rows)
    return out


def change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows between the catalog and its corrected snapshot.

    The hand-kept edits change tags and links. The corrected snapshot also relates each BAM to the CRAM of the same
    data, where the catalog did not. Only what changed is read; files and samples stay as they are and log nothing.
    """
    cat = load_catalog(spark, base_dir)
    now = ts_literal(CORRECTIONS_AT)
    none = spark.createDataFrame([], FILE_RELATION_SCHEMA)
    relations = cat.file_relation if cat.file_relation is not None else none
    new = writes.link_same_data(cat).join(relations.select("parent", "child"), ["parent", "child"], "left_anti").select(
        writes.stable_id(F.lit("relation"), "parent", "child").alias("id"), "parent", "child", "relation",
        F.lit(None).cast("bigint").alias("note_id"))
    out = writes.change_log(none, new, "file_relation", CORRECTIONS_USER, now)
    accepted = edits.accepted_edits(edits.judge_edits(cat, manual_edits(spark, base_dir)))
    for table, layer in edits.layers_of_edits(cat, accepted).items():
        out = out.unionByName(writes.change_log_of_edits(layer, table, CORRECTIONS_USER, now))
    return out


def sync_with_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily sync, then all manual edits on the catalog as it left it: the rows that the edits name, and whether the
    catalog holds them in the end."""
    store = CatalogStore(spark, load_catalog(spark, base_dir), run_dir(spark, "corrected-sync"))
    run_sync(spark, store, load_sources(spark, base_dir), SYNC_PARAMS, "r0001")
    return edits.apply_edits(spark, store, manual_edits(spark, base_dir), "r0001", CORRECTIONS_AT, CORRECTIONS_USER)


SYNC_WITH_CORRECTIONS_SQL = f"""
WITH e AS (
  SELECT edit_id, edited_at, action, table_name, old_value, new_value,
         CASE WHEN table_name <> 'file_tag' THEN sample_id END AS sample_id,
         CASE WHEN table_name <> 'sample_tag' THEN file_id END AS file_id,
         CASE WHEN table_name <> 'sample_file' THEN tag_id END AS tag_id
  FROM manual_edit
  WHERE (table_name = 'sample_file' AND action IN ('insert', 'delete') AND sample_id IS NOT NULL AND file_id IS NOT NULL)
     OR (table_name IN ('file_tag', 'sample_tag') AND action IN ('insert', 'update', 'delete') AND tag_id IS NOT NULL
         AND CASE WHEN table_name = 'file_tag' THEN file_id ELSE sample_id END IS NOT NULL
         AND (action = 'insert' OR old_value IS NOT NULL) AND (action = 'delete' OR new_value IS NOT NULL))),
 ok AS (
  SELECT * FROM e WHERE action = 'delete'
     OR ((file_id IS NULL OR file_id IN (SELECT id FROM catalog_file)) AND (sample_id IS NULL OR sample_id IN (SELECT id FROM catalog_sample))
         AND (tag_id IS NULL OR tag_id IN (SELECT id FROM tag_dict)))),
 steps AS (
  SELECT *, 0 AS step, {sql_norm('old_value')} AS value, FALSE AS present FROM ok WHERE action <> 'insert'
  UNION ALL SELECT *, 1, {sql_norm('new_value')}, TRUE FROM ok WHERE action <> 'delete')
SELECT table_name, sample_id, file_id, tag_id, value, present, edit_id FROM steps
QUALIFY row_number() OVER (PARTITION BY table_name, sample_id, file_id, tag_id, value ORDER BY edited_at DESC, edit_id DESC, step DESC) = 1
"""

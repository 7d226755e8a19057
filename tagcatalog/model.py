"""Data model: tag ids, table schemas and the bundles of catalog and source DataFrames.

The catalog is entity-attribute-value: files and samples are thin tables and every attribute
is a row in ``file_tag`` or ``sample_tag``. Tag ids below are the dictionary ids the jobs use as
constants; all tag values are text.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tag dictionary ids used as constants, in id order.
STORAGE_SEQ = 1  # storage system holding the file (flag tag, value '')
MD5 = 7
SIZE = 8
LIMS_SAMPLE_ID = 1362
LIMS_STUDY_ID = 3560
SAMPLE_CODE = 3561
CURATED_SAMPLE_ID = 3562
DERIVED_FROM = 3563
INSERT_SIZE_FROM = 3564
INSERT_SIZE_TO = 3565
FORWARD_READ_LENGTH = 3566
REVERSE_READ_LENGTH = 3568
TAG_INDEX = 3569
FLOWCELL_ID = 3570
LANE = 3571
FLOWCELL_ROW_ID = 3572
RAW_JSON = 3575
FILE_TYPE = 3576
TOTAL_READS = 3577
RUN = 3578
REFERENCE = 3579
EXTERNAL_RELEASE = 3580
MANUAL_QC = 3581
R_AND_D = 3582
PAIRED = 3584
EXTERNAL_SAMPLE_ID = 3585
LAB_SAMPLE_NAME = 3586
SAMPLE_ACCESSION = 3587
ALIGNMENT_FILTER = 3588
SUPPLIER_NAME = 3589
COMMON_NAME = 3591
LIBRARY_TYPE = 3592
EXTERNAL_STUDY_ID = 3593
STUDY_NAME = 3594
SAME_DATA = 3595
INSTRUMENT_NAME = 3596
INSTRUMENT_MODEL = 3597
RUN_COMPLETE = 3598
QC_COMPLETE = 3599
TAXON = 3600
RUN_ACCESSION = 3602
STUDY_CODE = 3604
USE_IN_RELEASE = 3605
SKIP_IN_RELEASE = 3606
ARCHIVED_NAME = 3607
SUBMISSION_ID = 3608
ARCHIVED_SIZE = 3609
SUBMISSION_ACCESSION = 3610
STUDY_ACCESSION = 3611
EXPERIMENT_ACCESSION = 3612
LIBRARY_ID = 3613
LIBRARY_LIMS_ID = 3614
LIBRARY_NAME = 3615
STUDY_GROUP = 3616
PROJECT_CODE = 3617

# The LIMS code of rows that belong to the sequencing LIMS proper.
SEQUENCING_LIMS = "SQSCP"

ENTITIES = ("file", "sample")

TAG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("use_for_pivot", T.BooleanType()),
    T.StructField("min_sample", T.IntegerType()),
    T.StructField("max_sample", T.IntegerType()),
    T.StructField("min_file", T.IntegerType()),
    T.StructField("max_file", T.IntegerType()),
    T.StructField("avu_field", T.StringType()),
    T.StructField("iseq_flowcell_field", T.StringType()),
])

FILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("full_path", T.StringType()),
    T.StructField("ts_created", T.TimestampNTZType()),
    T.StructField("ts_touched", T.TimestampNTZType()),
    T.StructField("storage", T.LongType()),
    T.StructField("note_id", T.LongType()),
])

SAMPLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("note_id", T.LongType()),
])

FILE_TAG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("note_id", T.LongType()),
])

SAMPLE_TAG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("note_id", T.LongType()),
])

SAMPLE_FILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("note_id", T.LongType()),
])

FILE_RELATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parent", T.LongType()),
    T.StructField("child", T.LongType()),
    T.StructField("relation", T.LongType()),
    T.StructField("note_id", T.LongType()),
])

NOTE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("rationale", T.StringType()),
    T.StructField("day", T.DateType()),
])

PENDING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("missing_file", T.BooleanType()),
])

KV_SCHEMA = T.StructType([
    T.StructField("kv_key", T.StringType()),
    T.StructField("kv_value", T.StringType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("table_id", T.LongType()),
    T.StructField("table_subject", T.LongType()),
    T.StructField("table_subject2", T.LongType()),
    T.StructField("table_tag", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("edit_date", T.TimestampNTZType()),
    T.StructField("edit_user", T.StringType()),
])

LIMS_STUDY_SCHEMA = T.StructType([
    T.StructField("id_study_tmp", T.LongType()),
    T.StructField("id_lims", T.StringType()),
    T.StructField("id_study_lims", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("faculty_sponsor", T.StringType()),
])

LIMS_SAMPLE_SCHEMA = T.StructType([
    T.StructField("id_sample_tmp", T.LongType()),
    T.StructField("id_lims", T.StringType()),
    T.StructField("id_sample_lims", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("lab_sample_id", T.StringType()),
    T.StructField("taxon_id", T.LongType()),
])

LIMS_FLOWCELL_SCHEMA = T.StructType([
    T.StructField("id_iseq_flowcell_tmp", T.LongType()),
    T.StructField("id_sample_tmp", T.LongType()),
    T.StructField("id_study_tmp", T.LongType()),
    T.StructField("id_lims", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("flowcell_barcode", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("tag_index", T.IntegerType()),
    T.StructField("manual_qc", T.IntegerType()),
    T.StructField("requested_insert_size_from", T.IntegerType()),
    T.StructField("requested_insert_size_to", T.IntegerType()),
    T.StructField("forward_read_length", T.IntegerType()),
    T.StructField("reverse_read_length", T.IntegerType()),
    T.StructField("is_r_and_d", T.IntegerType()),
    T.StructField("external_release", T.IntegerType()),
    T.StructField("legacy_library_id", T.LongType()),
    T.StructField("id_library_lims", T.StringType()),
])

LANE_METRICS_SCHEMA = T.StructType([
    T.StructField("id_run", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("flowcell_barcode", T.StringType()),
    T.StructField("instrument_name", T.StringType()),
    T.StructField("instrument_model", T.StringType()),
    T.StructField("paired_read", T.IntegerType()),
    T.StructField("run_complete", T.TimestampNTZType()),
    T.StructField("qc_complete", T.TimestampNTZType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("id_sample_lims", T.StringType()),
    T.StructField("body", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("run", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("mux", T.IntegerType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("ext_db", T.StringType()),
    T.StructField("ebi_sample_acc", T.StringType()),
    T.StructField("ebi_exp_acc", T.StringType()),
    T.StructField("ebi_study_acc", T.StringType()),
    T.StructField("ebi_sub_acc", T.StringType()),
    T.StructField("ebi_run_acc", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
])

CURATED_PATH_CODE_SCHEMA = T.StructType([
    T.StructField("curated_id", T.LongType()),
    T.StructField("full_path", T.StringType()),
    T.StructField("sample_code", T.StringType()),
])

FILE_EXCEPTION_SCHEMA = T.StructType([
    T.StructField("exception_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("id_run", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("tag_index", T.IntegerType()),
    T.StructField("study_code", T.StringType()),
    T.StructField("taxon_id", T.LongType()),
    T.StructField("sample_code", T.StringType()),
])

MISSING_LANELET_SCHEMA = T.StructType([
    T.StructField("missing_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("id_run", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("tag_index", T.IntegerType()),
    T.StructField("study_code", T.StringType()),
    T.StructField("sample_code", T.StringType()),
    T.StructField("taxon_id", T.LongType()),
    T.StructField("num_reads", T.LongType()),
])

MANUAL_EDIT_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edited_at", T.TimestampNTZType()),
    T.StructField("editor", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Table name on disk -> schema, for the catalog and the upstream extracts.
CATALOG_TABLES = {
    "tag_dict": TAG_SCHEMA,
    "catalog_file": FILE_SCHEMA,
    "catalog_sample": SAMPLE_SCHEMA,
    "file_tag": FILE_TAG_SCHEMA,
    "sample_tag": SAMPLE_TAG_SCHEMA,
    "sample_file": SAMPLE_FILE_SCHEMA,
}
SOURCE_TABLES = {
    "lims_study": LIMS_STUDY_SCHEMA,
    "lims_sample": LIMS_SAMPLE_SCHEMA,
    "lims_flowcell": LIMS_FLOWCELL_SCHEMA,
    "lane_metrics": LANE_METRICS_SCHEMA,
    "listing": LISTING_SCHEMA,
    "archive_submission": ARCHIVE_SCHEMA,
}


@dataclass(frozen=True)
class Catalog:
    """The catalog tables as DataFrames.

    ``file_relation``, ``note``, ``pending`` and ``kv`` are optional: a catalog extract may not
    carry them, and the operators that need them build or accept them explicitly.
    """

    tags: DataFrame
    file: DataFrame
    sample: DataFrame
    file_tag: DataFrame
    sample_tag: DataFrame
    sample_file: DataFrame
    file_relation: Optional[DataFrame] = None
    note: Optional[DataFrame] = None
    pending: Optional[DataFrame] = None
    kv: Optional[DataFrame] = None

    def tag_table(self, entity: str) -> DataFrame:
        """``file_tag`` or ``sample_tag`` with the entity id renamed to ``entity_id``."""
        if entity == "file":
            return self.file_tag.withColumnRenamed("file_id", "entity_id")
        if entity == "sample":
            return self.sample_tag.withColumnRenamed("sample_id", "entity_id")
        raise ValueError(f"entity must be 'file' or 'sample', not {entity!r}")

    def entity_table(self, entity: str) -> DataFrame:
        if entity == "file":
            return self.file
        if entity == "sample":
            return self.sample
        raise ValueError(f"entity must be 'file' or 'sample', not {entity!r}")

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return replace(self, **tables)

    def table_names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]


@dataclass(frozen=True)
class Sources:
    """The upstream extracts: LIMS tables, the storage listing and archive submissions."""

    lims_study: DataFrame
    lims_sample: DataFrame
    lims_flowcell: DataFrame
    lane_metrics: DataFrame
    listing: DataFrame
    archive_submission: DataFrame


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """The catalog tables stored as Parquet under ``base_dir``."""
    t = {name: read_table(spark, base_dir, name, schema) for name, schema in CATALOG_TABLES.items()}
    return Catalog(
        tags=t["tag_dict"],
        file=t["catalog_file"],
        sample=t["catalog_sample"],
        file_tag=t["file_tag"],
        sample_tag=t["sample_tag"],
        sample_file=t["sample_file"],
    )


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """The upstream extracts stored as Parquet under ``base_dir``."""
    t = {name: read_table(spark, base_dir, name, schema) for name, schema in SOURCE_TABLES.items()}
    return Sources(**t)

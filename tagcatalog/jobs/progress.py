"""Follow-up of sequencing: what each study still waits for, and how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.functions.values import ts_literal
from tagcatalog.jobs.sqlparts import FLOWCELL_RUN_SQL
from tagcatalog.jobs.sync_stages import UPDATE_PENDING_SQL, update_pending
from tagcatalog.model import load_catalog, load_sources
from tagcatalog.operators import enrich, reports

# The time at which waiting flowcell rows are looked at.
AS_OF = "2019-01-29 00:00:00"


def sequencing_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which samples of each LIMS study have been sequenced, passed quality control and reached storage."""
    src = load_sources(spark, base_dir)
    flowcells = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    return reports.sequencing_progress(load_catalog(spark, base_dir), flowcells, src.lims_sample, src.lane_metrics)


SEQUENCING_PROGRESS_SQL = f"""
WITH f AS (SELECT r.*, EXISTS (SELECT 1 FROM lane_metrics m WHERE m.id_run = r.id_run AND m.position = r.position
                               AND m.run_complete IS NOT NULL) AS done FROM ({FLOWCELL_RUN_SQL}) r),
     p AS (SELECT id_study_tmp, id_sample_tmp, (SELECT min(s.id_sample_lims) FROM lims_sample s WHERE s.id_sample_tmp = f.id_sample_tmp) AS id_sample_lims,
                  count(*) AS lanelets, count(*) FILTER (WHERE done) AS sequenced, count(*) FILTER (WHERE done AND manual_qc = 1) AS qc_passed,
                  count(*) FILTER (WHERE done AND manual_qc = 0) AS qc_failed
           FROM f GROUP BY ALL)
SELECT p.*, (SELECT count(DISTINCT c.id) FROM sample_tag t JOIN sample_file l ON l.sample_id = t.sample_id JOIN catalog_file c ON c.id = l.file_id
             WHERE t.tag_id = 1362 AND t.value = p.id_sample_lims) AS stored_files
FROM p
"""


def pending_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowcell rows still waiting for a stored file, with the complete days since their last update."""
    src = load_sources(spark, base_dir)
    waiting = update_pending(spark, base_dir).where("missing_file").select("id_iseq_flowcell_tmp")
    names = src.lims_sample.groupBy("id_sample_tmp").agg(F.min("id_sample_lims").alias("id_sample_lims"))
    rows = src.lims_flowcell.join(waiting, "id_iseq_flowcell_tmp", "left_semi").join(names, "id_sample_tmp", "left")
    days = F.extract(F.lit("DAY"), ts_literal(AS_OF) - F.col("last_updated")).cast("bigint")
    return rows.select("id_iseq_flowcell_tmp", "id_sample_lims", "flowcell_barcode", "position", "tag_index", "last_updated",
                       F.when(days < 0, 0).otherwise(days).cast("bigint").alias("days_waiting"))


PENDING_AGE_SQL = f"""
SELECT f.id_iseq_flowcell_tmp, (SELECT min(s.id_sample_lims) FROM lims_sample s WHERE s.id_sample_tmp = f.id_sample_tmp) AS id_sample_lims,
       f.flowcell_barcode, f.position, f.tag_index, f.last_updated,
       CASE WHEN f.last_updated > TIMESTAMP '{AS_OF}' THEN 0
            ELSE (epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(f.last_updated)) // 86400000000 END AS days_waiting
FROM lims_flowcell f
WHERE f.id_iseq_flowcell_tmp IN (SELECT id_iseq_flowcell_tmp FROM ({UPDATE_PENDING_SQL}) WHERE missing_file)
"""

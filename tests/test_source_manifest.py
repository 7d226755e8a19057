"""The source-built manifest, the tag pivots, the reviews' follow-up and the daily job, on hand-built or small tables.

Lanelets, names and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tagcatalog.model import (
    ARCHIVE_SCHEMA, LANE_METRICS_SCHEMA, LIMS_FLOWCELL_SCHEMA, LIMS_SAMPLE_SCHEMA, LIMS_STUDY_SCHEMA, LISTING_SCHEMA, Sources,
    load_catalog, load_sources,
)
from tagcatalog.operators import views
from tagcatalog.plans import edits, review
from tagcatalog.plans import source_manifest as sm
from tests_support import tiny_catalog

T0 = dt.datetime(2018, 1, 1)
CODE = "1234-AB-CD"


def sources(spark) -> Sources:
    """Run 20001 with six lanelets: wanted, failed QC, another taxon, a control, MiSeq, another sponsor's study."""
    frame = spark.createDataFrame
    cell = lambda i, sample, study, barcode, lane, index, qc: (i, sample, study, "SQSCP", T0, barcode, lane, index, qc, 100, 200, 75, 75, 0, 1, None, None)
    listed = [{"collection": "/seq/20001", "data_object": f"20001_1#{i}.cram", "size": "9", "avus": [{"attribute": "total_reads", "value": n}]}
              for i, n in ((1, "50"), (7, "0"))]
    return Sources(
        lims_study=frame([(1, "SQSCP", "11", CODE, "Dr Venn"), (2, "SQSCP", "12", "5555-XX-YY", "Dr Other")], LIMS_STUDY_SCHEMA),
        lims_sample=frame([(1, "SQSCP", "s1", "n1", "sup1", "lab1", 5833), (2, "SQSCP", "s2", "n2", None, None, 9606),
                           (3, "SQSCP", "s3", "n3", "control", None, 5833)], LIMS_SAMPLE_SCHEMA),
        lims_flowcell=frame([cell(1, 1, 1, "F1", 1, 1, 1), cell(2, 1, 1, "F1", 1, 2, 0), cell(3, 2, 1, "F1", 1, 3, 1), cell(4, 3, 1, "F1", 1, 4, 1),
                             cell(5, 1, 1, "F2", 1, 5, 1), cell(6, 1, 2, "F1", 1, 6, 1), cell(7, 1, 1, "F1", 1, 7, 1)], LIMS_FLOWCELL_SCHEMA),
        lane_metrics=frame([(20001, 1, "F1", "HX1", "HiSeq", 1, T0, T0), (20002, 1, "F2", "MS1", "MiSeq", 1, T0, T0)], LANE_METRICS_SCHEMA),
        listing=frame([(1, T0, "s1", json.dumps(listed))], LISTING_SCHEMA),
        archive_submission=frame([(5, 20001, 1, 1, T0, None, None, None, None, None, None, "ERR1", "20001_1#1.cram", 77)], ARCHIVE_SCHEMA))


def test_lanelets_of_the_sponsor_and_the_wanted_taxa(spark):
    src = sources(spark)
    facts = {r["id_iseq_flowcell_tmp"]: r for r in sm.lanelet_facts(src).collect()}
    assert set(facts) == {1, 4, 7}
    assert (facts[1]["id_run"], facts[1]["study_name"], facts[1]["instrument_model"], facts[1]["taxon_id"]) == (20001, CODE, "HiSeq", 5833)
    rescued = spark.createDataFrame([(5833, 20001, 1, 3)], "taxon_id long, id_run long, position int, tag_index int")
    assert {r["id_iseq_flowcell_tmp"] for r in sm.lanelet_facts(src, rescued=rescued).collect()} == {1, 3, 4, 7}


def test_the_whole_source_manifest(spark):
    rows = sm.source_manifest(sources(spark)).collect()
    assert len(rows) == 1 and tuple(rows[0].asDict()) == sm.SOURCE_COLUMNS
    got = rows[0].asDict()
    assert (got["path"], got["stored_path"], got["lane"]) == ("/data/in/20001_1#1.cram", "/seq/20001/20001_1#1.cram", "20001_1#1")
    assert (got["study"], got["sample"], got["reads"], got["ebi_run_acc"], got["archived_bytes"]) == (CODE, "sup1", "50", "ERR1", "77")


def test_curated_lists_reach_the_source_manifest(spark):
    named = lambda value, kind: spark.createDataFrame([("20001_1#1.cram", value)], f"stored_name string, {kind}")
    missing = spark.createDataFrame([("old.bam", 7, 1, None, "4321-ZZ-ZZ", "A1", 5833, 8), ("empty.bam", 7, 1, None, "4321-ZZ-ZZ", "A2", 5833, 0)],
                                    "stored_name string, id_run long, position int, tag_index int, study_code string, sample_id string, taxon_id long, num_reads long")
    exc = sm.Exceptions(study=named("9999-AA-AA", "study_code string"), sample=named("B7", "sample_id string"), missing=missing)
    rows = {r["path"]: (r["study"], r["sample"], r["reads"]) for r in sm.source_manifest(sources(spark), exc=exc).collect()}
    assert rows == {"/data/in/20001_1#1.cram": ("9999-AA-AA", "B7", "50"), "/data/in/old.bam": ("4321-ZZ-ZZ", "A1", "8")}


def test_pivot_joins_values_and_keeps_untagged_files(spark):
    cat = tiny_catalog(spark, [(1, 3576, "bam"), (1, 3592, "b"), (1, 3592, "a"), (2, 3577, None)])
    pivot = views.pivot_tags(cat, "file")
    assert pivot.columns == ["file_id", "full_path", "file_type", "total_reads", "library_type"]
    rows = {r["file_id"]: tuple(r)[2:] for r in pivot.collect()}
    assert rows[1] == ("bam", None, "a|b") and all(rows[i] == (None, None, None) for i in (2, 3, 4, 5))


def test_proposed_edits_leave_nothing_to_propose(spark, sf0001):
    cat, listing = load_catalog(spark, sf0001), load_sources(spark, sf0001).listing
    proposed = review.outdated_values(cat, listing)
    assert proposed.count() > 0
    accepted = edits.accepted_edits(edits.judge_edits(cat, review.as_manual_edits(proposed, "2019-01-01", "me", "review")))
    assert accepted.count() == proposed.count()
    after = cat.with_tables(file_tag=edits.writes.with_edits(cat.file_tag, edits.layers_of_edits(cat, accepted)["file_tag"]))
    assert review.outdated_values(after, listing).count() == 0

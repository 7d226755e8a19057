"""The incremental sync: what it registers, that a second run adds nothing, and that no tag value is doubled."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from tagcatalog.model import (
    INSTRUMENT_NAME, LANE, LANE_METRICS_SCHEMA, RAW_JSON, RUN, load_catalog,
)
from tagcatalog.operators import enrich
from tagcatalog.plans import sync as plans_sync
from tagcatalog.plans.edits import apply_edits
from tests_support import tiny_catalog


def test_listed_files_get_their_ids_before_their_attributes_become_rows(spark, sf001):
    files = spark.createDataFrame([], "full_path string, id_sample_lims string, size bigint, avus array<struct<attribute:string,value:string>>")
    rows, _ = plans_sync.listing_tag_rows(load_catalog(spark, sf001), files.unionByName(files), 1)
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    analysed = rows._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan and analysed.index("Generate") < analysed.index("Join Inner, (full_path")


def test_files_that_lack_a_tag_are_found_in_the_pass_over_their_runs_and_lanes(spark):
    tags = [(1, RUN, "7"), (1, LANE, "1"), (2, RUN, "7"), (2, LANE, "1"), (2, INSTRUMENT_NAME, None), (3, RUN, "7"), (3, RUN, "7"), (3, RUN, "x"),
            (3, LANE, "1"), (4, RUN, None), (4, LANE, "1"), (9, RUN, "7"), (9, LANE, "1"), (None, RUN, "7"), (None, LANE, "1")]
    cat = tiny_catalog(spark, tags)
    metrics = spark.createDataFrame([(7, 1, "b", "HS1", None, 1, None, None)] * 2 + [(None, 1, "b", "HS2", None, 1, None, None)], LANE_METRICS_SCHEMA)
    found = enrich.enrich_lane_metrics(cat, metrics)
    assert sorted(tuple(r) for r in found.collect()) == [(1, INSTRUMENT_NAME, "HS1"), (3, INSTRUMENT_NAME, "HS1")]
    once = enrich.file_run_lane(cat, without=INSTRUMENT_NAME)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in once and once.count("LogicalRDD") == 1


def test_what_a_listing_adds_is_counted_per_fetch_and_ids_come_before_attributes(spark):
    cat = tiny_catalog(spark, [(1, 3576, "BAM "), (1, 1, ""), (1, 8, None), (2, 3576, "bam"), (2, RAW_JSON, "{}")])
    path = "/seq/1/f{}.bam".format
    # Listed files made up here: one path in two fetches, repeated and empty attributes, a new file, rejected files, no path.
    files = [(1, "a", path(1), 5, [("type", "bam"), ("type", "Bam"), ("lane", "1"), ("lane", ""), ("other", "x")], True),
             (2, "b", path(1), None, [("type", "cram"), ("type", "CRAM "), (None, "1")], True), (2, "b", path(2), 7, None, False),
             (2, "b", "/seq/1/new.bam", 7, [("lane", "1"), ("lane", "1 ")], True), (2, "b", "/seq/1/no.bam", 7, None, False), (2, "b", None, 7, None, True)]
    listed = spark.createDataFrame(files, "fetch_id long, id_sample_lims string, full_path string, size long, avus array<struct<attribute:string,value:string>>, admitted boolean")
    samples = spark.createDataFrame([(10, "a"), (20, "b"), (21, "b"), (30, None)], "sample_id long, id_sample_lims string")
    found = [tuple(r) for r in enrich.missing_of_listing(cat, listed, samples).collect()]
    of_b = [(path(1), True, False, True, 1, True), (path(2), False, False, False, 0, False), ("/seq/1/new.bam", True, True, True, 3, True)]
    assert sorted(found) == sorted([(10, path(1), True, False, True, 2, True)] + [(s, *r) for s in (20, 21) for r in of_b])
    tags = enrich.missing_file_tags(cat, listed)
    assert sorted((r["fetch_id"], r["tag_id"], r["value"]) for r in tags.where("file_id = 1").collect()) == [(1, 8, "5"), (1, LANE, "1"), (2, 3576, "CRAM ")]
    analysed = tags._jdf.queryExecution().analyzed().toString()
    assert analysed.index("Generate") < analysed.index("Join LeftOuter, (full_path")

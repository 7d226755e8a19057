"""Dirty or unusual inputs that must neither lose data nor let invalid data in."""

from __future__ import annotations

import json

import pytest

from tagcatalog.operators import enrich
from tagcatalog.plans.sync import new_run_id, registered_files
from tagcatalog.sources import listing as lst
from tagcatalog.sources.files import read_manifest, write_manifest
from test_decisions import make_catalog

GOOD = json.dumps([{"collection": "/seq/1", "data_object": "1_1.cram", "size": 5, "avus": [{"attribute": "lane", "value": "99999999999"}]}])


@pytest.mark.parametrize("body, valid", [
    # Deliberately corrupted documents beside sound ones.
    (GOOD, True), ("\n" + GOOD, True), ("\t" + GOOD + " ", True), ("[]", True),
    (GOOD + " junk", False), ("[null]", False), (GOOD[1:-1], False), (GOOD[:-3], False), ("", False), (GOOD.replace("[{\"attribute\"", "\"x\", \"y\": [{\"attribute\""), False),
])
def test_only_whole_arrays_are_listings(spark, body, valid):
    fetch = spark.createDataFrame([(1, None, "s", body)], "fetch_id long, fetched_at timestamp, id_sample_lims string, body string")
    assert (lst.valid_fetches(fetch).count(), lst.rejected_fetches(fetch).count()) == ((1, 0) if valid else (0, 1))


def test_an_oversized_lane_is_no_lane(spark):
    fetch = spark.createDataFrame([(1, None, "s", GOOD)], "fetch_id long, fetched_at timestamp, id_sample_lims string, body string")
    assert enrich.lanelet_keys(lst.listed_files(fetch)).first()["lane"] is None


def test_stored_documents_are_read_strictly(spark):
    doc = json.dumps({"file": {"avus": [{"attribute": "md5", "value": "x"}]}})
    escaped = doc.replace("md5", "\\u006dd5")
    cat = make_catalog(spark, [(i, f"/a/{i}.bam") for i in (1, 2, 3)], [], [(1, 3575, doc), (2, 3575, escaped), (3, 3575, doc + "junk")], [], [])
    assert {r["file_id"] for r in enrich.backfill_from_json(cat, 3576, "md5").collect()} == {1, 2}


def test_a_repeated_submission_keeps_the_known_size(spark):
    cat = make_catalog(spark, [(1, "/a/1.bam")], [], [(1, enrich.SUBMISSION_ID, "7")], [], [])
    archive = spark.createDataFrame([(7, "1.bam", None, None), (7, "1.bam", 100, None)], "sub_id long, file_name string, bytes long, ebi_sample_acc string")
    assert {r["value"] for r in enrich.submission_details(cat, archive).collect()} == {"1.bam", "100"}


def test_a_file_without_an_index_keeps_its_flowcell_row(spark):
    cat = make_catalog(spark, [], [], [], [], [])
    files = spark.createDataFrame([("/seq/5/5_1.cram", "s", 5, 1, None)], "full_path string, id_sample_lims string, id_run long, lane int, tag_index int")
    flowcells = spark.createDataFrame([(9, 5, 1, None, None)], "id_iseq_flowcell_tmp long, id_run long, position int, tag_index int, last_updated timestamp")
    for name in enrich.FLOWCELL_TO_TAG:
        if name not in flowcells.columns:
            flowcells = flowcells.selectExpr("*", f"cast(null as string) as {name}")
    assert registered_files(cat, files, flowcells).first()["id_iseq_flowcell_tmp"] == 9


def test_manifest_parts_hold_one_header_and_keep_spaces(spark, tmp_path):
    rows = [(f"{i:03}", f" v{i} " if i % 2 else None) for i in range(200)]
    write_manifest(spark.createDataFrame(rows, "k string, v string").repartition(4), str(tmp_path / "m"), ["k"])
    lines = [line for part in sorted((tmp_path / "m").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == ["k\tv"] + [f"{k}\t{v or ''}" for k, v in rows]
    assert read_manifest(spark, str(tmp_path / "m"), ["k", "v"]).count() == 200


def test_later_runs_have_later_ids():
    ids = [new_run_id() for _ in range(50)]
    assert sorted(ids) == ids and len(set(ids)) == 50

"""Listing parsing, manifest and key-list files, plan shape, and properties checked against brute force.

Listing documents, paths and codes below are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os
import re
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagcatalog.model import LISTING_SCHEMA, load_catalog
from tagcatalog.operators import checks, filters, views
from tagcatalog.plans import manifest as mf
from tagcatalog.sources import files as io
from tagcatalog.sources import listing as lst

T0 = dt.datetime(2018, 1, 1)

GOOD = ('[{"collection":"/seq/5","data_object":"5_1#2.bam","size":"10","avus":[{"attribute":"id_run","value":"5"},'
        '{"attribute":"lane","value":"1"},{"attribute":"tag_index","value":"2"},{"attribute":"lane","value":"1"}]},'
        '{"collection":"/seq/5","data_object":"5_1#2.bam","size":7,"avus":[]},'
        '{"collection":"/seq/5/no_cal/a","data_object":"5_1#3.bam","size":"1","avus":[]},'
        '{"collection":"/seq/5","data_object":"5_1#0.bam","size":"1","avus":[]}]')


def _listing(spark):
    rows = [(1, T0, "s1", GOOD),
            (2, T0, "s2", '[{"collection":"/seq/6","data_object":"6_1.bam"'),   # truncated
            (3, T0, "s3", '{"collection":"/seq/7","data_object":"7_1.bam"}'),    # an object, not an array
            (4, T0, "s4", "[]")]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_listing_rejects_broken_documents_and_keeps_a_repeated_path_once(spark):
    listing = _listing(spark)
    assert {r["fetch_id"] for r in lst.rejected_fetches(listing).collect()} == {2, 3}
    files = {r["data_object"]: r for r in lst.listed_files(listing).collect()}
    assert set(files) == {"5_1#2.bam", "5_1#3.bam", "5_1#0.bam"}
    assert files["5_1#2.bam"]["size"] == 7  # a number is accepted, and the smaller copy is kept
    assert not files["5_1#3.bam"]["admitted"] and not files["5_1#0.bam"]["admitted"]
    assert files["5_1#2.bam"]["admitted"]


def test_write_manifest_round_trip_sorted_with_nulls_as_empty_fields(spark):
    df = spark.createDataFrame([("/b", "s2", None), ("/a", "s9", "x"), ("/a", "s1", "y")],
                               "stored_path string, sample string, note string")
    out = tempfile.mkdtemp(prefix="manifest-")
    target = os.path.join(out, "m")
    io.write_manifest(df, target, ["stored_path", "sample"], gzip=True)
    parts = sorted(glob.glob(os.path.join(target, "part-*")))
    lines = []
    for p in parts:
        with gzip.open(p, "rt") as fh:
            body = fh.read().splitlines()
        assert body[0] == "stored_path\tsample\tnote"
        lines += body[1:]
    assert lines == ["/a\ts1\ty", "/a\ts9\tx", "/b\ts2\t"]
    back = io.read_manifest(spark, target, ["stored_path", "sample", "note"])
    assert sorted(tuple(r) for r in back.collect()) == [("/a", "s1", "y"), ("/a", "s9", "x"), ("/b", "s2", None)]


def test_key_list_takes_first_field_and_skips_blank_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keys-"), "codes.txt")
    with open(path, "w") as fh:
        fh.write("A-1\tcomment\n\n   \nB-2\nA-1\textra\n")
    assert sorted(r["key"] for r in io.read_key_list(spark, path).collect()) == ["A-1", "B-2"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_manifest_plans_have_no_python_or_cartesian_steps(spark, sf0001):
    cat = load_catalog(spark, sf0001)
    for df in (mf.release_manifest(cat), mf.build_manifest(cat), checks.sanity_report(cat), views.pivot_tags(cat, "file")):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_manifest_shuffles_do_not_grow_with_its_columns(spark, sf0001):
    cat = load_catalog(spark, sf0001)
    few = mf.build_manifest(cat, columns={"study": ("sample", 3604), "qc": ("file", 3581)})
    many = mf.build_manifest(cat, columns={f"c{t}": ("file", t) for t in (3577, 3578, 3571, 3569, 3581, 3599, 3602)}
                             | {f"s{t}": ("sample", t) for t in (3604, 3600, 3587, 3589)})
    assert _plan(many).count("Exchange") == _plan(few).count("Exchange")


def test_filters_read_only_the_tags_they_need(spark, sf0001):
    cat = load_catalog(spark, sf0001)
    plan = _plan(mf.release_manifest(cat))
    assert "PushedFilters" in plan or "pushedFilters" in plan.lower()
    pushed = re.findall(r"In\(tag_id, \[([0-9,]*)", plan)
    assert len(pushed) >= 2 and not any("3575" in ids for ids in pushed)  # the stored documents are never selected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from([3576, 3592]),
                          st.sampled_from(["gbs", "GBS ", "bam", "Bam", "x", None])), max_size=25),
       st.lists(st.integers(1, 6), max_size=8))
def test_with_and_without_tag_match_brute_force(spark, rows, file_ids):
    from tests_support import tiny_catalog
    cat = tiny_catalog(spark, rows)
    files = spark.createDataFrame([(i,) for i in file_ids], "file_id long")
    test = filters.equals_normalised(3592, ["gbs"])
    having = sorted(r["file_id"] for r in filters.with_tag(files, cat, "file", test).collect())
    without = sorted(r["file_id"] for r in filters.without_tag(files, cat, "file", [test]).collect())
    flagged = {f for f, t, v in rows if t == 3592 and v is not None and v.rstrip(" ").lower() == "gbs"}
    assert having == sorted(i for i in file_ids if i in flagged)
    assert without == sorted(i for i in file_ids if i not in flagged)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 5), st.sampled_from([3576, 3577]), st.sampled_from(["1", "2", "3"])),
                max_size=20),
       st.integers(1, 6))
def test_cardinality_does_not_depend_on_partitioning(spark, rows, parts):
    from tests_support import tiny_catalog
    cat = tiny_catalog(spark, rows)
    split = cat.with_tables(file_tag=cat.file_tag.repartition(parts))
    a = sorted(tuple(r) for r in checks.tag_cardinality_violations(cat, "file").collect())
    b = sorted(tuple(r) for r in checks.tag_cardinality_violations(split, "file").collect())
    assert a == b
    counts = {}
    for f, t, _ in rows:
        counts[(f, t)] = counts.get((f, t), 0) + 1
    expected = sorted([("file", f, 3577, n, "max") for (f, t), n in counts.items() if t == 3577 and n > 1]
                      + [("file", f, 3576, counts.get((f, 3576), 0), "min" if counts.get((f, 3576), 0) < 1 else "max")
                         for f in range(1, 6) if counts.get((f, 3576), 0) != 1])
    assert a == expected


def test_snapshot_round_trips_and_loads_back_as_a_catalog_with_tag_pruning(spark, sf0001):
    cat = load_catalog(spark, sf0001)
    tables = {"tag_dict": cat.tags, "catalog_file": cat.file, "catalog_sample": cat.sample, "file_tag": cat.file_tag,
              "sample_tag": cat.sample_tag, "sample_file": cat.sample_file}
    root = tempfile.mkdtemp(prefix="snap-")
    out = {r["table_name"]: (r["slot"], r["rows"]) for r in
           io.export_snapshot(tables, root, dt.date(2019, 1, 29), {"file_tag": "tag_id"}).collect()}
    assert out["file_tag"] == ("Tuesday", cat.file_tag.count())
    again = load_catalog(spark, io.snapshot_dir(spark, root, "Tuesday"))
    assert sorted(tuple(r) for r in again.file_tag.select(*cat.file_tag.columns).collect()) == \
        sorted(tuple(r) for r in cat.file_tag.collect())
    assert "PartitionFilters: [isnotnull(tag_id" in again.file_tag.where("tag_id = 3576")._jdf.queryExecution() \
        .executedPlan().toString()


def test_a_failed_snapshot_leaves_the_last_copy_readable(spark):
    root, day = tempfile.mkdtemp(prefix="snap-"), dt.date(2019, 1, 29)
    read = lambda name: sorted(r[0] for r in spark.read.parquet(f"{io.snapshot_dir(spark, root, 'Tuesday')}/{name}.parquet").collect())
    io.export_snapshot({"a": spark.range(2), "b": spark.range(1)}, root, day)
    broken = spark.range(1).select(F.expr("raise_error('lost')").cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        io.export_snapshot({"a": spark.range(5), "b": broken}, root, day)
    assert (read("a"), read("b")) == ([0, 1], [0])
    for n in (3, 4):
        io.export_snapshot({"a": spark.range(n), "b": spark.range(0)}, root, day)
        assert (read("a"), read("b")) == (list(range(n)), [])


def test_a_small_batch_is_matched_without_shuffling_the_tag_table(spark, sf0001):
    from tagcatalog.operators import writes
    cat = load_catalog(spark, sf0001)
    batch = spark.createDataFrame([(1, 3576, "bam"), (2, 3577, "10")], "file_id long, tag_id long, value string")
    plan = _plan(writes.add_tags(cat, "file", batch, [3576, 3577], small_batch=True))
    scan = plan[plan.index("file_tag.parquet") - 2000:plan.index("file_tag.parquet")]
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "In(tag_id, [3576,3577])" in plan
    assert "3575" not in scan


def test_a_large_batch_of_tags_is_sorted_for_its_join_only_and_reads_each_table_once(spark, sf0001):
    from tagcatalog.operators import enrich, writes
    cat = load_catalog(spark, sf0001)
    files = spark.createDataFrame([(1, 5, [("type", "bam"), ("type", "BAM "), ("other", "x"), ("lane", "")]), (2, None, None)],
                                  "file_id long, size long, avus array<struct<attribute:string,value:string>>")
    rows = enrich.file_listing_tags(files, enrich.mapping_frame(spark, enrich.AVU_TO_FILE_TAG), "file_id")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 1, ""), (1, 8, "5"), (1, 3576, "BAM "), (1, 3576, "bam"), (2, 1, "")]
    new = writes.add_tags(cat.with_tables(file_tag=cat.file_tag.where("file_id > 2")), "file", rows)
    plan = _plan(new)
    assert plan.count("file_tag.parquet") == 1
    assert plan.rindex("SortAggregate") < plan.index("LeftAnti")
    assert sorted(tuple(r) for r in new.collect()) == [(1, 1, ""), (1, 8, "5"), (1, 3576, "BAM "), (2, 1, "")]


def test_the_files_of_a_fetch_are_sorted_once_whatever_their_number(spark):
    from tagcatalog.sources import listing
    one = lambda name, size: f'{{"collection":"/seq/1","data_object":"{name}","size":"{size}","avus":[]}}'
    fetches = spark.createDataFrame([(1, "100", f"[{one('b', 3)},{one('a', 2)},{one('b', 1)}]"), (2, "200", "[]")],
                                    "fetch_id long, id_sample_lims string, body string").selectExpr("*", "timestamp'2018-01-01' AS fetched_at")
    files = listing.listed_files(fetches)
    assert [tuple(r) for r in files.select("full_path", "size").orderBy("full_path").collect()] == [("/seq/1/a", 2), ("/seq/1/b", 1)]
    plan = files._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 1


def test_a_small_batch_is_computed_once_if_its_ids_are_known(spark, sf0001):
    from tagcatalog.operators import writes
    cat = load_catalog(spark, sf0001)
    held = [r["file_id"] for r in cat.file_tag.where("tag_id = 3576 and value is not null").select("file_id").distinct().orderBy("file_id").limit(2).collect()]
    ids = spark.createDataFrame([(i,) for i in [*held, -1, None]], "file_id long")
    batch = spark.range(4).select(F.element_at(F.array(*map(F.lit, held), F.lit(-1), F.lit(None).cast("long")), F.col("id").cast("int") + 1).alias("file_id"),
                                  F.lit(3576).alias("tag_id"), F.lit("bam").alias("value"), F.lit(1).alias("sample_id"))
    for once, twice in ((writes.add_tags(cat, "file", batch, [3576], True, ids), writes.add_tags(cat, "file", batch, [3576], True)),
                        (writes.link_samples_files(cat, batch, True, ids), writes.link_samples_files(cat, batch, True))):
        assert (_plan(once).count("Range ("), _plan(twice).count("Range (")) == (1, 2)
        assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))

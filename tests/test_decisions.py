"""Hand-built cases for the library's semantic rules, on small catalogs the tests build themselves.

All identifiers, paths and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagcatalog.functions.naming import lanelet_filename
from tagcatalog.model import (
    FILE_RELATION_SCHEMA, FILE_SCHEMA, FILE_TAG_SCHEMA, SAMPLE_FILE_SCHEMA, SAMPLE_SCHEMA, SAMPLE_TAG_SCHEMA, TAG_SCHEMA,
    Catalog,
)
from tagcatalog.operators import checks, enrich, filters, writes
from tagcatalog.plans import manifest as mf

T0 = dt.datetime(2018, 1, 1)


def _tags(spark):
    # id, name, type, note, use_for_pivot, min_sample, max_sample, min_file, max_file, avu_field, flowcell_field
    rows = [(3561, "sample_code", "text", None, True, None, 1, None, None, None, None),
            (3576, "file_type", "text", None, True, None, None, 1, 1, "type", None),
            (3577, "total_reads", "number", None, True, None, None, None, 1, "total_reads", None),
            (3581, "manual_qc", "flag", None, True, None, None, None, None, "manual_qc", None),
            (3592, "library_type", "text", None, True, None, None, None, None, "library_type", None),
            (3600, "taxon", "number", None, True, None, None, None, None, None, None),
            (3604, "study_code", "text", None, True, None, None, None, None, None, None),
            (3605, "use_in_release", "text", None, True, None, None, None, None, None, None),
            (3606, "skip_in_release", "text", None, True, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, TAG_SCHEMA)


def make_catalog(spark, files, samples, file_tags, sample_tags, links, relations=()):
    """A catalog from plain tuples: files (id, full_path), samples (id, name), tags (entity, tag, value), links."""
    f = spark.createDataFrame([(i, p.rsplit("/", 1)[-1], p, T0, T0, 1, 1) for i, p in files], FILE_SCHEMA)
    s = spark.createDataFrame([(i, n, 1) for i, n in samples], SAMPLE_SCHEMA)
    ft = spark.createDataFrame([(k, e, t, v, 1) for k, (e, t, v) in enumerate(file_tags)], FILE_TAG_SCHEMA)
    st = spark.createDataFrame([(k, e, t, v, 1) for k, (e, t, v) in enumerate(sample_tags)], SAMPLE_TAG_SCHEMA)
    sf = spark.createDataFrame([(k, si, fi, 1) for k, (si, fi) in enumerate(links)], SAMPLE_FILE_SCHEMA)
    rel = spark.createDataFrame([(k, p, c, r, 1) for k, (p, c, r) in enumerate(relations)], FILE_RELATION_SCHEMA)
    return Catalog(tags=_tags(spark), file=f, sample=s, file_tag=ft, sample_tag=st, sample_file=sf, file_relation=rel)


@pytest.fixture(scope="module")
def cat(spark):
    files = [(1, "/seq/100/100_1#1.bam"), (2, "/seq/100/100_1#1.cram"), (3, "/seq/100/100_2_phix.bam"),
             (4, "/seq/100/100_3.cram"), (5, "/seq/100/100_4#0.bam")]
    samples = [(10, "s10"), (11, "s11"), (12, None)]
    file_tags = [(1, 3576, "bam"), (2, 3576, "CRAM "), (3, 3576, "bam"), (4, 3576, "cram"),
                 (1, 3577, "100"), (1, 3577, "0"), (2, 3577, "200.0"), (4, 3577, "12a"),
                 (1, 3581, "1"), (2, 3581, "1"), (4, 3581, "0"), (5, 3581, "1"),
                 (4, 3605, "6.2"), (2, 3606, "6.2"), (1, 3592, "GBS "), (2, 3579, None)]
    sample_tags = [(10, 3561, "CODE-1"), (10, 3561, "code-2"), (10, 3600, "5833"), (11, 3600, "9606"),
                   (11, 3600, "5833"), (10, 3604, "1001-AB-CD")]
    links = [(10, 1), (10, 2), (11, 3), (11, 4), (12, 4), (10, 99)]
    return make_catalog(spark, files, samples, file_tags, sample_tags, links, relations=[(1, 2, 3595)])


def _set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_add_tags_compares_lower_cased_and_right_trimmed_values(spark, cat):
    batch = spark.createDataFrame(
        [(2, 3576, "cram"), (2, 3576, "crâm"), (1, 3592, "gbs"), (1, 3592, "Amplicon"), (1, 3592, "AMPLICON  "),
         (4, 3576, None)], "file_id long, tag_id long, value string")
    new = _set(writes.add_tags(cat, "file", batch), "file_id", "tag_id", "value")
    # 'cram' equals the stored 'CRAM ' and 'gbs' equals 'GBS '; accents are not folded; batch
    # spellings equal under the rule count once (smallest kept); a NULL value adds nothing.
    assert new == {(2, 3576, "crâm"), (1, 3592, "AMPLICON  ")}


def test_with_tag_and_without_tag_partition_their_input(spark, cat):
    files = cat.file.select(F.col("id").alias("file_id"))
    test = filters.equals_normalised(3592, ["gbs"])
    kept = _set(filters.without_tag(files, cat, "file", [test]), "file_id")
    having = _set(filters.with_tag(files, cat, "file", test), "file_id")
    assert kept.isdisjoint(having) and kept | having == _set(files, "file_id")
    assert having == {(1,)}


def test_numbers_compare_as_numbers_and_text_as_text(spark, cat):
    files = cat.file.select(F.col("id").alias("file_id"))
    zero_reads = _set(filters.with_tag(files, cat, "file", filters.equals_number(3577, 0)), "file_id")
    two_hundred = _set(filters.with_tag(files, cat, "file", filters.equals_number(3577, 200)), "file_id")
    assert zero_reads == {(1,)}
    assert two_hundred == {(2,)}  # '200.0' is the number 200; '12a' is not a number at all


def test_release_gate(spark, cat):
    files = cat.file.select(F.col("id").alias("file_id"))
    kept = _set(filters.release_gate(files, cat, "6.2"), "file_id")
    # 1: QC 1. 2: skipped for 6.2. 3: no QC value (passes). 4: QC 0 but marked for 6.2. 5: QC 1.
    assert kept == {(1,), (3,), (4,), (5,)}


def test_block_list_ignores_null_entries_and_null_studies_pass(spark):
    df = spark.createDataFrame([("1001-AB-CD", "a"), ("1002-XY-ZZ", "b"), (None, "c"), ("1003-QQ-RR", None)],
                               "study string, study_name string")
    kept = _set(filters.exclude_studies(df, ["1002-XY-ZZ", None], [None, "zz"]), "study")
    assert kept == {("1001-AB-CD",), (None,), ("1003-QQ-RR",)}
    blocked = spark.createDataFrame([("1002-XY-ZZ", None), (None, None)], "code string, name string")
    assert _set(filters.exclude_studies_by_table(df, blocked), "study") == kept


def test_cardinality_reports_zero_as_below_minimum(spark, cat):
    v = _set(checks.tag_cardinality_violations(cat, "file"), "entity_id", "tag_id", "count", "bound")
    assert (5, 3576, 0, "min") in v  # file 5 has no type and the minimum is 1
    assert (1, 3577, 2, "max") in v  # two read counts, at most one allowed
    s = _set(checks.tag_cardinality_violations(cat, "sample"), "entity_id", "tag_id", "count", "bound")
    assert s == {(10, 3561, 2, "max")}


def test_orphans_and_dangling_links(spark, cat):
    assert _set(checks.orphan_files(cat), "file_id") == {(5,)}
    assert _set(checks.orphan_samples(cat), "sample_id") == set()
    assert _set(checks.multi_sample_files(cat), "file_id") == {(4,)}


def test_superseded_bam_drops_when_its_cram_exists(spark, cat):
    files = cat.file.select(F.col("id").alias("file_id"))
    kept = _set(filters.drop_superseded(files, cat), "file_id")
    assert (1,) not in kept and (2,) in kept and (3,) in kept


def test_filename_rules_at_every_cut_off(spark):
    df = spark.createDataFrame(
        [(6750, 1, None, 7165), (6751, 1, None, 7165), (7100, 2, 3, 5833), (7101, 2, 3, 5833),
         (10300, 3, 0, None), (10301, 3, 0, None), (None, 1, 1, 5833)],
        "run long, lane int, idx int, taxon long")
    names = [r["n"] for r in df.select(lanelet_filename("run", "lane", "idx", "taxon").alias("n")).collect()]
    assert names == ["6750_1_nonhuman.bam", "6751_1.bam", "7100_2_nonhuman#3.bam", "7101_2#3.bam",
                     "10300_3#0.bam", "10301_3#0.cram", None]


def test_flowcell_match_is_null_safe_on_the_index_and_earliest_wins(spark):
    files = spark.createDataFrame([("a", 5, 1, None), ("b", 5, 1, 2), ("c", 5, 2, None), ("d", None, 1, None)],
                                  "full_path string, id_run long, lane int, tag_index int")
    fc = spark.createDataFrame(
        [(1, 5, 1, None, dt.datetime(2018, 3, 1)), (2, 5, 1, None, dt.datetime(2018, 1, 1)),
         (3, 5, 1, 2, None), (4, 5, 1, 2, dt.datetime(2018, 5, 1))],
        "id_iseq_flowcell_tmp long, id_run long, position int, tag_index int, last_updated timestamp_ntz")
    got = _set(enrich.match_flowcells(files, fc), "full_path", "id_iseq_flowcell_tmp")
    assert got == {("a", 2), ("b", 4), ("c", None), ("d", None)}


def test_pending_rows_once_resolved_never_return(spark):
    seen = spark.createDataFrame([(1, 5, 1, None), (2, 5, 2, 7)],
                                 "id_iseq_flowcell_tmp long, id_run long, position int, tag_index int")
    none = spark.createDataFrame([], "id_run long, lane int, tag_index int")
    hit = spark.createDataFrame([(5, 1, None)], "id_run long, lane int, tag_index int")
    first = enrich.update_pending(None, seen, hit)
    second = enrich.update_pending(first, seen, none)
    assert _set(second, "id", "missing_file") == {(1, False), (2, True)}


def test_change_log_records_inserts_updates_and_deletes(spark):
    before = spark.createDataFrame([(1, 10, 3576, "bam", 1), (2, 10, 3577, "5", 1), (3, 11, 3576, "cram", 1)],
                                   FILE_TAG_SCHEMA)
    after = spark.createDataFrame([(1, 10, 3576, "bam", 1), (2, 10, 3577, "6", 1), (4, 12, 3576, "bam", 1)],
                                  FILE_TAG_SCHEMA)
    log = writes.change_log(before, after, "file_tag", "tester", F.lit(T0))
    got = _set(log, "table_id", "action", "table_subject", "value")
    assert got == {(2, "update", 10, "6"), (3, "delete", 11, "cram"), (4, "insert", 12, "bam")}


def test_corrections_latest_edit_wins_and_deletes_apply(spark, cat):
    edits = spark.createDataFrame(
        [(1, 3592, "gbs", None, "delete", dt.datetime(2019, 1, 1), 7),
         (2, 3576, "cram", "cram", "update", dt.datetime(2019, 1, 1), 7),
         (3, 3576, "bam", None, "delete", dt.datetime(2019, 1, 1), 7),
         (3, 3576, "bam", None, "insert", dt.datetime(2019, 1, 2), 7)],
        "file_id long, tag_id long, value string, new_value string, action string, edited_at timestamp_ntz, note_id long")
    out = writes.apply_corrections(cat, "file", edits)
    rows = _set(out.where(F.col("tag_id").isin(3576, 3592)), "file_id", "tag_id", "value")
    assert (1, 3592, "GBS ") not in rows
    assert (2, 3576, "cram") in rows and (2, 3576, "CRAM ") not in rows
    assert (3, 3576, "bam") in rows  # the later insert wins over the earlier delete


def test_an_updated_row_keeps_its_id_and_logs_as_an_update(spark):
    stored = [(1, 3576, "BAM"), (1, 3592, "old"), (1, 3592, "new"), (2, 3592, "old")]  # row ids 0 to 3
    c = make_catalog(spark, [(1, "/seq/1/a.bam"), (2, "/seq/1/b.bam")], [], stored, [], [])
    at = dt.datetime(2019, 1, 1)
    edits = spark.createDataFrame(
        [(1, 3576, "BAM", "bam", "update", at, 7), (1, 3592, "old", "new", "update", at, 7), (2, 3592, "old", "new", "update", at, 7)],
        "file_id long, tag_id long, value string, new_value string, action string, edited_at timestamp_ntz, note_id long")
    after = writes.apply_corrections(c, "file", edits)
    assert _set(after, "id", "value", "note_id") == {(0, "bam", 7), (2, "new", 1), (3, "new", 7)}
    log = writes.change_log(c.file_tag, after, "file_tag", "tester", F.lit(T0))
    assert _set(log, "table_id", "action") == {(0, "update"), (1, "delete"), (3, "update")}


def test_a_curated_code_agrees_if_one_sample_of_the_file_has_it(spark):
    c = make_catalog(spark, [(1, "/seq/1/a.bam")], [(10, "s"), (11, "t")], [], [(10, 3561, "A"), (11, 3561, "B")], [(10, 1), (11, 1)])
    curated = spark.createDataFrame([("/seq/1/a.bam", code) for code in ("A", "BX", "C", None)], "full_path string, curated_code string")
    assert _set(checks.identifier_mismatches(c, curated), "curated_code", "catalog_codes") == {("C", "A,B")}


def test_link_corrections(spark, cat):
    edits = spark.createDataFrame([(10, 99, "delete", T0, 7), (12, 5, "insert", T0, 7), (10, 1, "insert", T0, 7)],
                                  "sample_id long, file_id long, action string, edited_at timestamp_ntz, note_id long")
    links = _set(writes.apply_link_corrections(cat, edits), "sample_id", "file_id")
    assert (10, 99) not in links and (12, 5) in links
    assert sum(1 for x in writes.apply_link_corrections(cat, edits).collect() if (x["sample_id"], x["file_id"]) == (10, 1)) == 1


def test_manifest_keeps_samples_with_any_wanted_taxon(spark, cat):
    m = mf.build_manifest(cat, ("5833",))
    assert _set(m, "sample_id", "file_id") == {(10, 1), (10, 2), (10, 99), (11, 3), (11, 4)} - {(10, 99)}


def test_resolve_tags_normalises_case_and_spaces(spark, cat):
    names = spark.createDataFrame([("Total Reads",), ("MANUAL_QC",), ("no such tag",)], "name string")
    got = _set(writes.resolve_tags(names, cat.tags), "name", "tag_id", "rejected")
    assert got == {("Total Reads", 3577, False), ("MANUAL_QC", 3581, False), ("no such tag", None, True)}


def test_register_notes_keeps_existing_ids(spark):
    existing = spark.createDataFrame([(42, "lims", "daily", dt.date(2019, 1, 2))],
                                     "id long, source string, rationale string, day date")
    req = spark.createDataFrame([("lims", "daily", "2019-01-02"), ("lims", "daily", None), ("listing", "daily", None)],
                                "source string, rationale string, day string")
    out = {(r["source"], str(r["day"])): (r["id"], r["existing"]) for r in
           writes.register_notes(existing, req, "2019-01-02").collect()}
    assert out[("lims", "2019-01-02")] == (42, True)
    assert out[("listing", "2019-01-02")][1] is False
    again = writes.register_notes(existing, req, "2019-01-02").collect()
    assert sorted(r["id"] for r in again) == sorted(v[0] for v in out.values())


def test_number_literals_match_numeric_spellings_only(spark):
    from tests_support import tiny_catalog
    c = tiny_catalog(spark, [(1, 3577, "5833"), (2, 3577, "5833.0"), (3, 3577, "x"), (4, 3577, "5833a")])
    files = c.file.select(F.col("id").alias("file_id"))
    assert _set(filters.with_tag(files, c, "file", filters.equals_number(3577, 5833)), "file_id") == {(1,), (2,)}


def test_split_fragments_are_literal(spark):
    df = spark.createDataFrame([("/seq/1/1_1_human.bam",), ("/seq/1/1_1_nonhuman.bam",), ("/seq/1/1_1_phix.bam",)],
                               "full_path string")
    assert _set(filters.exclude_paths(df, ["_phix", "_human"]), "full_path") == {("/seq/1/1_1_nonhuman.bam",)}


def test_admission_rejects_index_zero_and_uncalibrated_collections(spark):
    from tagcatalog.sources.listing import admitted
    df = spark.createDataFrame([("/seq/1", "1_1#0.cram"), ("/seq/1", "1_1#0_phix.cram"), ("/seq/1", "1_1#10.cram"),
                                ("/seq/1/no_cal/x", "1_1#11.cram")], "c string, d string")
    assert _set(df.where(admitted("c", "d")), "d") == {("1_1#10.cram",)}


def test_each_leaf_of_a_predicate_is_tested_on_its_own(spark):
    from tagcatalog.plans.manifest import AllOf, Leaf, select_by_tags
    files = [(1, "/seq/1/a.bam"), (2, "/seq/1/b.bam")]
    c = make_catalog(spark, files, [(10, "s")], [(1, 3577, "1"), (1, 3577, "9"), (2, 3577, "4")], [], [(10, 1), (10, 2)])
    pred = AllOf((Leaf("file", 3577, ">", 5), Leaf("file", 3577, "<", 3)))
    assert _set(select_by_tags(c, pred), "file_id") == {(1,)}


def test_study_codes_need_four_leading_digits(spark):
    from tagcatalog.functions.naming import valid_study_code
    df = spark.createDataFrame([("12",), ("-123",), ("1234-AB-CD",), (None,)], "code string")
    assert _set(df.where(valid_study_code("code")), "code") == {("1234-AB-CD",)}


def test_inferred_type_is_the_text_after_the_last_dot(spark):
    files = [(1, "/seq/1/README"), (2, "/seq/1/a.b.CRAM"), (3, "/seq/1/c.bam")]
    c = make_catalog(spark, files, [], [(3, 3576, "bam")], [], [])
    assert _set(writes.infer_file_type(c), "file_id", "value") == {(1, ""), (2, "CRAM")}


def test_joined_values_are_sorted_distinct_and_null_when_absent(spark, cat):
    from tagcatalog.operators import reports
    got = {r["sample_id"]: r["values"] for r in reports.concat_tag_values(cat, "sample", [3561, 3600]).collect()}
    assert got[10] == "5833,CODE-1,code-2"
    assert got[12] is None


def test_duplicate_tag_values_are_found_exactly_even_for_long_documents(spark):
    doc = '{"file": "' + "x" * 5000 + '"}'  # a made-up stored document
    file_tags = [(1, 3576, "bam"), (1, 3576, "BAM "), (1, 3576, "cram"), (2, 3575, doc), (2, 3575, doc + " "),
                 (2, 3575, doc + "y"), (3, 3579, None), (3, 3579, None)]
    c = make_catalog(spark, [(1, "/seq/1/a.bam"), (2, "/seq/1/b.bam"), (3, "/seq/1/c.bam")], [], file_tags, [], [])
    got = _set(checks.constraint_violations(c).where(F.col("check") == "duplicate_file_tag"), "row_id")
    # Rows are numbered in list order: 0 and 1 differ only by case and a trailing space, 3 and 4 only by a
    # trailing space; the two NULL values share their key too.
    assert got == {(0,), (1,), (3,), (4,), (6,), (7,)}


def test_changed_flowcells_reads_the_mark_inclusively_and_skips_resolved_rows(spark):
    from tagcatalog.functions.values import ts_literal
    c = make_catalog(spark, [(1, "/seq/1/a.bam")], [(10, "s10"), (11, "s11")], [],
                     [(10, 1362, "L10"), (11, 1362, "L11")], [(10, 1)])
    mark = dt.datetime(2018, 7, 1)
    fc = spark.createDataFrame(
        [(1, 100, 7, "SQSCP", mark), (2, 100, 7, "SQSCP", mark - dt.timedelta(seconds=1)),
         (3, 100, 7, "SQSCP", dt.datetime(2018, 9, 1)), (4, 101, 7, "OTHER", dt.datetime(2018, 9, 1)),
         (5, 100, 7, "SQSCP", None)],
        "id_iseq_flowcell_tmp long, id_sample_tmp long, id_study_tmp long, id_lims string, last_updated timestamp_ntz")
    lims = spark.createDataFrame([(100, "L10"), (101, "L11")], "id_sample_tmp long, id_sample_lims string")
    studies = spark.createDataFrame([(7, "followed")], "id_study_tmp long, name string")
    pending = spark.createDataFrame([(3, False)], "id long, missing_file boolean")
    got = _set(enrich.changed_flowcells(c, fc, lims, studies, ts_literal("2018-07-01 00:00:00"), pending),
               "id_iseq_flowcell_tmp", "reason")
    # 1 is exactly at the mark; 2 is before it and its sample has files; 3 changed but was resolved
    # already; 4 belongs to a sample without files; 5 has no update time.
    assert got == {(1, "changed"), (4, "no_files")}


def test_an_edit_can_undo_an_earlier_one(spark):
    stored = [(1, 3592, "old"), (2, 3592, "gone"), (3, 3592, "a")]  # row ids 0 to 2
    c = make_catalog(spark, [(i, f"/seq/1/{i}.bam") for i in (1, 2, 3)], [], stored, [], [])
    day = lambda n: dt.datetime(2019, 1, n)
    edits = spark.createDataFrame(
        [(1, 3592, "old", "new", "update", day(1), 7), (1, 3592, "new", "old", "update", day(2), 8),
         (2, 3592, "gone", None, "delete", day(1), 7), (2, 3592, "gone", None, "insert", day(2), 8),
         (3, 3592, "a", "b", "update", day(1), 7), (3, 3592, "b", "c", "update", day(2), 8), (3, 3592, "c", None, "remove", day(3), 9)],
        "file_id long, tag_id long, value string, new_value string, action string, edited_at timestamp_ntz, note_id long")
    after = writes.apply_corrections(c, "file", edits)
    assert _set(after, "id", "value", "note_id") == {(0, "old", 1), (1, "gone", 1), (2, "c", 8)}

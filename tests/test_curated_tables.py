"""The hand-kept tables of exceptions, missing files and edits reach the jobs' results."""

from __future__ import annotations

from helpers import duck

from tagcatalog.jobs import corrections, manifests


def test_listed_exceptions_replace_the_lims_values(spark, sf001):
    listed = duck(sf001).execute("""
        SELECT kind, filename, arg_max(coalesce(study_code, sample_code, CAST(taxon_id AS VARCHAR)), exception_id)
        FROM file_exception GROUP BY ALL""").fetchall()
    out = [r.asDict() for r in manifests.apply_exceptions(spark, sf001).collect()]
    column = {"study": "study", "sample": "sample", "taxon": "taxon_id"}
    for kind in column:
        values = {name: value for k, name, value in listed if k == kind}
        found = [(str(r[column[kind]]), values[r["name"]]) for r in out if r["name"] in values]
        assert found and all(got == want for got, want in found), kind


def test_listed_missing_files_are_appended_with_their_lanelet(spark, sf001):
    listed = duck(sf001).execute("""
        SELECT filename, study_code, taxon_id, sample_code, id_run, position, tag_index, num_reads
        FROM missing_lanelet WHERE taxon_id IN (5833, 36329)""").fetchall()
    out = manifests.append_missing(spark, sf001).where("origin <> 'lims'").drop("origin").collect()
    assert listed and sorted(map(str, map(tuple, out))) == sorted(map(str, listed))


def test_manual_edits_change_tags_and_links(spark, sf001):
    last = duck(sf001).execute("""
        SELECT table_name, action, sample_id, file_id, tag_id, lower(rtrim(old_value, ' ')), lower(rtrim(new_value, ' '))
        FROM manual_edit m WHERE action IN ('insert', 'update', 'delete')
          AND (action = 'delete' OR file_id IS NULL OR file_id IN (SELECT id FROM catalog_file))
        QUALIFY row_number() OVER (PARTITION BY table_name, sample_id, file_id, tag_id ORDER BY edited_at DESC) = 1""").fetchall()
    after = {(r["table_name"], r["sample_id"], r["file_id"], r["tag_id"], r["value"] and r["value"].rstrip(" ").lower())
             for r in corrections.apply_corrections(spark, sf001).collect()}
    assert {table for table, *_ in last} == {"file_tag", "sample_tag", "sample_file"}
    for table, action, sample, file, tag, old, new in last:
        if action != "insert" and old != new:  # else only the spelling changes
            assert (table, sample, file, tag, old) not in after
        if action != "delete":
            assert (table, sample, file, tag, new) in after
    logged = {(r["table_name"], r["action"]) for r in corrections.change_log(spark, sf001).collect()}
    assert {(t, a) for t in ("file_tag", "sample_tag") for a in ("insert", "update", "delete")} <= logged

"""Round-trip properties of the write operators, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagcatalog.model import FILE_TAG_SCHEMA
from tagcatalog.operators import writes
from tests_support import tiny_catalog

VALUES = st.sampled_from(["bam", "BAM", "bam ", "cram", "Crâm", "x", "", None])
ROWS = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([3576, 3592]), VALUES), max_size=15)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS)
def test_adding_the_new_rows_then_adding_again_adds_nothing(spark, stored, batch_rows):
    cat = tiny_catalog(spark, stored)
    batch = spark.createDataFrame(batch_rows, "file_id long, tag_id long, value string")
    new = writes.add_tags(cat, "file", batch)
    grown = cat.with_tables(file_tag=cat.file_tag.unionByName(
        writes.tag_table_rows(new, "file", F.lit(2)).select(*cat.file_tag.columns)))
    assert writes.add_tags(grown, "file", batch).count() == 0
    norm = lambda v: v.rstrip(" ").lower()  # the comparison rule, stated independently
    have = {(f, t, norm(v)) for f, t, v in stored if v is not None}
    expected = {(f, t, norm(v)) for f, t, v in batch_rows if v is not None} - have
    assert {(r["file_id"], r["tag_id"], norm(r["value"])) for r in new.collect()} == expected


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 8), st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None])), max_size=6),
       st.dictionaries(st.integers(1, 8), st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None])), max_size=6))
def test_replaying_the_change_log_onto_the_old_snapshot_gives_the_new_one(spark, old, new):
    def frame(rows):
        return spark.createDataFrame([(i, f, 3576, v, 1) for i, (f, v) in rows.items()], FILE_TAG_SCHEMA)

    log = writes.change_log(frame(old), frame(new), "file_tag", "tester", F.lit(dt.datetime(2019, 1, 1))).collect()
    state = dict(old)
    for r in log:
        if r["action"] == "delete":
            state.pop(r["table_id"])
        else:
            state[r["table_id"]] = (r["table_subject"], r["value"])
    assert state == new
    assert len(log) == sum(1 for i in set(old) | set(new) if old.get(i) != new.get(i))

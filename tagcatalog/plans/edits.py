"""Manual edits of tags and links, applied to the catalog again after every sync.

An edit is judged first: one that cannot be applied goes to a quarantine table as a whole. The others become a layer over
the catalog (see ``operators.writes.tag_edits``), worked out anew from all edits and from the catalog as the syncs alone
left it. So a value that was corrected stays corrected when the source states the old one again, applying all edits twice
changes nothing, and an edit that is withdrawn from the list is undone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.functions.values import norm, ts_literal
from tagcatalog.model import Catalog
from tagcatalog.operators import writes
from tagcatalog.operators.views import restrict_to
from tagcatalog.plans.store import EDITED_TABLES, STORE_TABLES, CatalogStore, edits_of

# The stage number of the edits: after every stage of a sync.
STAGE = 90
KEYS = {"sample_id": "bigint", "file_id": "bigint", "tag_id": "bigint"}


def judge_edits(cat: Catalog, edits: DataFrame) -> DataFrame:
    """The edits with ``problem``: why an edit cannot be applied, NULL if it can.

    Rejected are edits of an unknown table or with an unknown action (links cannot be updated), those that lack a field
    they need, and those that add a row for a file, sample or tag that the catalog does not hold. What such a file or
    sample still has can be deleted. Ids that an edit's table does not have are cleared.
    """
    table, action = F.coalesce("table_name", F.lit("")), F.coalesce("action", F.lit(""))
    link, tag = table == "sample_file", table.isin("file_tag", "sample_tag")
    adds, removes = action.isin("insert", "update"), action.isin("update", "delete")
    needed = {"sample_id": table != "file_tag", "file_id": table != "sample_tag", "tag_id": tag, "old_value": tag & removes, "new_value": tag & adds}
    rows, unknown = edits.select("*"), F.lit(False)
    for key in KEYS:
        rows = rows.withColumn(key, F.when(needed[key], F.col(key)))
    for key, entities in {"sample_id": cat.sample, "file_id": cat.file, "tag_id": cat.tags}.items():
        ids = restrict_to(entities.select(F.col("id").alias(key)), edits, [key]).distinct().withColumn(f"_{key}", F.lit(True))
        rows = rows.join(ids, key, "left")
        unknown = unknown | (needed[key] & F.col(f"_{key}").isNull())
    lacks = reduce(Column.__or__, [where & F.col(column).isNull() for column, where in needed.items()])
    problem = (F.when(~(link | tag), "unknown table").when(~(adds | removes) | (link & (action == "update")), "unknown action")
               .when(lacks, "missing field").when(adds & unknown, "unknown file, sample or tag"))
    return rows.withColumn("problem", problem).select(*edits.columns, "problem")


def accepted_edits(judged: DataFrame) -> DataFrame:
    """The edits that apply, as ``operators.writes`` takes them: ``value`` is the value edited, ``note_id`` says who made
    the edit, why and on which day."""
    return judged.where("problem is null").select(
        "table_name", *KEYS, "action", "edited_at", "edit_id", "new_value",
        F.when(F.col("action") == "insert", F.col("new_value")).otherwise(F.col("old_value")).alias("value"),
        F.coalesce("editor", F.lit("")).alias("source"), F.coalesce("reason", F.lit("")).alias("rationale"),
        F.to_date("edited_at").alias("day")).withColumn("note_id", writes.stable_id("source", "rationale", "day"))


def touched_rows(cat: Catalog, accepted: DataFrame, table: str) -> DataFrame:
    """The rows of a table whose ids an edit names: all that the edits can change or ask for."""
    rows = getattr(cat, table)
    mine = [c for c in KEYS if c in rows.columns]
    return rows.join(accepted.where(F.col("table_name") == table).select(mine).distinct(), mine, "left_semi").select(rows.columns)


def layers_of_edits(cat: Catalog, accepted: DataFrame) -> dict[str, DataFrame]:
    """What the edits change in each table that can be edited, as a layer over it."""
    of = lambda table: accepted.where(F.col("table_name") == table)
    return {"file_tag": writes.tag_edits(cat, "file", of("file_tag")), "sample_tag": writes.tag_edits(cat, "sample", of("sample_tag")),
            "sample_file": writes.link_edits(cat, of("sample_file"))}


def named_rows(cat: Catalog, accepted: DataFrame) -> DataFrame:
    """Every catalog row that an edit names (by its ids and the normal form of its value), whether the catalog holds it,
    and the last edit that names it."""
    step = lambda at, value, there: F.struct(F.lit(at).alias("step"), norm(value).alias("value"), there.alias("there"))
    steps = F.filter(F.array(step(0, "value", F.col("action").isin("update", "delete")),
                             step(1, "new_value", F.col("action").isin("insert", "update"))), lambda s: s["there"])
    key = ["table_name", *KEYS, "value"]
    named = (accepted.drop("value").join(accepted.select("edit_id", "value"), "edit_id")
             .select("table_name", *KEYS, "edited_at", "edit_id", F.explode(steps).alias("s")).withColumn("value", F.col("s.value"))
             .groupBy(key).agg(F.max(F.struct("edited_at", "edit_id")).alias("last")))
    held = None
    for table in EDITED_TABLES:
        rows = getattr(cat, table)
        mine = [c for c in KEYS if c in rows.columns]
        rows = restrict_to(rows, accepted.where(F.col("table_name") == table), mine)
        rows = rows.select(F.lit(table).alias("table_name"), *(F.col(c) if c in mine else F.lit(None).cast(t).alias(c) for c, t in KEYS.items()),
                           norm("value").alias("value") if "value" in rows.columns else F.lit(None).cast("string").alias("value")).distinct()
        held = rows if held is None else held.unionByName(rows)
    held = held.select(*(F.col(c).alias(f"_{c}") for c in key))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return named.join(held, same, "left").select(*key, F.col("_table_name").isNotNull().alias("present"), F.col("last.edit_id").alias("edit_id"))


def _log_of_edits(old: DataFrame | None, new: DataFrame, table: str, user: str, now: Column) -> DataFrame:
    """The audit rows of one layer that replaces another, from the rows of both alone."""
    if old is None:
        return writes.change_log_of_edits(new, table, user, now)
    shown, hidden = lambda layer: layer.where("shown").drop("shown"), lambda layer: layer.where("not shown").drop("shown")
    newly_hidden, restored = hidden(new).join(hidden(old), "id", "left_anti"), hidden(old).join(hidden(new), "id", "left_anti")
    columns = newly_hidden.columns
    return writes.change_log(shown(old).select(columns).unionByName(newly_hidden), shown(new).select(columns).unionByName(restored.select(columns)), table, user, now)


# Store table -> the name under which the audit trail lists it.
LOGGED = {field: STORE_TABLES[field][0] for field in ("file", "sample", "file_tag", "sample_tag", "sample_file", "file_relation")}


def log_of_run(store: CatalogStore, run_id: str, user: str, now: Column) -> DataFrame:
    """One audit row for each row that a run added to one of the six logged tables; only these rows are read."""
    out = None
    for field, table in LOGGED.items():
        added = store.added_by(field, run_id)
        if added is not None:
            log = writes.change_log(added.limit(0), added, table, user, now)
            out = log if out is None else out.unionByName(log)
    return out


def apply_edits(spark: SparkSession, store: CatalogStore, edits: DataFrame, run_id: str, now: str, user: str = "curator") -> DataFrame:
    """Apply all manual edits to the catalog as the syncs left it; returns the rows they name (see ``named_rows``).

    Writes the rejected edits to ``quarantined_edits``, the notes of the others, the layer of each table, and to ``log``
    one audit row for each row that the run ``run_id`` or the edits inserted, updated or deleted.
    """
    synced = store.catalog(edits="ignored")
    judged = spark.read.parquet(store.put("judged_edits", judge_edits(synced, edits), run_id))
    store.put("quarantined_edits", judged.where("problem is not null"), run_id)
    accepted = accepted_edits(judged)
    notes = writes.register_notes(synced.note, accepted)
    store.append("note", notes.where(~F.col("existing")), run_id, STAGE)
    log = log_of_run(store, run_id, user, ts_literal(now))
    # Each table is read once, for the few rows that the edits concern.
    touched = synced.with_tables(**{t: spark.read.parquet(store.put(f"touched_{t}", touched_rows(synced, accepted, t), run_id)) for t in EDITED_TABLES})
    for table, layer in layers_of_edits(touched, accepted).items():
        old = store.state(edits_of(table), before=(run_id, STAGE))
        store.put_state(edits_of(table), layer, run_id, STAGE)
        changes = _log_of_edits(old, store.state(edits_of(table)), table, user, ts_literal(now))
        log = changes if log is None else log.unionByName(changes)
    store.put("log", log, run_id)
    edited = touched.with_tables(**{t: writes.with_edits(getattr(touched, t), store.state(edits_of(t))) for t in EDITED_TABLES})
    return spark.read.parquet(store.put("edited_rows", named_rows(edited, accepted), run_id))

"""Catalog writes as batch operators.

Each operator takes a batch and returns the rows to add; nothing is updated in place.
"Insert-if-absent" means: reduce the batch to one row per natural key, then anti-join it to the
table, so a replayed batch adds nothing. New ids are a 63-bit ``xxhash64`` of the natural key, so
a rerun derives the same ids; ``checks.id_collisions`` reports any collision.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.naming import extension
from tagcatalog.functions.values import norm
from tagcatalog.model import FILE_TYPE, LIMS_SAMPLE_ID, LIMS_STUDY_ID, Catalog
from tagcatalog.operators.filters import same_data_pairs
from tagcatalog.operators.views import dictionary, restrict_to

POSITIVE_LONG = 0x7FFFFFFFFFFFFFFF


def stable_id(*cols) -> Column:
    """A non-negative 63-bit id derived from the natural key; the same on every run."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols]).bitwiseAND(F.lit(POSITIVE_LONG))


def normalise_tag_name(name) -> Column:
    """Tag names are matched lower-cased with spaces written as underscores."""
    c = F.col(name) if isinstance(name, str) else name
    return F.translate(F.lower(c), " ", "_")


def resolve_tags(rows: DataFrame, tags: DataFrame, name_col: str = "name") -> DataFrame:
    """Tag name to tag id; names matching no tag come back with a NULL id and ``rejected`` true."""
    d = dictionary(tags.select(F.col("id").alias("tag_id"), F.col("name").alias("_tag_name")))
    return (rows.join(d, normalise_tag_name(name_col) == F.col("_tag_name"), "left")
            .drop("_tag_name")
            .withColumn("rejected", F.col("tag_id").isNull()))


def register_notes(existing: Optional[DataFrame], requests: DataFrame, day: Optional[str] = None) -> DataFrame:
    """Get or create provenance notes by (source, rationale, day); a missing day is ``day`` or today.

    Returns every requested note with its id (existing ones keep theirs).
    """
    default_day = F.lit(day).cast("date") if day else F.current_date()
    req = (requests.select("source", "rationale", F.coalesce(F.col("day").cast("date"), default_day).alias("day"))
           .distinct())
    if existing is None:
        found = req.withColumn("id", F.lit(None).cast("bigint"))
    else:
        ex = existing.groupBy("source", "rationale", "day").agg(F.min("id").alias("id"))
        found = req.join(ex, ["source", "rationale", "day"], "left")
    return found.select(F.coalesce("id", stable_id("source", "rationale", "day")).alias("id"),
                        "source", "rationale", "day", F.col("id").isNotNull().alias("existing"))


def register_files(cat: Catalog, candidates: DataFrame, storage: int = 1, small_batch: bool = False) -> DataFrame:
    """Get or create catalog files by (storage, full_path), case-sensitive.

    ``candidates`` has full_path and filename. Output: one row per distinct path with the catalog
    id when the file exists (``existing`` true), else a new id that is the same on every run.
    """
    cand = candidates.groupBy("full_path").agg(F.min("filename").alias("filename"))
    files = cat.file.where(F.col("storage") == storage)
    if small_batch:
        files = restrict_to(files, candidates, ["full_path"], small=True)
    ex = files.groupBy("full_path").agg(F.min("id").alias("_id"))
    return (cand.join(ex, "full_path", "left")
            .select("full_path", "filename", F.col("_id").isNotNull().alias("existing"),
                    F.coalesce("_id", stable_id(F.lit(int(storage)), F.col("full_path"))).alias("id")))


def new_file_rows(registered: DataFrame, note_id: Column, now: Column, storage: int = 1) -> DataFrame:
    """Catalog file rows for the registered files that did not exist, stamped with the run time."""
    return (registered.where(~F.col("existing"))
            .select("id", "filename", "full_path", now.alias("ts_created"), now.alias("ts_touched"),
                    F.lit(int(storage)).cast("bigint").alias("storage"), note_id.cast("bigint").alias("note_id")))


def register_samples(cat: Catalog, flowcells: DataFrame, lims_sample: DataFrame, lims_study: DataFrame) -> DataFrame:
    """LIMS samples seen in flowcell rows that the catalog lacks (by LIMS sample id tag).

    The study is that of the most recently updated flowcell row (ties: largest flowcell id),
    NULL when that study is missing. A grouped ``max`` of a struct picks it in one pass.
    """
    known = cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID).select(F.col("value").alias("id_sample_lims"))
    fc = (flowcells.select("id_iseq_flowcell_tmp", "id_sample_tmp", "id_study_tmp", "last_updated")
          .join(lims_sample.select("id_sample_tmp", "id_sample_lims"), "id_sample_tmp", "inner")
          .where(F.col("id_sample_lims").isNotNull())
          .join(known, "id_sample_lims", "left_anti"))
    latest = fc.groupBy("id_sample_lims").agg(
        F.max(F.struct("last_updated", "id_iseq_flowcell_tmp", "id_study_tmp")).alias("m"))
    return (latest.select("id_sample_lims", F.col("m.id_study_tmp").alias("id_study_tmp"))
            .join(lims_study.select("id_study_tmp", "id_study_lims"), "id_study_tmp", "left")
            .select("id_sample_lims", "id_study_lims"))


def new_sample_rows(new_samples: DataFrame, note_id: Column) -> tuple[DataFrame, DataFrame]:
    """Catalog sample rows and their LIMS sample and study tags for newly registered samples."""
    s = new_samples.withColumn("sample_id", stable_id(F.lit("sample"), F.col("id_sample_lims")))
    samples = s.select(F.col("sample_id").alias("id"), F.col("id_sample_lims").alias("name"),
                       note_id.cast("bigint").alias("note_id"))
    tags = (s.select("sample_id", F.lit(LIMS_SAMPLE_ID).cast("bigint").alias("tag_id"), F.col("id_sample_lims").alias("value"))
            .unionByName(s.where(F.col("id_study_lims").isNotNull())
                         .select("sample_id", F.lit(LIMS_STUDY_ID).cast("bigint").alias("tag_id"),
                                 F.col("id_study_lims").alias("value"))))
    return samples, tags


def add_tags(cat: Catalog, entity: str, rows: DataFrame, tag_ids: Optional[Sequence[int]] = None,
             small_batch: bool = False, entities: Optional[DataFrame] = None, per: Sequence[str] = ()) -> DataFrame:
    """Tag rows of the batch that the entity does not hold yet, compared on the normalised value.

    ``rows`` has ``<entity>_id``, tag_id and value. A differing value is added beside the old one;
    batch rows equal under the rule count once (smallest spelling kept); NULL values are skipped.
    Existing rows are untouched, so they keep their note. When the caller knows which tags the
    batch can hold, ``tag_ids`` restricts the existing rows read to those tags (pushed into the
    scan), so other tags, such as the large stored documents, are never read; batch rows of other
    tags are then compared with nothing. ``small_batch`` says the caller has checked the batch's
    size (``is_small``): the existing rows are then first narrowed to the batch's entities without
    a shuffle of the tag table (see ``restrict_to``). ``entities`` holds these ids if they are known; otherwise the
    batch is computed a second time to find them. With ``per``, batch rows count once for each value of these columns,
    which are returned as well.
    """
    id_col = f"{entity}_id"
    # Most values are their own normal form; only other spellings are shuffled beside it.
    spelt = F.when(F.col("value") != norm("value"), F.col("value"))
    batch = rows.where(F.col("value").isNotNull()).select(*per, id_col, "tag_id", norm("value").alias("_n"), spelt.alias("_spelt"))
    existing = cat.tag_table(entity)
    if tag_ids is not None:
        existing = existing.where(F.col("tag_id").isin([int(t) for t in tag_ids]))
    existing = existing.select(F.col("entity_id").alias(id_col), "tag_id", norm("value").alias("_n"))
    if small_batch:
        existing = restrict_to(existing, rows if entities is None else entities, [id_col], small=True)
    # Repeats are put together after the join, which has sorted the rows by the same key: grouping text sorts them as well.
    key = [id_col, "tag_id", "_n"]
    return (batch.join(existing, key, "left_anti").groupBy(*per, *key).agg(F.min(F.coalesce("_spelt", "_n")).alias("value"))
            .select(*per, id_col, "tag_id", "value"))


def tag_table_rows(new_rows: DataFrame, entity: str, note_id: Column) -> DataFrame:
    """Full tag-table rows (id, <entity>_id, tag_id, value, note_id) for rows to add."""
    id_col = f"{entity}_id"
    return new_rows.select(stable_id(F.lit(entity), F.col(id_col), F.col("tag_id"), F.col("value")).alias("id"),
                           F.col(id_col).cast("bigint").alias(id_col), F.col("tag_id").cast("bigint").alias("tag_id"),
                           "value", note_id.cast("bigint").alias("note_id"))


def link_samples_files(cat: Catalog, pairs: DataFrame, small_batch: bool = False, entities: Optional[DataFrame] = None) -> DataFrame:
    """Sample-file pairs not yet linked in the catalog, each once (``small_batch`` and ``entities``, here files: see ``add_tags``)."""
    links = cat.sample_file.select("sample_id", "file_id")
    if small_batch:
        links = restrict_to(links, pairs if entities is None else entities, ["file_id"], small=True)
    return pairs.select("sample_id", "file_id").distinct().join(links, ["sample_id", "file_id"], "left_anti")


def link_rows(new_links: DataFrame, note_id: Column) -> DataFrame:
    return new_links.select(stable_id(F.lit("link"), "sample_id", "file_id").alias("id"), "sample_id", "file_id",
                            note_id.cast("bigint").alias("note_id"))


def link_same_data(cat: Catalog, old: str = ".bam", new: str = ".cram", storage: int = 1) -> DataFrame:
    """Same-data relations: each BAM in the storage is the parent of the CRAM at the same path."""
    return same_data_pairs(cat.file, storage=storage, old=old, new=new)


def propagate_file_tags(cat: Catalog, tag_ids: Sequence[int]) -> DataFrame:
    """File tag values copied to the linked (existing) samples, insert-if-absent."""
    links = cat.sample_file.select("sample_id", "file_id").join(
        cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi")
    cand = (links.join(cat.file_tag.where(F.col("tag_id").isin(list(tag_ids)) & F.col("value").isNotNull())
                       .select("file_id", "tag_id", "value"), "file_id", "inner")
            .select("sample_id", "tag_id", "value").distinct())
    return add_tags(cat, "sample", cand)


def infer_file_type(cat: Catalog) -> DataFrame:
    """For files without a type tag, the text after the last dot of the name ('' without a dot)."""
    typed = cat.file_tag.where(F.col("tag_id") == FILE_TYPE).select(F.col("file_id").alias("id"))
    return cat.file.join(typed, "id", "left_anti").select(F.col("id").alias("file_id"), extension("filename").alias("value"))


def _after_edit(entity: str, id_col: str):
    """The step from one tag's rows, and those deleted so far, to the rows after one more edit."""

    def step(state: Column, e: Column) -> Column:
        said = lambda value: lambda r: F.coalesce(norm(r["value"]) == norm(value), F.lit(False))
        replaced = lambda r: e["action"].isin("update", "delete") & said(e["value"])(r)
        value = F.when(e["action"] == "update", e["new_value"]).when(e["action"] == "insert", e["value"])
        taken, kept = F.filter(state["rows"], replaced), F.filter(state["rows"], lambda r: ~replaced(r))
        # The row that takes the value: the updated one, else one deleted earlier with this value, else a new one.
        row_id = F.coalesce(F.get(taken["id"], F.lit(0)), F.get(F.filter(state["gone"], said(value))["id"], F.lit(0)),
                            stable_id(F.lit(entity), e[id_col], e["tag_id"], value, e["edited_at"]))
        adds = value.isNotNull() & ~F.exists(kept, said(value))
        row = F.struct(row_id.alias("id"), value.alias("value"), e["note_id"].alias("note_id"))
        return F.struct(F.when(adds, F.concat(kept, F.array(row))).otherwise(kept).alias("rows"),
                        F.concat(F.filter(taken, lambda r: ~adds | (r["id"] != row_id)),
                                 F.filter(state["gone"], lambda r: ~adds | (r["id"] != row_id))).alias("gone"))

    return step


def _edit_order(edits: DataFrame) -> list[str]:
    return ["edited_at"] + (["edit_id"] if "edit_id" in edits.columns else [])


def tag_edits(cat: Catalog, entity: str, edits: DataFrame) -> DataFrame:
    """What annotated manual edits change in a tag table, as a layer over it: only rows of the edited tags are read.

    The layer has the table's columns and ``shown``: rows that are false there disappear from the table, the others are
    new in it. An updated row gives both, under one id.

    ``edits`` rows: ``<entity>_id``, tag_id, value (the value edited), new_value (for updates), action ('insert',
    'update' or 'delete'), edited_at, note_id (the edit's provenance) and, for equal times, edit_id if there is one. The
    edits of one tag of an entity apply one after the other, so an edit can change or undo what an earlier one wrote.
    Deletes remove the row. An updated row keeps its id and takes the new value and the edit's note, unless another row
    already holds that value; then it goes. Inserts, and updates of a value that is not there, add their value if absent.
    A row whose value ends as it began is unchanged.
    """
    id_col = f"{entity}_id"
    key, row = [id_col, "tag_id"], "array<struct<id:bigint,value:string,note_id:bigint>>"
    known = edits.where(F.col("action").isin("insert", "update", "delete") & F.col(id_col).isNotNull() & F.col("tag_id").isNotNull())
    edited = known.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(*_edit_order(edits), "action", "new_value", "value", "note_id", id_col, "tag_id"))).alias("_edits"))
    table = cat.tag_table(entity).withColumnRenamed("entity_id", id_col)
    stored = (table.join(edited.select(key), key, "left_semi").groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("id", "value", "note_id"))).alias("_stored")))
    before = F.coalesce("_stored", F.array().cast(row))
    after = F.aggregate("_edits", F.struct(before.alias("rows"), F.array().cast(row).alias("gone")), _after_edit(entity, id_col))
    both = edited.join(stored, key, "left").select(*key, before.alias("_before"), after["rows"].alias("_after"))

    def only_in(one: str, other: str) -> Column:
        same = lambda r: lambda x: (x["id"] == r["id"]) & x["value"].eqNullSafe(r["value"])
        return F.filter(one, lambda r: ~F.exists(other, same(r)))

    mark = lambda rows, shown: F.transform(rows, lambda r: F.struct(r["id"].alias("id"), r["value"].alias("value"), r["note_id"].alias("note_id"), F.lit(shown).alias("shown")))
    changes = F.concat(mark(only_in("_before", "_after"), False), mark(only_in("_after", "_before"), True))
    return both.select(*key, F.inline(changes)).select(*table.columns, "shown")


def link_edits(cat: Catalog, edits: DataFrame) -> DataFrame:
    """What annotated manual edits change in the sample-file links, as a layer over them (see ``tag_edits``).

    ``edits`` rows: sample_id, file_id, action ('insert' or 'delete'), edited_at, note_id and perhaps edit_id. Per
    pair the latest edit wins; a delete removes the link, an insert adds it if absent.
    """
    pair = ["sample_id", "file_id"]
    last = (edits.groupBy(pair).agg(F.max(F.struct(*_edit_order(edits), "action", "note_id")).alias("e"))
            .select(*pair, "e.action", "e.note_id"))
    gone = cat.sample_file.join(last.where(F.col("action") == "delete").select(pair), pair, "left_semi")
    linked = restrict_to(cat.sample_file.select(pair), last, ["file_id"])
    added = last.where(F.col("action") == "insert").join(linked, pair, "left_anti")
    columns = cat.sample_file.columns
    return (gone.select(*columns, F.lit(False).alias("shown"))
            .unionByName(link_rows(added, F.col("note_id")).select(*columns, F.lit(True).alias("shown"))))


def with_edits(table: DataFrame, layer: DataFrame) -> DataFrame:
    """A table as a layer of edits leaves it. The table itself is scanned, not shuffled, while the layer is small."""
    hidden = layer.where(~F.col("shown")).select("id").distinct()
    return (table.join(hidden, "id", "left_anti").select(table.columns)
            .unionByName(layer.where("shown").select(table.columns)))


def apply_corrections(cat: Catalog, entity: str, edits: DataFrame) -> DataFrame:
    """The tag table after annotated manual edits, as a new snapshot (see ``tag_edits``; the input is not changed)."""
    return with_edits(getattr(cat, f"{entity}_tag"), tag_edits(cat, entity, edits))


# What the audit trail records of each table's rows: (table_subject, table_subject2, table_tag, value).
LOG_PROJECTIONS: Mapping[str, tuple] = {
    "file_tag": ("file_id", None, "tag_id", "value"),
    "sample_tag": ("sample_id", None, "tag_id", "value"),
    "catalog_sample": (None, None, None, "name"),
    "catalog_file": (None, None, "storage", "full_path"),
    "file_relation": ("parent", "child", "relation", None),
    "sample_file": ("sample_id", "file_id", None, None),
}


def _projection(df: DataFrame, table: str, prefix: str) -> DataFrame:
    subj, subj2, tag, value = LOG_PROJECTIONS[table]

    def c(name, typ):
        return (F.col(name).cast(typ) if name else (F.lit(0).cast(typ) if typ == "bigint" else F.lit(None).cast(typ)))

    return df.select(F.col("id").alias("table_id"),
                     c(subj, "bigint").alias(f"{prefix}subject"), c(subj2, "bigint").alias(f"{prefix}subject2"),
                     c(tag, "bigint").alias(f"{prefix}tag"), c(value, "string").alias(f"{prefix}value"),
                     F.lit(True).alias(f"{prefix}present"))


def change_log(before: DataFrame, after: DataFrame, table: str, user: str, now: Column) -> DataFrame:
    """One audit row per row inserted, updated or deleted between two snapshots of a table.

    Inserts and updates log the new row, deletes the old one; unchanged rows log nothing. One
    full outer join on the row id, with a presence marker on each side and null-safe comparisons
    of the logged fields, finds every change in a single shuffle of each snapshot.
    """
    j = _projection(before, table, "b_").join(_projection(after, table, "a_"), "table_id", "full_outer")
    cols = ("subject", "subject2", "tag", "value")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    action = (F.when(F.col("a_present").isNull(), F.lit("delete"))
              .when(F.col("b_present").isNull(), F.lit("insert"))
              .when(changed, F.lit("update")))

    def src(c: str) -> Column:
        return F.when(F.col("a_present").isNull(), F.col(f"b_{c}")).otherwise(F.col(f"a_{c}"))

    return (j.withColumn("action", action).where(F.col("action").isNotNull())
            .select(F.lit(table).alias("table_name"), "table_id",
                    src("subject").alias("table_subject"), src("subject2").alias("table_subject2"),
                    src("tag").alias("table_tag"), "action", src("value").alias("value"),
                    now.alias("edit_date"), F.lit(user).alias("edit_user")))


def change_log_of_edits(layer: DataFrame, table: str, user: str, now: Column) -> DataFrame:
    """The audit rows of a layer of edits (see ``change_log``), from its own rows alone."""
    return change_log(layer.where(~F.col("shown")), layer.where("shown"), table, user, now)


def apply_link_corrections(cat: Catalog, edits: DataFrame) -> DataFrame:
    """The sample-file links after annotated manual edits, as a new snapshot (see ``link_edits``)."""
    return with_edits(cat.sample_file, link_edits(cat, edits))


def resolve_by_precedence(cat: Catalog, entity: str, ranks: Mapping[int, int]) -> DataFrame:
    """Per (entity, tag), the rows written under the best-ranked provenance note.

    ``ranks`` maps note ids to ranks (1 best); other notes rank last, equal to each other. The
    best rank per group is a grouped ``min`` (combined map-side), joined back on the group.
    """
    id_col = f"{entity}_id"
    worst = (max(ranks.values()) + 1) if ranks else 1
    rank = F.lit(worst)
    for note_id, r in sorted(ranks.items(), key=lambda kv: kv[1], reverse=True):
        rank = F.when(F.col("note_id") == int(note_id), F.lit(int(r))).otherwise(rank)
    rows = cat.tag_table(entity).withColumnRenamed("entity_id", id_col).withColumn("_rank", rank)
    best = rows.groupBy(id_col, "tag_id").agg(F.min("_rank").alias("_rank"))
    return rows.join(best, [id_col, "tag_id", "_rank"], "left_semi").drop("_rank")

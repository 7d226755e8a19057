"""Views and projections of the tag tables.

Tags are rows, so a "column" of an entity is an aggregate over its tag rows. Every view here
reads ``file_tag`` or ``sample_tag`` filtered on literal tag ids, so the scan only touches the
tags it needs, and computes all requested columns in one grouped pass.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.values import as_int
from tagcatalog.model import SIZE, TOTAL_READS, Catalog


# Largest table that is sent whole to every task as the small side of a join.
DICTIONARY_ROW_LIMIT = 100_000


def dictionary(df: DataFrame, max_rows: int = DICTIONARY_ROW_LIMIT) -> DataFrame:
    """Mark a dictionary-sized table (tags, mappings, block lists) for broadcast, after checking its size.

    Such tables have one row per attribute, not per file. The check reads at most ``max_rows + 1``
    rows; a larger table is returned unmarked and Spark chooses the join strategy itself.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def is_small(df: DataFrame, max_rows: int = DICTIONARY_ROW_LIMIT) -> bool:
    """Whether a frame has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def restrict_to(big: DataFrame, keys: DataFrame, on: Sequence[str], small: Optional[bool] = None) -> DataFrame:
    """Rows of a large table whose key occurs among a small set of keys, found without shuffling the table.

    When the key set is small (``small``, or checked here with ``is_small`` when not given) its
    distinct keys are broadcast into a semi join, so a daily delta is matched against a whole
    catalog table by a scan and a hash probe. A larger key set returns the table unchanged: the
    caller's own join on the same key then does the work, with the same result either way.
    """
    if small is None:
        small = is_small(keys)
    if small:
        return big.join(F.broadcast(keys.select(*on).distinct()), list(on), "left_semi")
    return big


def tag_rows(cat: Catalog, entity: str, tag_ids: Optional[Sequence[int]] = None) -> DataFrame:
    """The entity's tag rows (entity_id, tag_id, value, ...), optionally for some tag ids only."""
    t = cat.tag_table(entity)
    if tag_ids is not None:
        t = t.where(F.col("tag_id").isin([int(x) for x in tag_ids]))
    return t


def smallest(tag_id: int, value: Column | str = "value") -> Column:
    """Aggregate: the smallest non-NULL value of one tag within a group of tag rows."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min(F.when(F.col("tag_id") == tag_id, v))


def has_value(tag_id: int, predicate: Column) -> Column:
    """Aggregate: whether any row of the tag satisfies the predicate (NULL counts as false)."""
    return F.coalesce(F.bool_or((F.col("tag_id") == tag_id) & F.coalesce(predicate, F.lit(False))), F.lit(False))


def tag_view(cat: Catalog, entity: str = "file") -> DataFrame:
    """Tag rows with the tag's name and type (and note, when the catalog has notes).

    Rows whose entity or tag is missing drop out; a missing note does not.
    """
    id_col = f"{entity}_id"
    tags = dictionary(cat.tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"),
                                      F.col("type").alias("tag_type")))
    rows = (cat.tag_table(entity)
            .join(cat.entity_table(entity).select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
            .join(tags, "tag_id", "inner"))
    out = rows.select("id", F.col("entity_id").alias(id_col), "tag_id", "tag_name", "tag_type", "value", "note_id")
    if cat.note is not None:
        notes = dictionary(cat.note.select(F.col("id").alias("note_id"), "source", "rationale", "day"))
        out = out.join(notes, "note_id", "left")
    return out


def sample_file_view(cat: Catalog, with_size: bool = True) -> DataFrame:
    """Links whose sample and file both exist, with path, name and (optionally) the file size.

    The size is the smallest integer value of the file's size tag, NULL when none is an integer.
    """
    links = (cat.sample_file.select(F.col("id").alias("link_id"), "sample_id", "file_id")
             .join(cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi")
             .join(cat.file.select(F.col("id").alias("file_id"), "full_path", "filename"), "file_id", "inner"))
    if not with_size:
        return links.select("link_id", "sample_id", "file_id", "full_path", "filename")
    sizes = (tag_rows(cat, "file", [SIZE]).groupBy("entity_id")
             .agg(F.min(as_int("value")).alias("size"))
             .withColumnRenamed("entity_id", "file_id"))
    return (links.join(sizes, "file_id", "left")
            .select("link_id", "sample_id", "file_id", "full_path", "filename", "size"))


def tag_values(cat: Catalog, entity: str, columns: Mapping[str, int], keep_untagged: bool = True) -> DataFrame:
    """One column per requested tag holding its smallest value, NULL when absent.

    All columns come from one ``groupBy`` over the tag rows, whatever their number. With
    ``keep_untagged`` every entity of the entity table appears, tagged or not.
    """
    id_col = f"{entity}_id"
    aggs = [smallest(tid).alias(name) for name, tid in columns.items()]
    vals = tag_rows(cat, entity, list(set(columns.values()))).groupBy("entity_id").agg(*aggs)
    vals = vals.withColumnRenamed("entity_id", id_col)
    if not keep_untagged:
        return vals
    ents = cat.entity_table(entity).select(F.col("id").alias(id_col))
    return ents.join(vals, id_col, "left").select(id_col, *columns.keys())


def tag_coalesce(cat: Catalog, entity: str, tags: Sequence[int], name: str = "code") -> DataFrame:
    """The value of the first tag present in a priority list, and which tag supplied it."""
    id_col = f"{entity}_id"
    cols = {f"t{t}": t for t in tags}
    vals = tag_values(cat, entity, cols)
    value = F.coalesce(*[F.col(c) for c in cols])
    source = F.coalesce(*[F.when(F.col(f"t{t}").isNotNull(), F.lit(int(t))) for t in tags])
    return vals.select(id_col, value.alias(name), source.cast("bigint").alias("source"))


def files_with_reads(cat: Catalog) -> DataFrame:
    """Each distinct read count of each catalog file, with the count as a number (NULL if not an integer)."""
    reads = tag_rows(cat, "file", [TOTAL_READS]).select(F.col("entity_id").alias("file_id"), "value").distinct()
    return (cat.file.select(F.col("id").alias("file_id"), "full_path")
            .join(reads, "file_id", "inner")
            .select("file_id", "full_path", "value", as_int("value").alias("reads")))


def pivot_tags(cat: Catalog, entity: str, separator: str = "|") -> DataFrame:
    """One row per entity, one column per pivoted tag in use; several values joined in sorted order.

    The set of tags in use is read from the data (it is bounded by the dictionary), then every
    column is one conditional ``listagg`` in a single grouped pass. Files also get ``full_path``;
    untagged entities remain with NULL columns.
    """
    id_col = f"{entity}_id"
    rows = cat.tag_table(entity)
    in_use = rows.select("tag_id").distinct()
    pivoted = (cat.tags.where(F.col("use_for_pivot"))
               .join(in_use.withColumnRenamed("tag_id", "id"), "id", "left_semi")
               .select("id", "name").orderBy("id").collect())
    aggs = [
        F.expr(f"listagg(CASE WHEN tag_id = {int(r['id'])} THEN value END, '{separator}') "
               f"WITHIN GROUP (ORDER BY value)").alias(r["name"])
        for r in pivoted
    ]
    ents = cat.entity_table(entity)
    base = ents.select(F.col("id").alias(id_col), "full_path") if entity == "file" else ents.select(F.col("id").alias(id_col))
    if not aggs:
        return base
    vals = (rows.where(F.col("tag_id").isin([int(r["id"]) for r in pivoted]))
            .groupBy("entity_id").agg(*aggs).withColumnRenamed("entity_id", id_col))
    return base.join(vals, id_col, "left")

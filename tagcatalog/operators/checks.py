"""Catalog checks and reconciliation against sources.

Checks report; they never fail a job. Each is one plan over the whole tables: duplicate and
dangling keys are grouped counts and anti joins, never driver-side loops.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.values import norm
from tagcatalog.model import LIMS_SAMPLE_ID, SAMPLE_CODE, TAXON, Catalog
from tagcatalog.operators.views import dictionary, restrict_to
from tagcatalog.session import shared_dir


def orphan_files(cat: Catalog) -> DataFrame:
    """Files linked to no sample."""
    return (cat.file.select(F.col("id").alias("file_id"), "full_path")
            .join(cat.sample_file.select("file_id"), "file_id", "left_anti"))


def orphan_samples(cat: Catalog) -> DataFrame:
    """Samples linked to no file; a link to a missing file still counts as a link."""
    return (cat.sample.select(F.col("id").alias("sample_id"), "name")
            .join(cat.sample_file.select("sample_id"), "sample_id", "left_anti"))


def multi_sample_files(cat: Catalog) -> DataFrame:
    """Files linked to more than one distinct sample, with that number."""
    return (cat.sample_file.groupBy("file_id").agg(F.count_distinct("sample_id").alias("samples"))
            .where(F.col("samples") > 1))


def _bounds(cat: Catalog, entity: str) -> DataFrame:
    lo, hi = f"min_{entity}", f"max_{entity}"
    return (cat.tags.select(F.col("id").alias("tag_id"), F.col(lo).alias("lo"), F.col(hi).alias("hi"))
            .where(F.col("lo").isNotNull() | F.col("hi").isNotNull()))


def tag_cardinality_violations(cat: Catalog, entity: str) -> DataFrame:
    """Entities whose number of rows of a bounded tag is below its minimum or above its maximum.

    Counts come from one ``groupBy(entity, tag)``. An existing entity with no rows of a tag whose
    minimum is at least 1 is reported with count 0; those candidates are generated per entity from
    the (dictionary-sized) list of such tags, not by a cross join.
    """
    bounds = dictionary(_bounds(cat, entity))
    counts = (cat.tag_table(entity).join(bounds.select("tag_id"), "tag_id", "left_semi")
              .groupBy("entity_id", "tag_id").agg(F.count(F.lit(1)).alias("count")))
    over_under = (counts.join(bounds, "tag_id", "inner")
                  .where((F.col("hi").isNotNull() & (F.col("count") > F.col("hi")))
                         | (F.col("lo").isNotNull() & (F.col("count") < F.col("lo"))))
                  .select("entity_id", "tag_id", "count",
                          F.when(F.col("hi").isNotNull() & (F.col("count") > F.col("hi")), F.lit("max"))
                          .otherwise(F.lit("min")).alias("bound")))
    min_tags = [int(r["tag_id"]) for r in _bounds(cat, entity).where(F.col("lo") >= 1).select("tag_id").collect()]
    out = over_under
    if min_tags:
        present = counts.select("entity_id", "tag_id")
        zero = (cat.entity_table(entity)
                .select(F.col("id").alias("entity_id"), F.explode(F.array(*[F.lit(t).cast("bigint") for t in min_tags])).alias("tag_id"))
                .join(present, ["entity_id", "tag_id"], "left_anti")
                .select("entity_id", "tag_id", F.lit(0).cast("bigint").alias("count"), F.lit("min").alias("bound")))
        out = out.unionByName(zero)
    return out.select(F.lit(entity).alias("entity"), "entity_id", "tag_id", "count", "bound")


def sanity_report(cat: Catalog) -> DataFrame:
    """One row per check with its violation count: orphans, then every bounded (entity, tag).

    Bounded checks with no violation appear with zero, so the report's shape is stable.
    """
    parts = [
        orphan_files(cat).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("orphan_files").alias("check"), "violations"),
        orphan_samples(cat).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("orphan_samples").alias("check"), "violations"),
    ]
    for entity in ("file", "sample"):
        checks = _bounds(cat, entity).select("tag_id")
        found = (tag_cardinality_violations(cat, entity).groupBy("tag_id")
                 .agg(F.count_distinct("entity_id").alias("violations")))
        parts.append(dictionary(checks).join(found, "tag_id", "left")
                     .select(F.concat(F.lit(entity + ":"), F.col("tag_id").cast("string")).alias("check"),
                             F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identifier_mismatches(cat: Catalog, curated: DataFrame, suffix: str = "X", path_col: str = "full_path",
                          code_col: str = "curated_code") -> DataFrame:
    """Paths whose curated sample code is none of the catalog's codes for the path, with or without ``suffix``.

    The catalog's codes are the sample codes (tag 3561) of all samples linked to the path's file, so a file of two
    samples agrees if one of them does. A path without a code on either side is not reported.
    """
    codes = (cat.file.select(F.col("id").alias("file_id"), F.col("full_path").alias(path_col))
             .join(cat.sample_file.select("file_id", "sample_id"), "file_id", "inner")
             .join(cat.sample_tag.where(F.col("tag_id") == SAMPLE_CODE)
                   .select("sample_id", F.col("value").alias("catalog_code")), "sample_id", "inner"))
    known, code = F.col("catalog_code"), F.col(code_col)
    return (curated.where(code.isNotNull()).select(path_col, code_col).join(codes.where(known.isNotNull()), path_col, "inner")
            .groupBy(path_col, code_col)
            .agg(F.bool_or((code == known) | (code == F.concat(known, F.lit(suffix)))).alias("agrees"),
                 F.expr("listagg(DISTINCT catalog_code, ',') WITHIN GROUP (ORDER BY catalog_code)").alias("catalog_codes"))
            .where(~F.col("agrees")).drop("agrees"))


def duplicate_rows(df: DataFrame, key: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Every row whose key occurs more than once, NULL key parts counted as equal, with the key's row count.

    The counts are a grouped aggregate (combined map-side) joined back on the key; a hot key is
    split by adaptive skew-join handling rather than landing whole in one window partition.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    c = counts.select(*[F.col(k).alias(f"_k_{k}") for k in key], count_col)
    cond = [df[k].eqNullSafe(c[f"_k_{k}"]) for k in key]
    return df.join(c, cond, "inner").drop(*[f"_k_{k}" for k in key])


def manifest_diff(left: DataFrame, right: DataFrame, key: Sequence[str], left_label: str = "left_only",
                  right_label: str = "right_only") -> DataFrame:
    """Rows whose key is on only one side, labelled by side; repeated rows are kept."""
    lk = left.select(*key)
    rk = right.select(*key)
    lo = lk.join(rk.distinct(), list(key), "left_anti").select(F.lit(left_label).alias("side"), *key)
    ro = rk.join(lk.distinct(), list(key), "left_anti").select(F.lit(right_label).alias("side"), *key)
    return lo.unionByName(ro)


def column_agreement(left: DataFrame, right: DataFrame, key: str, pairs: Mapping[str, tuple]) -> DataFrame:
    """For keys on both sides, how many rows agree in each column pair (exact; NULL never agrees).

    ``pairs`` maps an output label to (left column, right column). One aggregate computes every pair.
    """
    j = left.join(right, key, "inner")
    aggs = [F.count(F.lit(1)).alias("shared")]
    aggs += [F.count_if(F.coalesce(F.col(l) == F.col(r), F.lit(False))).alias(f"agree_{i}")
             for i, (l, r) in enumerate(pairs.values())]
    totals = j.agg(*aggs)
    rows = [F.struct(F.lit(label).alias("attribute"), F.col("shared").alias("shared"),
                     F.col(f"agree_{i}").alias("agree")) for i, label in enumerate(pairs)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.attribute", "r.shared", "r.agree")


def constraint_violations(cat: Catalog) -> DataFrame:
    """Duplicate natural keys and dangling references, one row per (check, offending row id)."""

    def dup(df: DataFrame, name: str, key: Sequence) -> DataFrame:
        keyed = df.select(F.col("id").alias("row_id"), *[k.alias(f"_k{i}") if isinstance(k, Column) else F.col(k).alias(f"_k{i}")
                                                        for i, k in enumerate(key)])
        ks = [f"_k{i}" for i in range(len(key))]
        return duplicate_rows(keyed, ks, "_n").select(F.lit(name).alias("check"), "row_id")

    def dup_text(df: DataFrame, name: str, ids: Sequence[str], text: Column) -> DataFrame:
        # Tag values can be whole documents. Group a 64-bit hash of the value first (small rows to
        # shuffle); only rows whose hashed key repeats are then compared on the text itself. Equal
        # text always hashes equal, so no duplicate is missed.
        keyed = df.select(F.col("id").alias("row_id"), *[F.col(c).alias(f"_k{i}") for i, c in enumerate(ids)],
                          text.alias("_t")).withColumn("_h", F.xxhash64("_t"))
        ks = [f"_k{i}" for i in range(len(ids))]
        # They are few, and stored, because both the size check and the join read them.
        shared_dir(df.sparkSession)
        suspects = keyed.groupBy(*ks, "_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).checkpoint()
        narrowed = restrict_to(keyed, suspects, ks + ["_h"])
        return duplicate_rows(narrowed.drop("_h"), ks + ["_t"], "_n").select(F.lit(name).alias("check"), "row_id")

    def dangling(df: DataFrame, name: str, col: str, target: DataFrame) -> DataFrame:
        return (df.select(F.col("id").alias("row_id"), F.col(col).alias("_ref"))
                .join(target.select(F.col("id").alias("_ref")), "_ref", "left_anti")
                .select(F.lit(name).alias("check"), "row_id"))

    parts = [
        dup(cat.file, "duplicate_file_path", ["storage", "full_path"]),
        dup_text(cat.file_tag, "duplicate_file_tag", ["file_id", "tag_id"], norm("value")),
        dup_text(cat.sample_tag, "duplicate_sample_tag", ["sample_id", "tag_id"], norm("value")),
        dup(cat.sample_file, "duplicate_link", ["sample_id", "file_id"]),
        dangling(cat.sample_file, "dangling_link_file", "file_id", cat.file),
        dangling(cat.sample_file, "dangling_link_sample", "sample_id", cat.sample),
        dangling(cat.file_tag, "dangling_file_tag_file", "file_id", cat.file),
        dangling(cat.sample_tag, "dangling_sample_tag_sample", "sample_id", cat.sample),
        dangling(cat.file_tag, "unknown_file_tag", "tag_id", cat.tags),
        dangling(cat.sample_tag, "unknown_sample_tag", "tag_id", cat.tags),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def id_collisions(cat: Catalog) -> DataFrame:
    """Row ids that several rows of one catalog table share: ``table_name``, ``row_id``, ``rows``.

    New ids are hashes of natural keys, so two keys can in principle get the same one.
    """
    tables = {"catalog_file": cat.file, "catalog_sample": cat.sample, "file_tag": cat.file_tag, "sample_tag": cat.sample_tag,
              "sample_file": cat.sample_file}
    found = [df.groupBy(F.lit(name).alias("table_name"), F.col("id").alias("row_id")).agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > 1) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, found)


def taxon_disagreements(cat: Catalog, lims_sample: DataFrame) -> DataFrame:
    """Catalog samples whose LIMS sample's taxon is not among the sample's own taxon values.

    Each catalog sample is matched to LIMS samples through its LIMS sample id tag; a LIMS taxon
    (as decimal text) that the sample does not hold as a taxon tag, including when it holds none,
    is reported with the sample's taxa sorted and joined with ','. One grouped pass collects
    each sample's few taxa, so no tag row is joined to another.
    """
    taxa = (cat.sample_tag.where(F.col("tag_id") == TAXON).groupBy("sample_id")
            .agg(F.collect_set("value").alias("_vals"),
                 F.expr("listagg(DISTINCT value, ',') WITHIN GROUP (ORDER BY value)").alias("catalog_taxa")))
    ids = (cat.sample_tag.where(F.col("tag_id") == LIMS_SAMPLE_ID)
           .join(cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi")
           .select("sample_id", F.col("value").alias("id_sample_lims")))
    lims = (lims_sample.where(F.col("taxon_id").isNotNull())
            .select("id_sample_lims", F.col("taxon_id").cast("string").alias("lims_taxon")))
    return (ids.join(lims, "id_sample_lims", "inner").distinct()
            .join(taxa, "sample_id", "left")
            .where(~F.coalesce(F.array_contains("_vals", F.col("lims_taxon")), F.lit(False)))
            .select("sample_id", "id_sample_lims", "lims_taxon", "catalog_taxa"))

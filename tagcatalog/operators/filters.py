"""Filters and traversals over entities by their tags.

A filter on tags is a *tag test*: a tag id and a predicate on one value. An entity passes
``with_tag`` when any value of the tag satisfies the test and ``without_tag`` when none does, so
filters always see every value of a multi-valued tag. The same tests can be folded into one
grouped pass (``tag_flags``), which is how the manifests evaluate many filters with one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcatalog.functions.naming import path_has_any
from tagcatalog.functions.values import as_number, norm
from tagcatalog.model import (
    LIBRARY_TYPE, MANUAL_QC, R_AND_D, SAME_DATA, SIZE, SKIP_IN_RELEASE, TOTAL_READS, USE_IN_RELEASE, Catalog,
)
from tagcatalog.operators.views import has_value, tag_rows


@dataclass(frozen=True)
class TagTest:
    """A predicate on one value of one tag; ``predicate`` is written over the column ``value``."""

    tag_id: int
    predicate: Column

    def rows(self, cat: Catalog, entity: str) -> DataFrame:
        return tag_rows(cat, entity, [self.tag_id]).where(self.predicate)

    def flag(self) -> Column:
        return has_value(self.tag_id, self.predicate)


def equals_text(tag_id: int, values: Iterable[str]) -> TagTest:
    """Exact text membership."""
    return TagTest(tag_id, F.col("value").isin(list(values)))


def equals_normalised(tag_id: int, values: Iterable[str]) -> TagTest:
    """Equality ignoring case and trailing spaces."""
    return TagTest(tag_id, norm("value").isin([v.lower().rstrip(" ") for v in values]))


def equals_trimmed(tag_id: int, values: Iterable[str]) -> TagTest:
    """Equality after removing trailing spaces; case kept."""
    return TagTest(tag_id, F.rtrim(F.col("value")).isin(list(values)))


def equals_number(tag_id: int, number: float) -> TagTest:
    """Numeric equality of the text; text that is not a number never matches."""
    return TagTest(tag_id, as_number("value") == F.lit(float(number)))


def any_value(tag_id: int) -> TagTest:
    return TagTest(tag_id, F.lit(True))


def _entities(df: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.col("entity_id").alias(key)).distinct()


def with_tag(df: DataFrame, cat: Catalog, entity: str, test: TagTest, key: Optional[str] = None) -> DataFrame:
    """Rows of ``df`` whose entity has a value of the tag satisfying the test (a semi join)."""
    key = key or f"{entity}_id"
    rows = test.rows(cat, entity).select(F.col("entity_id").alias(key))
    return df.join(rows, key, "left_semi")


def with_tag_in(df: DataFrame, cat: Catalog, entity: str, tag_id: int, values, key: Optional[str] = None) -> DataFrame:
    """``with_tag`` for a list of exact values, or a one-column DataFrame of them."""
    key = key or f"{entity}_id"
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[0]).alias("value")).distinct()
        rows = (tag_rows(cat, entity, [tag_id]).join(wanted, "value", "left_semi")
                .select(F.col("entity_id").alias(key)))
        return df.join(rows, key, "left_semi")
    return with_tag(df, cat, entity, equals_text(tag_id, values), key)


def without_tag(df: DataFrame, cat: Catalog, entity: str, tests: Sequence[TagTest], key: Optional[str] = None) -> DataFrame:
    """Rows of ``df`` whose entity has no value satisfying any of the tests (an anti join).

    Entities without the tag pass.
    """
    key = key or f"{entity}_id"
    blocked = None
    for t in tests:
        r = t.rows(cat, entity).select(F.col("entity_id").alias(key))
        blocked = r if blocked is None else blocked.unionByName(r)
    if blocked is None:
        return df
    return df.join(blocked, key, "left_anti")


def tag_flags(cat: Catalog, entity: str, tests: Mapping[str, TagTest], values: Optional[Mapping[str, Column]] = None,
              extra_tags: Sequence[int] = ()) -> DataFrame:
    """One grouped pass over the tag rows giving a boolean column per test and any value aggregates.

    Only the tags the tests and aggregates touch are scanned. Entities without any such tag are
    absent; callers left-join and treat a missing flag as false.
    """
    values = dict(values or {})
    tag_ids = sorted({t.tag_id for t in tests.values()} | set(extra_tags))
    aggs = [t.flag().alias(name) for name, t in tests.items()] + [c.alias(n) for n, c in values.items()]
    return tag_rows(cat, entity, tag_ids).groupBy(F.col("entity_id").alias(f"{entity}_id")).agg(*aggs)


# Library types, numeric flags and read/size values that keep a file out of a release.
BLOCKED_LIBRARY_TYPES = ("GBS",)


def blocked_file_tests() -> dict:
    """The blocked kinds of file: GBS libraries, R&D runs, zero reads (without_tag's defaults)."""
    return {
        "gbs": equals_normalised(LIBRARY_TYPE, BLOCKED_LIBRARY_TYPES),
        "r_and_d": equals_number(R_AND_D, 1),
        "reads_zero": equals_number(TOTAL_READS, 0),
    }


def size_zero_test() -> TagTest:
    return equals_number(SIZE, 0)


def release_tests(release: str) -> dict:
    """Flags behind the release gate: marked for the release, failed QC, skipped for the release."""
    return {
        "marked": equals_trimmed(USE_IN_RELEASE, [release]),
        "qc_failed": equals_trimmed(MANUAL_QC, ["0"]),
        "skipped": equals_trimmed(SKIP_IN_RELEASE, [release]),
    }


def release_gate_passes(marked: Column, qc_failed: Column, skipped: Column) -> Column:
    """A file enters the release if it is marked for it, or has neither failed QC nor a skip mark."""
    m, q, s = (F.coalesce(c, F.lit(False)) for c in (marked, qc_failed, skipped))
    return m | (~q & ~s)


def release_gate(df: DataFrame, cat: Catalog, release: str, key: str = "file_id") -> DataFrame:
    """Files allowed into a release; missing QC passes and the release mark overrides the other two tests."""
    flags = tag_flags(cat, "file", release_tests(release)).withColumnRenamed("file_id", key)
    return (df.join(flags, key, "left")
            .where(release_gate_passes(F.col("marked"), F.col("qc_failed"), F.col("skipped")))
            .drop("marked", "qc_failed", "skipped"))


def exclude_paths(df: DataFrame, fragments: Sequence[str], path: str = "full_path", ignore_case: bool = True) -> DataFrame:
    """Rows whose path contains none of the literal fragments."""
    return df.where(~path_has_any(path, fragments, ignore_case))


def same_data_pairs(files: DataFrame, storage: int = 1, old: str = ".bam", new: str = ".cram",
                    relation: int = SAME_DATA) -> DataFrame:
    """Parent/child pairs of files holding the same data: the child's path is the parent's with
    every ``old`` replaced by ``new``, both in the given storage. An equi-join on the rewritten path.
    """
    f = files.where(F.col("storage") == storage)
    parents = (f.where(F.col("full_path").contains(old))
               .select(F.col("id").alias("parent"), F.replace(F.col("full_path"), F.lit(old), F.lit(new)).alias("p")))
    children = f.select(F.col("id").alias("child"), F.col("full_path").alias("p"))
    return parents.join(children, "p", "inner").select("parent", "child", F.lit(int(relation)).cast("bigint").alias("relation"))


def drop_superseded(df: DataFrame, cat: Catalog, key: str = "file_id", relation: int = SAME_DATA) -> DataFrame:
    """Rows whose file is not the parent of a same-data relation, so CRAM beats BAM.

    Uses the catalog's relation table when it has one, otherwise derives the pairs from paths.
    """
    if cat.file_relation is not None:
        parents = cat.file_relation.where(F.col("relation") == relation).select(F.col("parent").alias(key))
    else:
        parents = same_data_pairs(cat.file).select(F.col("parent").alias(key))
    return df.join(parents, key, "left_anti")


def exclude_studies(df: DataFrame, codes: Sequence[Optional[str]], names: Sequence[Optional[str]],
                    code_col: str = "study", name_col: str = "study_name") -> DataFrame:
    """Rows whose projected study code and name are not blocked; NULL entries block nothing and a
    NULL projection passes. Block lists are short parameter lists, applied as literal predicates."""
    codes = [c for c in codes if c is not None]
    names = [n for n in names if n is not None]
    cond = F.lit(True)
    if codes:
        cond = cond & ~F.coalesce(F.col(code_col).isin(codes), F.lit(False))
    if names:
        cond = cond & ~F.coalesce(F.col(name_col).isin(names), F.lit(False))
    return df.where(cond)


def exclude_studies_by_table(df: DataFrame, blocked: DataFrame, code_col: str = "study", name_col: str = "study_name",
                             blocked_code: str = "code", blocked_name: str = "name") -> DataFrame:
    """``exclude_studies`` with the block list as a DataFrame: two anti joins, NULL entries ignored."""
    codes = blocked.where(F.col(blocked_code).isNotNull()).select(F.col(blocked_code).alias(code_col)).distinct()
    names = blocked.where(F.col(blocked_name).isNotNull()).select(F.col(blocked_name).alias(name_col)).distinct()
    return df.join(codes, code_col, "left_anti").join(names, name_col, "left_anti")


def files_for_samples(cat: Catalog, samples: DataFrame) -> DataFrame:
    """The linked files (that exist) of a set of samples, with their paths."""
    return (cat.sample_file.select("sample_id", "file_id")
            .join(samples.select("sample_id").distinct(), "sample_id", "left_semi")
            .join(cat.file.select(F.col("id").alias("file_id"), "full_path"), "file_id", "inner")
            .select("sample_id", "file_id", "full_path")
            .distinct())


def samples_for_files(cat: Catalog, files: DataFrame) -> DataFrame:
    """The linked samples (that exist) of a set of files."""
    return (cat.sample_file.select("file_id", "sample_id")
            .join(files.select("file_id").distinct(), "file_id", "left_semi")
            .join(cat.sample.select(F.col("id").alias("sample_id")), "sample_id", "left_semi")
            .distinct())

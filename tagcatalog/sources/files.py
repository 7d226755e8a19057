"""Delimited inputs, key lists, manifest output and weekday snapshots."""

from __future__ import annotations

import datetime as dt
import re
from typing import Mapping, Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def read_source_table(spark: SparkSession, path_or_url: str, table: Optional[str] = None,
                      schema: Optional[T.StructType] = None, jdbc_options: Optional[Mapping[str, str]] = None) -> DataFrame:
    """Scan a catalog, LIMS or archive table.

    A Parquet extract is read with its explicit schema; a JDBC URL is read with Spark's JDBC
    source (pass ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` in
    ``jdbc_options`` to split the scan across tasks).
    """
    if path_or_url.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", path_or_url).option("dbtable", table)
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = path_or_url if table is None else f"{path_or_url.rstrip('/')}/{table}.parquet"
    return reader.parquet(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", header: bool = True) -> DataFrame:
    """Exception tables, study mappings and earlier manifests stored as delimited text."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep).option("escape", '"').csv(path)


def read_key_list(spark: SparkSession, path: str, column: str = "key") -> DataFrame:
    """The first tab-separated field of each line, blank lines skipped, each key once."""
    first = F.substring_index(F.col("value"), "\t", 1)
    return (spark.read.text(path).select(first.alias(column))
            .where(F.trim(F.col(column)) != "").distinct())


def manifest_lines(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """A manifest as sorted tab-separated lines (column ``line``), the header first and NULL as an empty field.

    Only fields that hold a tab, a quote or a line break are quoted. Rows are sorted by ``order``, NULL text like an
    empty one, then by the whole line. The sort is global and range-partitioned: no task holds the whole output.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    quoted = lambda c: F.concat(F.lit('"'), F.replace(text(c), F.lit('"'), F.lit('""')), F.lit('"'))
    fields = [F.when(text(c).rlike('[\t"\r\n]'), quoted(c)).otherwise(text(c)) for c in df.columns]
    keys = [text(c).alias(c) if df.schema[c].dataType == T.StringType() else F.col(c) for c in order]
    lines = df.select(F.lit(1).alias("part"), F.struct(*keys).alias("row_order"), F.concat_ws("\t", *fields).alias("line"))
    header = df.sparkSession.createDataFrame([("\t".join(df.columns),)], "line string").select(
        F.lit(0).alias("part"), F.lit(None).cast(lines.schema["row_order"].dataType).alias("row_order"), "line")
    return header.unionByName(lines).orderBy("part", "row_order", "line").select("line")


def numbered_lines(lines: DataFrame, path: str) -> DataFrame:
    """Sorted lines with their number from 1 (``line_no``, ``line``), stored under ``path``.

    Lines are numbered within their partition as they are written; only the partitions' sizes are added up.
    """
    lines.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), "line").write.parquet(path)
    stored = lines.sparkSession.read.schema("part int, at long, line string").parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return stored.join(F.broadcast(parts), "part").select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def write_manifest(df: DataFrame, path: str, order: Sequence[str], gzip: bool = False) -> None:
    """Write a manifest as text (see ``manifest_lines``); its part files joined in name order are the sorted manifest."""
    write_lines(manifest_lines(df, order), path, gzip)


def write_lines(lines: DataFrame, path: str, gzip: bool = False) -> None:
    lines.write.mode("overwrite").option("compression", "gzip" if gzip else "none").text(path)


def read_manifest(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a manifest written by ``write_manifest`` back, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = read_delimited(spark, path, schema, sep="\t", header=False)
    return rows.where(~F.forall(F.array(*(F.col(c).eqNullSafe(F.lit(c)) for c in columns)), lambda same: same))


def weekday_slot(day: dt.date) -> str:
    """The English weekday name of a day: one of seven rotating snapshot slots."""
    return WEEKDAYS[day.weekday()]


# Row count and an order-independent checksum (sums of the three parts of 64-bit row hashes) of a table, computed in one pass.
# Parts of 22 bits add up as plain longs, which is much faster than decimals and has room for 2^41 rows.
def _fingerprint(columns: Sequence[str]) -> list[Column]:
    part = lambda shift: F.shiftrightunsigned(F.xxhash64(*columns), shift).bitwiseAND(F.lit((1 << 22) - 1))
    return [F.count(F.lit(1)).alias("rows"), *(F.coalesce(F.sum(part(s)), F.lit(0)).alias(f"checksum_{s}") for s in (0, 22, 44))]


def _published(spark: SparkSession, folder: str) -> int:
    """The number of the last complete copy in a slot's folder, 0 if there is none."""
    try:
        files = spark.read.parquet(f"{folder}/published").inputFiles()
    except AnalysisException:
        return 0
    return max(int(re.search(r"/copy=([0-9]+)/", f)[1]) for f in files)


def snapshot_dir(spark: SparkSession, root: str, slot: str) -> str:
    """The folder that holds the last complete copy of a weekday slot, one ``<table>.parquet`` per table."""
    folder = f"{root.rstrip('/')}/{slot}"
    return f"{folder}/copy-{_published(spark, folder) % 2}"


def export_snapshot(tables: Mapping[str, DataFrame], root: str, day: dt.date,
                    partition_by: Optional[Mapping[str, str]] = None) -> DataFrame:
    """Copy every table into the weekday slot of ``day`` under ``root``, replacing that slot.

    A slot has room for two copies. The new one is written beside the last complete one, which stays readable, and takes
    its place in one step, once all tables are there (see ``snapshot_dir``, whose folder loads back as a catalog). So a
    failed run changes nothing. ``partition_by`` names a column per table to lay its copy out by (tag tables by
    ``tag_id``: a later filter on tag ids then skips whole directories, such as the large stored documents).
    Each copy is read back and compared by row count and checksum with what was read from its source; a copy that
    differs raises an error. Returns one row per table: its name, the slot and the rows copied.
    """
    slot = weekday_slot(day)
    spark = next(iter(tables.values())).sparkSession
    folder = f"{root.rstrip('/')}/{slot}"
    copy = _published(spark, folder) + 1
    rows = []
    for name, df in tables.items():
        target, source = f"{folder}/copy-{copy % 2}/{name}.parquet", Observation()
        writer = df.observe(source, *_fingerprint(df.columns)).write.mode("overwrite")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        writer.parquet(target)
        written = spark.read.schema(df.schema).parquet(target).agg(*_fingerprint(df.columns)).first().asDict()
        if source.get != written:
            raise RuntimeError(f"snapshot copy of {name} in {slot} differs from its source")
        rows.append((name, slot, int(written["rows"])))
    spark.range(1).write.parquet(f"{folder}/published/copy={copy}")
    return spark.createDataFrame(rows, "table_name string, slot string, rows bigint")

"""What the corpus operators share: reading texts, stages written to the shared folder, joins on crowded keys."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.session import run_dir

#: A key is crowded when it holds more than one row in this many; so there are fewer crowded keys than this.
CROWDED_SHARE = 1000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a missing text is empty. Other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below ``spark.checkpoint.dir`` and read again, so that a lost
    executor costs no recomputation of what came before."""
    path = os.path.join(run_dir(df.sparkSession, label), "part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SortedTable:
    """A table bucketed and sorted by one column, which later sessions open again under the same name.

    Its files lie in ``folder``, by default below the warehouse. Sessions without a lasting catalog forget the table, but
    not its files: opening it declares it anew over what is there.
    """

    def __init__(self, spark: SparkSession, name: str, columns: str, key: str, buckets: int, folder: str | None = None):
        self.spark, self.name, self.key, self.buckets = spark, name, key, buckets
        folder = (folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{folder}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        (rows.select(self.read().columns).write.format("parquet").mode("append")
         .bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.name))

    def forget(self) -> None:
        """Takes the table out of the catalog. Its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def join_by_key(rows: DataFrame, per_key: DataFrame, key: str, rows_per_key: Column, total: int) -> DataFrame:
    """Left join of ``rows`` with a table of one row a key, when single keys may hold a large part of the rows.

    ``rows_per_key`` counts the rows of a key. Keys with more than ``total / CROWDED_SHARE`` rows are fewer
    than ``CROWDED_SHARE``, so their side is broadcast and their rows stay where they are; all others are
    joined by a shuffle, in which no key is crowded any more.
    """
    crowded = rows_per_key > F.lit(max(1, total // CROWDED_SHARE))
    hot = F.broadcast(per_key.where(crowded))
    rest = rows.join(F.broadcast(per_key.where(crowded).select(key)), key, "left_anti")
    return (rows.join(hot, key, "inner").unionByName(
        rest.join(per_key.where(~crowded), key, "left").select(*rows.columns, *[c for c in per_key.columns if c != key]),
        allowMissingColumns=False))


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that stay. ``decisions`` has ``doc_id`` and ``kept`` for every row of ``docs``.

    A document goes when none of its rows is kept. Rows that repeat both ``doc_id`` and text count once; rows without a
    ``doc_id`` stay.
    """
    by_id = saved(decisions.where("doc_id is not null").groupBy("doc_id").agg(F.count_if("kept").alias("rows_kept")).where("rows_kept <> 1"), "decided")
    gone, repeated = (by_id.where(c).select("doc_id").hint("shuffle_hash") for c in ("rows_kept = 0", "rows_kept > 1"))
    stay = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return stay
    return (stay.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(stay.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))

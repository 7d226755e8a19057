"""Session helpers: a tuned SparkSession and the shared folder used to materialise stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tagcatalog",
                  partition_bytes: str = "128m") -> SparkSession:
    """A session with AQE, UTC time and no web UI.

    ``partitions`` is the number of shuffle partitions before adaptive coalescing; on a cluster set
    it to a few times the total cores, so that each reduce task holds about ``partition_bytes``
    even for the largest tag table. Adaptive execution then merges small partitions toward
    ``partition_bytes`` and splits skewed join partitions; file scans are split at the same size.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised stages and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder of its own, which is then registered as the
    checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    conf_dir = spark.conf.get(CHECKPOINT_KEY, None)
    current = spark.sparkContext.getCheckpointDir() if conf_dir is None else None
    if conf_dir:
        root = conf_dir
    elif current:
        root = current
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tagcatalog-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared folder for one run of a job."""
    root = shared_dir(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    return os.path.join(root, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of its own and read again, for results that are used more than once."""
    path = os.path.join(run_dir(df.sparkSession, label), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

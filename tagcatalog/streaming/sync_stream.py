"""The sync as a Structured Streaming job over listing fetches as they land.

Listing fetches arrive as Parquet files in a landing folder and are read as a stream with an explicit schema. The LIMS and
archive extracts and the catalog are static. The stream is one sync run spread over micro-batches:

* A start step, once per stream, fixes the run's note, its work set (flowcell rows and LIMS sample ids, from the catalog
  as it stood when the stream began) and adds new samples. Its results go to the store and a marker is written last, so a
  restart reuses them.
* The latest valid fetch of each sample is keyed state of the stream. A micro-batch gets the samples that its fetches
  touched, each with its latest fetch so far, whatever the order of arrival; it never reads past fetches again. It
  registers, links and tags their files. Invalid documents go to a quarantine table through a second, smaller query.
* The stages over the whole catalog run once, after the last batch: see ``finish_sync_stream``.

Every micro-batch writes only into folders named after its own batch id, with overwrite, and reads the other batches'
additions, so a replayed micro-batch rewrites the same rows and adds nothing. No event-time watermark is used: a fetch that
lands late is processed like any other, but an older fetch of a sample never replaces a newer one. Progress and state are
checkpointed; a stopped stream resumes where it stopped. For very many samples set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps the state outside the heap.
"""

from __future__ import annotations

from typing import NamedTuple, Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagcatalog.model import LISTING_SCHEMA, Sources
from tagcatalog.operators import enrich
from tagcatalog.operators.views import is_small
from tagcatalog.plans.store import CatalogStore
from tagcatalog.plans.sync import (
    REGISTERED_COLUMNS, SyncParams, SyncRun, WorkSet, catalog_stages, listing_stages, new_run_id, pending_stage,
    registered_files, start_stages, stored_listing,
)
from tagcatalog.sources import listing as lst


class SyncStream(NamedTuple):
    """The running queries: one registers files, the other keeps invalid documents."""

    files: StreamingQuery
    invalid: StreamingQuery

    def awaitTermination(self) -> None:
        self.files.awaitTermination()
        self.invalid.awaitTermination()


def _batch_run(stream_id: str, batch_id: int) -> str:
    return f"{stream_id}-1-{batch_id:09d}"


def _read_run(store: CatalogStore, name: str, run: str) -> Optional[DataFrame]:
    try:
        return store.spark.read.parquet(f"{store.root.rstrip('/')}/{name}/batch={run}")
    except AnalysisException:
        return None


def prepare_stream(spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams,
                   stream_id: str) -> tuple[WorkSet, int]:
    """The stream's work set and note id: computed and stored once, then read back on every restart."""
    run_id = f"{stream_id}-0-start"
    marker = _read_run(store, "stream_started", run_id)
    if marker is None:
        run = SyncRun(spark, store, src, params, run_id)
        work = start_stages(run)
        store.put("stream_flowcells", work.flowcells, run_id)
        started = spark.createDataFrame([(work.old_mark, int(run.note_id))], "old_mark string, note_id bigint")
        store.put("stream_started", started, run_id)
        work.flowcells.unpersist()
        marker = _read_run(store, "stream_started", run_id)
    row = marker.first()
    work = WorkSet(flowcells=_read_run(store, "stream_flowcells", run_id), samples=_read_run(store, "samples", run_id),
                   old_mark=row["old_mark"])
    return work, int(row["note_id"])


def process_latest(latest: DataFrame, batch_id: int, store: CatalogStore, src: Sources, params: SyncParams,
                   stream_id: str, work: WorkSet, note_id: int) -> None:
    """One micro-batch: the samples it touched, each with its latest valid fetch (see ``lst.latest_fetches``).

    Keeps these fetches, then registers, links and tags their files; idempotent per batch id.
    """
    run = SyncRun(latest.sparkSession, store, src, params, _batch_run(stream_id, batch_id))
    run.note_id = note_id
    wanted = latest.join(work.samples.select("id_sample_lims"), "id_sample_lims", "left_semi")
    kept = run.spark.read.parquet(store.put("stream_latest", wanted, run.run))
    listed = stored_listing(run, lst.files_of(kept), work.samples)
    fc_run = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    listing_stages(run, listed, fc_run, is_small(listed))
    pending_stage(run, work, listed, fc_run)


def start_sync_stream(spark: SparkSession, store: CatalogStore, src: Sources, landing: str, checkpoint: str,
                      params: SyncParams = SyncParams(), stream_id: str = "stream", max_bytes_per_trigger: int = 1 << 30,
                      available_now: bool = True, processing_time: Optional[str] = None) -> SyncStream:
    """Start the streaming sync over listing files landing in ``landing``; returns the running queries.

    With ``available_now`` they process every file present, in micro-batches of about ``max_bytes_per_trigger``, and
    stop; otherwise they trigger every ``processing_time``. Each micro-batch compares its files with the whole catalog,
    so their number follows the volume that landed, not the number of files that it is split into.
    """
    work, note_id = prepare_stream(spark, store, src, params, stream_id)

    def start(name: str, rows, mode: str, each_batch) -> StreamingQuery:
        fetches = spark.readStream.schema(LISTING_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(landing)
        writer = (rows(fetches).writeStream.queryName(f"{name}_{stream_id}").outputMode(mode).foreachBatch(each_batch)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def register(latest: DataFrame, batch_id: int) -> None:
        process_latest(latest, batch_id, store, src, params, stream_id, work, note_id)

    def quarantine(invalid: DataFrame, batch_id: int) -> None:
        store.put("quarantine", invalid, _batch_run(stream_id, batch_id))

    return SyncStream(start("sync", lst.latest_fetches, "update", register), start("invalid", lst.rejected_fetches, "append", quarantine))


def finish_sync_stream(spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams = SyncParams(),
                       stream_id: str = "stream") -> None:
    """The stages over the whole catalog (lane metrics, LIMS back-fills, accessions) and the mark, once the stream has stopped.

    A stream that never stops needs them as often as these tags are wanted. Repeating them adds nothing.
    """
    work, note_id = prepare_stream(spark, store, src, params, stream_id)
    run = SyncRun(spark, store, src, params, f"{stream_id}-2-{new_run_id()}")
    run.note_id = note_id
    catalog_stages(run, work)


def stream_registered(spark: SparkSession, store: CatalogStore, src: Sources, params: SyncParams = SyncParams(),
                      stream_id: str = "stream") -> DataFrame:
    """The files that the stream added to the catalog as it was before, judged by each sample's latest valid fetch.

    One row per (full_path, id_sample_lims), as the batch sync reports them. A file that only an earlier fetch listed
    stays in the catalog, but is not among them.
    """
    work, _ = prepare_stream(spark, store, src, params, stream_id)
    kept = store.read("stream_latest")
    if kept is None:
        return spark.createDataFrame([], "full_path string, id_sample_lims string, id_run bigint, position int, "
                                         "tag_index int, id_iseq_flowcell_tmp bigint")
    kept = kept.where(F.col("batch").startswith(f"{stream_id}-1-"))
    fetch = F.struct(*(c for c in kept.columns if c not in ("batch", "id_sample_lims")))
    latest = kept.groupBy("id_sample_lims").agg(F.max_by(fetch, "batch").alias("f")).select("id_sample_lims", "f.*")
    followed = latest.join(work.samples.where("followed"), "id_sample_lims", "left_semi")
    files = enrich.lanelet_keys(lst.files_of(followed)).where("admitted")
    fc_run = enrich.attach_run(src.lims_flowcell, src.lane_metrics)
    return registered_files(store.catalog(exclude=f"{stream_id}-"), files, fc_run, params.storage).select(*REGISTERED_COLUMNS)

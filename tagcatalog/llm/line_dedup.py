"""Lines that many documents repeat, such as menus and notices, are kept in one document only.

All lines are known by 128-bit digests. An index of those that repeat is sharded by digest: in each shard a minimal
perfect hash gives every digest a slot of its own in compact arrays, which hold its fingerprint, the number of documents
and the last document with it. Documents then probe these arrays with the digests of their lines, shard by shard; no
text of a line is ever shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, table, texts_of
from tagcatalog.llm.words import mix

SHORTEST, LEAST = 40, 5
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Lines of documents for each shard, on average, and most of them that one task probes at once.
SHARD_LINES, PROBES = 400_000, 1_000_000

_ROUND = 0x9E3779B97F4A7C15


def digests(text: str, shortest: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text, and the digest of each that has ``shortest`` characters (else None).

    White space around a line does not count, and A-Z count as a-z.
    """
    lines = text.encode().split(b"\n")
    keys = [line.strip(WHITE_SPACE).lower() for line in lines]
    enough = lambda key: len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest)
    return lines, [xxhash.xxh3_128_digest(key) if enough(key) else None for key in keys]


def _halves(found: Iterable[bytes]) -> np.ndarray:
    """Digests as rows of two numbers."""
    return np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)


def _lines_of(shortest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [set(digests(text, shortest)[1]) - {None} for text in batch.column("text").to_pylist()]
            halves = _halves(d for found in each for d in found)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(found) for found in each])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc_id", "high", "low"])

    return run


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(high.view(np.uint64) ^ mix(low.view(np.uint64) + np.uint64((level + 1) * _ROUND % 2**64))) % np.uint64(size)).astype(np.int64)


def _perfect_hash(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Levels of bits: a key belongs to the first level in which its slot is its own. Its place is the number of bits before it."""
    levels, left = [], np.arange(len(high))
    while len(left):
        at = _slots(high[left], low[left], len(levels), 2 * len(left))
        own = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(own)
        left = left[~own[at]]
    return levels


def _look_up(levels: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The place of each key; a key that the hash was not built for gets any place, or -1."""
    place, left, before = np.full(len(high), -1), np.arange(len(high)), 0
    for level, own in enumerate(levels):
        at = _slots(high[left], low[left], level, len(own))
        rank, hit = np.cumsum(own), own[at]
        place[left[hit]] = before + rank[at[hit]] - 1
        left, before = left[~hit], before + int(rank[-1])
    return place


SHARD = "shard int, sizes array<int>, bits binary, fingerprints binary, documents binary, last binary"
_SHARD_TYPES = pa.schema([("shard", pa.int32()), ("sizes", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("bits", "fingerprints", "documents", "last"))])


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = lines["high"].to_numpy(), lines["low"].to_numpy()
    levels = _perfect_hash(high, low)
    place = np.argsort(_look_up(levels, high, low))
    row = {"shard": lines["shard"][0].as_py(), "sizes": [len(own) for own in levels], "bits": np.packbits(np.concatenate(levels)).tobytes(),
           "fingerprints": low[place].tobytes(), "documents": lines["documents"].to_numpy()[place].tobytes(), "last": lines["last"].to_numpy()[place].tobytes()}
    return pa.Table.from_pylist([row], _SHARD_TYPES)


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """The index of ``lines`` (``doc_id``, ``high``, ``low``: each line once a document), one row a shard.

    A line that a single document holds is left out; probing for it finds a foreign fingerprint or no slot.
    """
    repeated = lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last")).where("documents > 1")
    return repeated.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(_build_shard, SHARD)


def _probe(least: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The lines to drop: those that ``least`` documents hold, in all of these but the last."""

    def run(lines: pa.Table, index: pa.Table) -> pa.Table:
        if not (lines.num_rows and index.num_rows):
            return lines.select(["doc_id", "high", "low"]).slice(0, 0)
        shard = index.to_pylist()[0]
        numbers = lambda name: np.frombuffer(shard[name], np.int64)
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["sizes"])).astype(bool)
        low = lines["low"].to_numpy()
        place = _look_up(np.split(bits, np.cumsum(shard["sizes"])[:-1]), lines["high"].to_numpy(), low)
        known = (place >= 0) & (numbers("fingerprints")[place] == low)
        drop = known & (numbers("documents")[place] >= least) & (numbers("last")[place] != lines["doc_id"].to_numpy())
        return lines.select(["doc_id", "high", "low"]).filter(pa.array(drop))

    return run


def lines_to_drop(lines: DataFrame, least: int = LEAST) -> DataFrame:
    """The rows of ``lines`` whose line goes. Shards that very many documents probe are probed in several tasks."""
    shards = -(-lines.count() // SHARD_LINES) or 1
    lines = lines.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    # Fewer shards than one for each PROBES lines can need more than one task.
    split = F.broadcast(lines.groupBy("shard").count().where(F.col("count") > PROBES)
                        .select("shard", F.ceil(F.col("count") / PROBES).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    asked = lines.join(split, "shard", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int")).drop("parts")
    index = saved(line_index(lines.drop("shard"), shards), "line-index").join(split, "shard", "left")
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    by = ["shard", "part"]
    return asked.groupBy(by).cogroup(index.groupBy(by)).applyInArrow(_probe(least), "doc_id long, high long, low long")


def _rewritten(shortest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, high, low in zip(*(batch.column(c).to_pylist() for c in ("text", "high", "low"))):
                if not high:
                    out.append((text, text.count("\n") + 1, 0))
                    continue
                gone = np.column_stack([np.array(high, np.int64), np.array(low, np.int64)]).tobytes()
                gone = {gone[i: i + 16] for i in range(0, len(gone), 16)}
                lines, found = digests(text, shortest)
                kept = [line for line, digest in zip(lines, found) if digest not in gone]
                out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
            text, lines, dropped = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             ["doc_id", "text", "n_lines", "n_dropped"])

    return run


def without_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``text`` without lines that other documents keep, ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``shortest`` characters that ``least`` documents hold stays only in the one with the largest
    ``doc_id``, there as often as it occurs. A missing or empty text is one empty line. Rows that repeat a ``doc_id``
    count one by one and are judged alike; rows without one keep all their lines and do not count.
    """
    texts = texts_of(docs)
    lines = saved(texts.where("doc_id is not null").mapInArrow(_lines_of(shortest), "doc_id long, high long, low long"), "lines")
    gone = lines_to_drop(lines, least).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("high", "low")).alias("gone"))
    marked = texts.join(saved(gone, "gone").hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "gone.high", "gone.low")
    return marked.mapInArrow(_rewritten(shortest), "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document loses, and the digest of what it keeps."""
    kept = without_repeated_lines(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

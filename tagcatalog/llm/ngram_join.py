"""Groups of near-duplicate documents: a Jaccard self-join on word shingles, cut vertically along their global order.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of at least 0.8. The
join loses no link and never forms all pairs of a group:

1. Each text becomes a set of 64-bit shingle hashes; texts with equal sets are one node.
2. All shingles have one global order: frequent ones last, then by hash. Counters of fixed size over all texts tell
   which are frequent; a wrong guess costs time, never a link. Two similar sets share a shingle among
   the first few of each (the prefix), so only these are joined, and passages that many texts share stay out.
3. Each node first meets only the most central node that it shares prefix shingles with. That joins nearly every
   group by as many pairs as it has members.
4. What remains is pairs across the groups found so far. A size bound and a position bound leave out pairs that
   cannot reach the threshold.
5. To compare a pair, the global order is cut into fragments; each fragment's overlap is counted by itself, and the
   counts are summed per pair. So no task needs the whole set of a long text twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcatalog.llm import words as W
from tagcatalog.llm.components import connected_components
from tagcatalog.llm.shared import join_by_key, saved, table, texts_of, with_decisions

WIDTH = 5
#: Counters of the shingle counts, a fixed megabyte whatever the corpus; shingles share a counter by their first bits.
COUNTERS = 1 << 18
#: Pieces in which the counters travel.
BLOCKS = 16
#: A shingle is frequent only from this many documents on.
FREQUENT_LEAST = 24
#: Parts into which the order of the frequent shingles' groups is dealt when looking for central nodes.
SPREAD = 64
#: Prefix shingles that a pair must have in common. One alone is often chance.
SHARED = 3
#: Bits of a node by which it is marked as wanted.
MARK_BITS = 20
#: Vertical cuts of the global shingle order.
FRAGMENTS = 4

SETS = "doc_id long, n_shingles long, node long, block int, counts binary"
ENTRIES = "token long, node long, size int, pos int, rare int"
SEGMENTS = "node long, fragment int, size int, shingles binary"

# For Jaccard similarity 0.8, overlap i of sets of x and y shingles: 5 i >= 4 (x + y - i), so 9 i >= 4 (x + y).


# So x and y share SHARED of the first x - i + SHARED shingles of x and y - i + SHARED of y (all i, if those are fewer).


def probe_prefix(n: int) -> int:
    """Shingles that decide about the similar sets that are no larger: at least ceil(4n / 5) are in common."""
    return n + (-4 * n) // 5 + SHARED


#: The same for similar sets that are no smaller: at least ceil(8n / 9) are in common.
INDEX_PREFIX = "a_size - (8 * a_size + 8) div 9 + {shared}"
#: What the pair needs to have in common among those shingles.
ENOUGH = "least({shared}, (4 * sizes + 8) div 9)"


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, node and sorted distinct shingle hashes of each text that has words; the node stands for the whole set."""
    w = W.words(batch.column("text"))
    hashes, at = W.shingle_hashes(w, WIDTH)
    for i in np.flatnonzero(np.diff(at)):
        own = np.unique(hashes[at[i]: at[i + 1]])
        yield i, int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True), own


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the task's shingle counts in rows of their own, which have a ``block``."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in W.slices(batch):
            size, node, all_sets = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64), []
            for i, name, own in _sets(part):
                size[i], node[i] = len(own), name
                all_sets.append(own)
            if all_sets:
                counts += np.bincount(_counter(np.concatenate(all_sets)), minlength=COUNTERS)
            yield _described(part.column("doc_id"), pa.array(size), pa.array(node, mask=size == 0))
    if counts.any():
        yield _described(block=range(BLOCKS), counts=[x.tobytes() for x in np.split(counts, BLOCKS)])


def _described(doc_id=None, n_shingles=None, node=None, block=None, counts=None) -> pa.RecordBatch:
    n = len(doc_id if block is None else block)
    columns = zip((doc_id, n_shingles, node, block, counts), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.nulls(n, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in columns],
                                      ["doc_id", "n_shingles", "node", "block", "counts"])


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["block", "counts"])


def _frequent_counters(sets: DataFrame) -> np.ndarray:
    """Which counters hold a frequent shingle: those well above what chance puts into one."""
    summed = sets.where("block is not null").select("block", "counts").repartition(BLOCKS, "block").mapInArrow(_sum_counts, "block int, counts binary")
    rows = sorted(summed.collect())
    if not rows:
        return np.zeros(COUNTERS, bool)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows])
    usual = float(np.median(counts))
    return counts > usual + 6 * usual**0.5 + FREQUENT_LEAST


def _prefixes(frequent: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each set in the global order: rare ones by hash (sign bit clear), then frequent ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                seen, found = set(), []
                for _, node, own in _sets(part):
                    if node in seen:
                        continue
                    seen.add(node)
                    token = (own >> np.uint64(1)).astype(np.int64)
                    common = frequent[_counter(own)]
                    rare, n = int(len(own) - common.sum()), len(own)
                    ordered = np.concatenate([token[~common], token[common] | np.int64(-2**63)])[: probe_prefix(n)]
                    found.append((ordered, node, n, rare))
                if not found:
                    continue
                k = [len(x[0]) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[0] for x in found])),
                     *(pa.array(np.repeat(np.array([x[c] for x in found], kind), k)) for c, kind in ((1, np.int64), (2, np.int32))),
                     pa.array(np.concatenate([np.arange(x, dtype=np.int32) for x in k])),
                     pa.array(np.repeat(np.array([x[3] for x in found], np.int32), k))],
                    ["token", "node", "size", "pos", "rare"])

    return run


def _segments(wanted: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The wanted sets, each cut at fixed places of the hash range."""
    cuts = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in W.slices(batch):
                out: list[tuple] = []
                for _, node, own in _sets(part):
                    if node in seen or not wanted[node % 2**64 >> 64 - MARK_BITS]:
                        continue
                    seen.add(node)
                    at = [0, *np.searchsorted(own, cuts), len(own)]
                    out += [(node, f, len(own), own[at[f]: at[f + 1]].tobytes()) for f in range(FRAGMENTS)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                        ["node", "fragment", "size", "shingles"])

    return run


class Segments(NamedTuple):
    """The segments of every node whose mark is ``wanted``."""

    wanted: np.ndarray
    rows: DataFrame


def _mark(node: str) -> Column:
    return F.shiftrightunsigned(node, 64 - MARK_BITS)


def _segments_of(pairs: DataFrame, texts: DataFrame, known: Segments) -> Segments:
    """The segments of the nodes in ``pairs``, and of some others: nodes are marked by their first bits, so that the
    marks have a fixed size and the texts need no shuffle. Segments that are ``known`` are not cut again."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = np.zeros(1 << MARK_BITS, bool)
    wanted[nodes.select(_mark("node").alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    new = saved(texts.mapInArrow(_segments(wanted & ~known.wanted), SEGMENTS).dropDuplicates(["node", "fragment"]), "segments")
    return Segments(wanted | known.wanted, known.rows.union(new))


def _common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = [len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), True))
                  for a, b in zip(batch.column("left_part"), batch.column("right_part"))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "sizes", "rest")), pa.array(common, pa.int32())],
                                         ["a", "b", "sizes", "rest", "common"])


def _overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """For each pair and fragment: ``common`` shingles, the ``sizes`` of both sets together, and how many shingles at
    most they can share outside the fragment (``rest``). Only segments whose marks occur on their side are shuffled."""

    def side(name: str, part: str) -> DataFrame:
        marks = pairs.select(_mark(name).alias("mark")).distinct()
        return (segments.join(F.broadcast(marks), _mark("node") == F.col("mark"), "left_semi")
                .select(F.col("node").alias(name), "fragment", F.col("size").alias(f"{name}_size"), F.col("shingles").alias(part)))

    both = pairs.join(side("a", "left_part"), "a").join(side("b", "right_part"), ["b", "fragment"])
    rest = F.expr("int(least(a_size - length(left_part) / 8, b_size - length(right_part) / 8))").alias("rest")
    return (both.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), rest, "left_part", "right_part")
            .mapInArrow(_common, "a long, b long, sizes int, rest int, common int"))


def _linked(pairs: DataFrame, texts: DataFrame, known: Segments) -> tuple[DataFrame, Segments]:
    """The pairs (a, b) that reach the threshold: overlaps counted by fragment and summed. Pairs that the first fragment
    already rules out go no further. Also returns the segments cut so far."""
    pairs = saved(pairs, "pairs")
    segments = _segments_of(pairs, texts, known)
    first = saved(_overlaps(pairs, segments.rows.where("fragment = 0")).where("9 * (common + rest) >= 4 * sizes"), "first-fragment")
    others = _overlaps(first.select("a", "b"), segments.rows.where("fragment > 0"))
    return (first.union(others).groupBy("a", "b", "sizes").agg(F.sum("common").alias("common"))
            .where("9 * common >= 4 * sizes").select("a", "b")), segments


def _star_pairs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefix entries whose shingle several nodes share, and a pair of each such node with its most central one.

    The most central node of a shingle has the fewest rare shingles. Groups of frequent shingles are dealt into parts
    first, and the most central of the parts' centres counts.
    """
    part = F.when(F.col("token") < 0, F.pmod("node", F.lit(SPREAD))).otherwise(0)
    w = Window.partitionBy("token", "part")
    shared = saved(entries.withColumn("part", part)
                   .withColumn("centre", F.min(F.struct("rare", "node", "size")).over(w))
                   .withColumn("least", F.min("node").over(w)).withColumn("most", F.max("node").over(w))
                   .where("token < 0 or least <> most").drop("least", "most", "part"), "shared")
    frequent = shared.where("token < 0")
    tops = frequent.groupBy("token").agg(F.min("centre").alias("centre"))
    met = shared.where("token >= 0").select("node", "size", "centre").union(
        frequent.drop("centre").join(saved(tops, "centres"), "token").select("node", "size", "centre"))
    met = met.where("node <> centre.node and 5 * least(size, centre.size) >= 4 * greatest(size, centre.size)")
    best = (met.groupBy("node", "size", "centre").count().withColumn("sizes", F.expr("size + centre.size"))
            .where("count >= " + ENOUGH.format(shared=SHARED)).groupBy("node")
            .agg(F.max_by("centre.node", F.struct("count", "centre.node")).alias("centre")))
    return shared, best.select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _cross_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of nodes from different groups that share a prefix shingle and can still reach the threshold."""
    entries = (shared.select("token", "node", "size", "pos").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"))
             .where("low <> high").select("token", "least"))
    # If a shingle is among the first SHARED in common, the rest of the set bounds the overlap, and so a partner's size.
    live = saved(entries.join(mixed, "token").withColumn("left", F.col("size") - F.col("pos") + SHARED - 1)
                 .where("4 * (least + size) <= 9 * left").drop("least").distinct(), "mixed")
    short, long = (live.select("token", *(F.col(c).alias(f"{s}_{c}") for c in ("node", "size", "pos", "left", "component"))) for s in ("a", "b"))
    pairs = short.where("a_pos < " + INDEX_PREFIX.format(shared=SHARED)).join(long, "token").where(
        "a_component <> b_component and (a_size < b_size or a_size = b_size and a_node < b_node) and 4 * b_size <= 5 * a_size"
        " and 9 * least(a_left, b_left) >= 4 * (a_size + b_size)")
    return (pairs.groupBy("a_node", "b_node", (F.col("a_size") + F.col("b_size")).alias("sizes")).count()
            .where("count >= " + ENOUGH.format(shared=SHARED)).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text without words (also a missing one) has no
    shingles and stays alone; a text of one to four words has one shingle, its whole sequence. Rows that repeat a
    ``doc_id`` keep a row each; a row without ``doc_id`` never names a group unless all its members lack one.
    """
    texts = texts_of(docs)
    described = saved(texts.mapInArrow(_describe, SETS), "sets")
    shared, pairs = _star_pairs(texts.mapInArrow(_prefixes(_frequent_counters(described)), ENTRIES))
    sets = described.where("block is null").select("doc_id", "n_shingles", "node")
    n_rows = sets.count()
    none = Segments(np.zeros(1 << MARK_BITS, bool), docs.sparkSession.createDataFrame([], SEGMENTS))
    near, segments = _linked(pairs, texts, none)
    near = saved(near, "links")
    groups = saved(connected_components(near, "a", "b"), "groups")
    across, _ = _linked(_cross_pairs(shared, groups), texts, segments)
    groups = connected_components(near.union(across), "a", "b")
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    nodes = saved(nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "nodes")
    named = nodes.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = join_by_key(nodes, saved(named, "named"), "component", F.col("members"), n_rows)
    named = saved(named.select("node", "n", "component_id"), "node-groups")
    return (join_by_key(sets, named, "node", F.col("n"), n_rows)
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, for each near-duplicate group.

    Missing texts and texts without words are nobody's duplicate and stay. Rows that repeat both ``doc_id`` and text count
    once; rows without a ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs)
    return with_decisions(docs, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def documents_by_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))

"""Nearest neighbours by inner product: inverted lists, scanned in dimension blocks that give up on far candidates.

Vectors get one more coordinate that makes all of them equally long, so that the largest inner product is the smallest
distance, and are rotated at random, so that any few coordinates tell about the whole distance. A query visits the lists
whose centroids are nearest. Their distances grow by one block of coordinates at a time; a candidate is abandoned as soon
as its partial distance makes it very unlikely to be among the nearest. Those that remain are ranked by their exact inner
products in double precision.

Lists that lie near each other are searched together, in teams that fit one task, so that a query travels once a team and
its candidates are merged there. The team of a query's nearest list comes first. The score of its last neighbour goes along
to the other teams, which only return candidates that reach it: the number of candidates hardly grows with the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagcatalog.llm.shared import saved, table

NEAREST = 20
#: Most vectors that the rotation's length and the centroids are learned from.
SAMPLE = 20_000
LIST_SIZE, MOST_LISTS = 500, 1024
#: Share of the lists that a query visits, and the least number of vectors in them. Vectors without clusters, whose
#: neighbours lie in all directions, need this many for a recall over 0.95; clustered ones could do with far fewer.
PROBED, LEAST_SEEN = 0.75, 2_000
#: Coordinates in a block, and how many standard errors a partial distance may lie over the limit.
COLUMNS, DOUBT = 16, 2.1
#: Most vectors and queries that meet in one task, and the least number of tasks among which a team's queries are dealt.
ROWS, QUERIES, SHARES = 100_000, 50_000, 4
#: Queries whose first partial distances are computed at once.
TOGETHER = 64


class Lists(NamedTuple):
    length: float
    rotation: np.ndarray
    centroids: np.ndarray

    def turn(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.length**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest]) @ self.rotation

    def distances(self, turned: np.ndarray) -> np.ndarray:
        return (self.centroids**2).sum(1) - 2 * turned @ self.centroids.T


def fit_lists(sample: np.ndarray, n: int, length: float, seed: int = 7) -> Lists:
    """Centroids by k-means on the sample; equal vectors start one centroid at most."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    lists = Lists(length, rotation, np.zeros((0, len(rotation))))
    turned = lists.turn(sample)
    distinct = np.unique(turned, axis=0)
    k = max(1, min(n // LIST_SIZE, MOST_LISTS, len(distinct) // 10))
    lists = lists._replace(centroids=distinct[random.permutation(len(distinct))[:k]])
    for _ in range(10):
        own = lists.distances(turned).argmin(1)
        sums, size = np.zeros_like(lists.centroids), np.bincount(own, minlength=k)
        np.add.at(sums, own, turned)
        lists = lists._replace(centroids=np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], lists.centroids))
    return lists


def _matrix(column: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


class Plan(NamedTuple):
    """The lists with their sizes, and the team of each."""

    lists: Lists
    sizes: np.ndarray
    team: np.ndarray

    def visited(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lists each query visits, and the nearest one: PROBED of them, and more until they hold LEAST_SEEN vectors."""
        order = np.argsort(self.lists.distances(turned), axis=1)
        size = self.sizes[order]
        least = -(-int(PROBED * 1000 * len(self.sizes)) // 1000)
        near = ((np.arange(len(self.sizes)) < least) | (np.cumsum(size, 1) - size < LEAST_SEEN)) & (size > 0)
        visits = np.zeros(near.shape, bool)
        np.put_along_axis(visits, order, near, 1)
        return visits, np.take_along_axis(order, (size > 0).argmax(1)[:, None], 1)[:, 0]


def teams(centroids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The team of each list: lists are halved across their widest direction until a team has at most ROWS vectors."""
    out, left, n = np.zeros(len(sizes), np.int64), [np.arange(len(sizes))], 0
    while left:
        some = left.pop()
        if sizes[some].sum() <= ROWS or len(some) == 1:
            out[some], n = n, n + 1
            continue
        spread = centroids[some] - centroids[some].mean(0)
        order = some[np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0], kind="stable")]
        half = int(np.clip(np.searchsorted(np.cumsum(sizes[order]), sizes[order].sum() / 2), 1, len(order) - 1))
        left += [order[:half], order[half:]]
    return out


Batches = Iterable[pa.RecordBatch]


def _index(lists: Lists) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = lists.distances(lists.turn(_matrix(batch.column("embedding")))).argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *batch.columns], ["list", "vec_id", "embedding"])

    return run


def _visits(plan: Plan) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """A row for each query and team that it visits; ``home`` marks the team of its nearest list."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visits, nearest = plan.visited(plan.lists.turn(_matrix(batch.column("embedding")), query=True))
                of_team = np.zeros((len(visits), plan.team.max() + 1), bool)
                for i, team in enumerate(plan.team):
                    of_team[:, team] |= visits[:, i]
                at, team = np.nonzero(of_team)
                picked = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(team, pa.int32()), pa.array(team == plan.team[nearest[at]]), *picked.columns],
                                                 ["team", "home", "vec_id", "embedding"])

    return run


def _nearest(query: np.ndarray, turned: np.ndarray, partial: np.ndarray, alive: np.ndarray, k: int, limit: float) -> np.ndarray:
    """Rows among ``alive`` that may be among the ``k`` nearest of a rotated query and no farther than ``limit``.

    ``partial`` holds the squared distances over the first COLUMNS coordinates.
    """
    partial = partial[alive]
    if len(alive) > 4 * k:
        first = alive[np.argpartition(partial, 4 * k - 1)[: 4 * k]]
        limit = min(limit, np.partition(((turned[first] - query) ** 2).sum(1), k - 1)[k - 1])
    limit, seen, width = limit * (1 + 1e-5) + 1e-4, COLUMNS, turned.shape[1]
    while seen < width:
        stay = partial * (width / seen) <= limit * (1 + DOUBT / seen**0.5) ** 2
        alive, partial = alive[stay], partial[stay]
        block = slice(seen, seen + COLUMNS)
        partial = partial + ((turned[alive, block] - query[block]) ** 2).sum(1)
        seen = min(seen + COLUMNS, width)
    return alive[partial <= limit]


def _search(plan: Plan, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("list")
            ids, exact, asked = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"]), _matrix(queries["embedding"])
            turned, wanted = plan.lists.turn(exact).astype(np.float32), plan.lists.turn(asked, query=True)
            visits = plan.visited(wanted)[0]
            own, reach = queries["vec_id"].to_numpy(), queries["reach"].to_numpy()
            # Rows are in order of their lists: a query's candidates are a few runs of rows.
            ends = np.searchsorted(vectors["list"].to_numpy(), np.arange(len(plan.sizes) + 1))
            limits = plan.lists.length**2 + (asked**2).sum(1) - 2 * reach
            wanted = wanted.astype(np.float32)
            head, lengths = turned[:, :COLUMNS], (turned[:, :COLUMNS] ** 2).sum(1)
            for at in range(0, len(own), TOGETHER):
                some = wanted[at: at + TOGETHER, :COLUMNS]
                partial = lengths + (some**2).sum(1)[:, None] - 2 * some @ head.T
                for i, near in enumerate(partial, at):
                    alive = np.flatnonzero(np.repeat(visits[i], np.diff(ends)))
                    found = _nearest(wanted[i], turned, near, alive, k + 1, limits[i])
                    found = found[ids[found] != own[i]]
                    score = (exact[found] * asked[i]).sum(1)
                    found, score = found[score >= reach[i]], score[score >= reach[i]]
                    best = np.lexsort((ids[found], -score))[:k]
                    out.append((np.full(len(best), own[i]), ids[found][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return run


def _candidates(placed: DataFrame, asked: DataFrame, plan: Plan, k: int) -> DataFrame:
    """``query_id``, ``vec_id``, ``score``: the ``k`` best of each task for each query, if they score at least ``reach``."""
    spark, waiting = placed.sparkSession, dict(map(tuple, asked.groupBy("team").count().collect()))
    rows = np.bincount(plan.team, plan.sizes)
    parts = [(i, int(t), max(1, -(-int(rows[t]) // ROWS)), max(SHARES, -(-waiting[t] // QUERIES))) for i, t in enumerate(plan.team.tolist()) if t in waiting]
    of_list = F.broadcast(spark.createDataFrame(parts, "list int, team int, v_parts int, q_parts int"))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    vectors = placed.join(of_list, "list").select("list", "vec_id", "embedding", "team", dealt("v_parts").alias("v"), each("q_parts").alias("q"))
    queries = (asked.join(F.broadcast(of_list.select("team", "v_parts", "q_parts").distinct()), "team")
               .select("vec_id", "embedding", "reach", "team", each("v_parts").alias("v"), dealt("q_parts").alias("q")))
    by = ["team", "v", "q"]
    return vectors.groupBy(by).cogroup(queries.groupBy(by)).applyInArrow(_search(plan, k), "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` holds for:
    ``query_id``, ``rank``, ``vec_id``, ``score``. Equal scores are ordered by ``vec_id``.

    Vectors that are null, zero, hold null or non-finite components or lack an id take no part, nor do those whose
    number of components is not the most common one (of equally common ones, the largest).
    """
    # Single precision is kept as it is: it takes half the room, and its products are exact in double precision.
    kind = "float" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "double"
    kept, e = f"vec_id long, embedding array<{kind}>", F.col("embedding").cast(f"array<{kind}>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding")).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == common["width"])
    length = usable.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0] ** 0.5
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    lists = fit_lists(_matrix(sample["embedding"]), common["count"], length)
    placed = saved(usable.mapInArrow(_index(lists), f"list int, {kept}"), "index")
    in_list = dict(map(tuple, placed.groupBy("list").count().collect()))
    sizes = np.array([in_list.get(i, 0) for i in range(len(lists.centroids))])
    plan = Plan(lists, sizes, teams(lists.centroids, sizes))
    asked = saved(usable.where(is_query).mapInArrow(_visits(plan), f"team int, home boolean, {kept}"), "queries")
    nothing = F.lit(float("-inf"))
    found = saved(_candidates(placed, asked.where("home").withColumn("reach", nothing), plan, k), "candidates")
    if plan.team.max():
        last = _ranked(found, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reach"))
        others = asked.where("not home").join(last, "vec_id", "left").withColumn("reach", F.coalesce("reach", nothing))
        found = found.unionByName(_candidates(placed, others, plan, k))
    return _ranked(found, k)


def neighbours_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)

"""Connected components of a graph given as a table of edges, by alternating large-star and small-star steps.

Each step rewires edges toward the smallest node of a neighbourhood; the number of edges never grows, and a
chain of n nodes takes about log n rounds. No list of neighbours is ever gathered: a step is a grouped minimum
and a join, and a node with very many edges is split by adaptive execution like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved


def _toward_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``low``, the least of u and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component``: the least node reachable from each node that has an edge.

    Self-loops and repeated or reversed edges are allowed; nodes that only loop to themselves are left out.
    """
    links = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "edges")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _toward_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _toward_least(large)
        small = near.select(F.col("v").alias("u"), F.col("low").alias("v")).union(near.select("u", F.col("low").alias("v")))
        links = saved(small.where("u <> v").distinct(), "edges")
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

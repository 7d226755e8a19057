"""Training text from logged conversations, each conversation once.

Logs hold snapshots: a conversation is stored again after each turn, so shorter ones are prefixes of longer ones. A hash
that rolls over the turns names every prefix; a conversation whose last hash is an inner prefix of another is dropped
by an anti-join, and of equal ones one stays. What remains is rendered with role marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, table

#: Turns are numbered, hashed and rendered in blocks of so many, so that no task needs a whole endless conversation.
BLOCK = 512


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation (``k``, from 1) and two hashes of content and place.

    Equal ``turn`` numbers are ordered by role and text; a missing number comes first, missing roles and texts are empty.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                                text("role").alias("role"), text("text").alias("text")).where("conv_id is not null").distinct()
    rows = rows.withColumn("block", F.floor(F.col("turn") / BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = saved(rows.withColumn("nth", F.row_number().over(inside)), "turns")
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    k = (F.col("offset") + F.col("nth")).alias("k")
    return rows.join(offsets, ["conv_id", "block"]).select("conv_id", "block", k, "role", "text").select(
        "*", F.xxhash64("k", "role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role", "k").alias("b"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, the hashes of the conversation up to it, and whether it is the last."""
    rolling = Window.partitionBy("conv_id", "block").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("conv_id")
    xor = lambda c, over: F.coalesce(F.bit_xor(c).over(over), F.lit(0))
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("k").alias("k"))
    before = blocks.select("conv_id", "block", xor("a", earlier).alias("a0"), xor("b", earlier).alias("b0"), F.max("k").over(everything).alias("n_turns"))
    rolled = turns.select("conv_id", "block", "k", xor("a", rolling).alias("a"), xor("b", rolling).alias("b"))
    return rolled.join(before, ["conv_id", "block"]).select(
        "conv_id", "k", "n_turns", F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"))


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered conversations that are no prefix of another one: ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text``.

    The texts of a conversation's parts (from 0, up to BLOCK turns each) follow one another. Of equal conversations the
    smallest ``conv_id`` stays and ``copies`` counts them. Repeated rows count once; rows without ``conv_id`` are left out.
    """
    turns = saved(_turns(conversations), "numbered")
    prefixes = saved(_prefixes(turns), "prefixes")
    whole = prefixes.where("k = n_turns").groupBy("a", "b", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    inner = prefixes.where("k < n_turns").select("a", "b", F.col("k").alias("n_turns")).distinct()
    kept = whole.join(inner, ["a", "b", "n_turns"], "left_anti").select("conv_id", "n_turns", "copies")
    part = F.floor((F.col("k") - 1) / BLOCK).alias("part")
    said = turns.select("conv_id", part, F.struct("k", render(F.col("role"), F.col("text")).alias("text")).alias("said")).join(kept, "conv_id")
    return said.groupBy("conv_id", "part", "n_turns", "copies").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("said")), lambda x: x["text"]), "").alias("text"))


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as training text."""
    return maximal_conversations(table(spark, sf_dir, "conversations"))

"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.llm.frames import stored


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Connect every node's greater neighbours to the least one it knows."""
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    return both.join(least, F.col("high") == F.col("node")).where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _join_least(edges: DataFrame) -> DataFrame:
    """Connect every node's smaller neighbours, and the node itself, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the least node it reaches; nodes that are least themselves are left out.

    Two alternating steps shorten all paths until every node hangs on its least
    one, after a number of rounds that grows with the logarithm of the longest path.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        edges = stored(_join_least(_hang_on_least(edges)), "links")

"""One trade history from several sources that overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.operators.validate import rule_reason
from kandela.schema import TRADE_COLUMNS

_TIES = ["time_ms", "price", "quantity", "base_quantity", "is_buyer_maker", "is_best_match"]


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """Each usable trade once, from the first of ``sources`` that holds it.

    Every source has ``symbol`` and the trade columns.  Hyphens in symbols do
    not count.  Among several rows of the preferred source the least one is
    taken, nulls last.  ``sources`` lists all sources with a usable row of the
    trade and ``copies`` counts those rows.

    All aggregates are mergeable, so a trade repeated very often sends one row
    per input partition.
    """
    names = list(sources)
    ranked = [frame.select("symbol", *TRADE_COLUMNS, F.lit(rank).alias("rank")) for rank, frame in enumerate(sources.values())]
    rows = reduce(DataFrame.unionByName, ranked).where(rule_reason().isNull()).withColumn("symbol", F.replace("symbol", F.lit("-"), F.lit("")))
    # A null flag before each value puts nulls last.
    order = [part for i, c in enumerate(_TIES) for part in (F.col(c).isNull().alias(f"null_{i}"), F.col(c))]
    found = rows.groupBy("symbol", "trade_id").agg(
        F.min(F.struct("rank", *order)).alias("row"),
        F.bit_or(F.expr("shiftleft(1, rank)")).alias("held"),
        F.count(F.lit(1)).alias("copies"))
    listed = F.array_compact(F.array(*[F.when(F.col("held").bitwiseAND(1 << i) != 0, name) for i, name in enumerate(names)]))
    return found.select("symbol", "trade_id", *[F.col(f"row.{c}").alias(c) for c in TRADE_COLUMNS if c != "trade_id"],
                        listed.alias("sources"), "copies")

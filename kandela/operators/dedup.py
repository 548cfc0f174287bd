"""Removing repeated and redelivered copies of a trade.

Rows with equal ``(symbol, trade_id)`` are one trade; the copy from the earliest
delivery (smallest ``batch_no``) is kept.  The choice is an aggregate, not a
window: Spark keeps one candidate per key and input partition before the
shuffle, so even a trade repeated across a third of the table moves one row
per partition.  Rows without an id cannot be matched and bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first_delivery(trades: DataFrame, keys: Sequence[str] = ("symbol", "trade_id"),
                         delivery: str = "batch_no") -> DataFrame:
    cols = trades.columns
    id_null = F.lit(False)
    for k in keys:
        id_null = id_null | F.col(k).isNull()
    matched = (
        trades.where(~id_null)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col(delivery)).alias("_row"))
        .select("_row.*")
    )
    unmatched = trades.where(id_null)
    return matched.unionByName(unmatched)

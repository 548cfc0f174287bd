"""Market orders behind the trades: the fills that one taker order caused.

An order that meets several offers is reported as several trades of the same
instrument, millisecond and side.  Redelivered copies of a fill count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.operators.validate import finite_positive


def taker_orders(trades: DataFrame, delivery: str = "batch_no") -> DataFrame:
    """One row per instrument, millisecond and side: size, average price and price range.

    Fills without a time or side, or whose price or quantity is no finite
    number above 0, are left out.  ``delivery`` is the column in which copies of
    a fill may differ.
    """
    usable = F.col("time_ms").isNotNull() & F.col("is_buyer_maker").isNotNull() & finite_positive(F.col("price")) & finite_positive(F.col("quantity"))
    fills = trades.where(usable).drop(delivery).distinct()
    return (
        fills.groupBy("symbol", "time_ms", F.when(F.col("is_buyer_maker"), "sell").otherwise("buy").alias("side"))
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("price") * F.col("quantity")).alias("_paid"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min("trade_id").alias("first_trade_id"),
            F.max("trade_id").alias("last_trade_id"),
        )
        .select("symbol", "time_ms", "side", "fills", "quantity", (F.col("_paid") / F.col("quantity")).alias("avg_price"),
                "low_price", "high_price", "first_trade_id", "last_trade_id")
    )

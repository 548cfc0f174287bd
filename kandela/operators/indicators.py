"""Chart overlays per instrument: moving averages, Bollinger bands and relative strength.

Trades are first reduced to one close per instrument and bucket, so what an
instrument's task holds grows with the calendar and not with its trades.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.times import floor_to_ms, interval_ms, millis_to_ts

AVERAGE_CLOSES = 20
STRENGTH_CLOSES = 15


def closes(trades: DataFrame, interval: str = "1 hour") -> DataFrame:
    """``symbol``, ``start_ms`` and ``close`` of every bucket that closes at a finite price.

    Of trades tied for the last place, the greatest price closes.
    """
    last = F.max(F.struct(F.col("time_ms"), F.col("trade_id").isNull(), F.col("trade_id"), F.col("price").alias("price")))
    found = (trades.where(F.col("time_ms").isNotNull())
             .groupBy("symbol", F.coalesce(floor_to_ms(F.col("time_ms"), interval_ms(interval)), F.lit(-(2**63))).alias("start_ms"))
             .agg(last.alias("last")).select("symbol", "start_ms", F.col("last.price").alias("close")))
    return found.where(~F.isnan("close") & (F.abs("close") < float("inf")))


def _with_exponential_averages(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("start_ms")
    for n in (12, 26):
        rows[f"ema_{n}"] = rows["close"].ewm(span=n, adjust=False).mean()
    return rows


def indicators(bucket_closes: DataFrame) -> DataFrame:
    """Overlays of each bucket from the closes up to it; gaps between buckets do not matter.

    The simple average, its bands and the relative strength are null while an
    instrument has too few closes.
    """
    in_time = Window.partitionBy("symbol").orderBy("start_ms")
    recent = in_time.rowsBetween(1 - AVERAGE_CLOSES, 0)
    moves = in_time.rowsBetween(2 - STRENGTH_CLOSES, 0)
    number, change = F.row_number().over(in_time), F.col("change")
    measured = (
        bucket_closes.withColumn("change", F.col("close") - F.lag("close").over(in_time))
        .select(
            "symbol", "start_ms", "close",
            F.when(number >= AVERAGE_CLOSES, F.avg("close").over(recent)).alias("sma_20"),
            (2 * F.stddev_pop("close").over(recent)).alias("width"),
            F.when(number >= STRENGTH_CLOSES, F.sum(F.greatest(change, F.lit(0.0))).over(moves)).alias("rises"),
            F.sum(F.greatest(-change, F.lit(0.0))).over(moves).alias("falls"),
        )
        .select(
            "symbol", "start_ms", "close", "sma_20",
            (F.col("sma_20") - F.col("width")).alias("band_low"),
            (F.col("sma_20") + F.col("width")).alias("band_high"),
            F.try_divide(100 * F.col("rises"), F.col("rises") + F.col("falls")).alias("rsi_14"),
        )
    )
    schema = "symbol string, start_ms long, close double, sma_20 double, band_low double, band_high double, rsi_14 double, ema_12 double, ema_26 double"
    averaged = measured.groupBy("symbol").applyInPandas(_with_exponential_averages, schema)
    return averaged.select("symbol", millis_to_ts(F.col("start_ms")).alias("window_start"), *averaged.columns[2:])

"""The ticker of an exchange's front page: each instrument over the past day, every hour.

Trades are summed by hour first.  An hour counts in the 24 tickers after it, so
only these few hourly rows are repeated, not the trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.times import MS_PER_HOUR, floor_to_ms, millis_to_ts, trade_date
from kandela.operators.validate import finite_positive


def ticker(trades: DataFrame, hours: int = 24) -> DataFrame:
    """Price, change, range and turnover of the ``hours`` before every full UTC hour that has any trade in them.

    Trades need a time in years 1 to 9999 and a finite price and quantity above 0.
    ``gain_rank`` orders the instruments of one hour by change, the greatest first.
    """
    price, quantity, t = F.col("price"), F.col("quantity"), F.col("time_ms")
    usable = trades.where(trade_date(t).isNotNull() & finite_positive(price) & finite_positive(quantity))
    trade = F.struct(t.alias("t"), F.col("trade_id").isNull().alias("n"), F.col("trade_id").alias("i"), price.alias("price"))
    hourly = usable.groupBy("symbol", floor_to_ms(t, MS_PER_HOUR).alias("hour_ms")).agg(
        F.min(trade).alias("first"), F.max(trade).alias("last"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.sum(quantity).alias("volume"), F.sum(price * quantity).alias("turnover"), F.count(F.lit(1)).alias("trades"))
    later = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    daily = hourly.withColumn("later", later).groupBy("symbol", (F.col("hour_ms") + F.col("later") * MS_PER_HOUR).alias("as_of_ms")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"), F.sum("trades").alias("trades"))
    opened, last = F.col("first.price"), F.col("last.price")
    rows = daily.select(
        "symbol", millis_to_ts(F.col("as_of_ms")).alias("as_of"), opened.alias("open_price"), last.alias("last_price"),
        (100 * (last - opened) / opened).alias("change_pct"), "high", "low", "volume", "turnover", (F.col("turnover") / F.col("volume")).alias("avg_price"), "trades")
    # One row for each instrument.
    return rows.withColumn("gain_rank", F.rank().over(Window.partitionBy("as_of").orderBy(F.desc("change_pct"))).cast("long"))

"""Prices far off the market, which distort the high or low of their candle.

A price is compared with the exact median of its instrument and UTC day.  The
median is a mergeable aggregate over distinct prices and their counts, so a hot
instrument is combined before the shuffle; only the medians are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.functions.times import MS_PER_DAY, MS_PER_MINUTE, floor_to_ms, millis_to_ts
from kandela.operators.validate import finite_positive


def _with_median(trades: DataFrame) -> DataFrame:
    """The trades with a time and a finite price above 0, and the median price of their instrument and day."""
    # The lowest day has no start in 64 bits and takes the least number instead.
    day = F.coalesce(floor_to_ms(F.col("time_ms"), MS_PER_DAY), F.lit(-(2**63)))
    priced = trades.where(F.col("time_ms").isNotNull() & finite_positive(F.col("price")))
    medians = priced.groupBy(F.col("symbol").alias("_symbol"), day.alias("_day")).agg(F.median("price").alias("median_price"))
    return priced.join(medians, F.col("symbol").eqNullSafe(F.col("_symbol")) & (day == F.col("_day")))


def _far_off(factor: float) -> Column:
    price, median = F.col("price"), F.col("median_price")
    return (price > median * factor) | (price * factor < median)


def price_spikes(trades: DataFrame, factor: float = 2.0) -> DataFrame:
    """Trades priced over ``factor`` times or under a ``factor``-th of the day's median.

    Adds ``median_price`` and ``window_start``, the minute whose candle the
    trade spoils.  Rows without a time or a finite price above 0 take no part.
    """
    return _with_median(trades).where(_far_off(factor)).select(
        *trades.columns, "median_price", millis_to_ts(floor_to_ms(F.col("time_ms"), MS_PER_MINUTE)).alias("window_start"))


def usual_trades(trades: DataFrame, factor: float = 2.0) -> DataFrame:
    """The trades that :func:`price_spikes` compares and does not list."""
    return _with_median(trades).where(~_far_off(factor)).select(*trades.columns)

"""OHLCV candles: one grouped aggregate for batch and streaming.

A candle summarises the trades of one instrument in one time bucket:

* ``open`` / ``close``: price of the first / last trade, trades ordered by
  ``time_ms`` then ``trade_id`` with a null id last (null if that price is null)
* ``high`` / ``low``: greatest / least non-null price
* ``volume``: sum of non-null quantity; ``trades``: count of non-null ids
* ``open_time`` / ``close_time``: earliest / latest trade time, whole seconds
* ``first_trade_id``: id of the first trade

All aggregates are mergeable, so Spark aggregates partially before the
shuffle: a hot instrument never sends more than one partial row per bucket
and input partition across the network.  The ordered open and close use an
ordering struct, which makes Spark choose a sort-based aggregate; the
``order="id"`` variant keeps every buffer fixed-width and runs as a hash
aggregate, for feeds whose ids rise with time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from kandela.functions.times import (
    MS_PER_SECOND,
    day_bounds_from_day_num,
    floor_to_ms,
    interval_ms,
    local_day_num,
    millis_to_ts,
)

CANDLE_COLUMNS = [
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trades",
    "open_time",
    "close_time",
    "first_trade_id",
]


def _trade_time(ms_col: str, precision: str) -> Column:
    if precision == "second":
        return millis_to_ts(floor_to_ms(F.col(ms_col), MS_PER_SECOND))
    if precision == "milli":
        return millis_to_ts(F.col(ms_col))
    raise ValueError(f"precision must be 'second' or 'milli', got {precision!r}")


def _order_key(time_ms: Column, trade_id: Column) -> Column:
    # (time, id) with a null id after every real id of the same millisecond.
    return F.struct(time_ms.alias("t"), trade_id.isNull().alias("n"), trade_id.alias("i"))


def candle_aggregates(order: str = "time") -> list[Column]:
    """Aggregate columns of a candle over trade rows.

    Expects columns ``trade_id``, ``price``, ``quantity`` and ``time_ms``.
    Times are kept as epoch milliseconds here (``first_ms`` / ``last_ms``) and
    turned into timestamps by :func:`finish_candles`.
    """
    tid, price, t = F.col("trade_id"), F.col("price"), F.col("time_ms")
    common = [
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.sum("quantity").alias("volume"),
        F.count(tid).alias("trades"),
        F.min(t).alias("first_ms"),
        F.max(t).alias("last_ms"),
    ]
    if order == "time":
        key = _order_key(t, tid)
        return [
            F.min_by(price, key).alias("open"),
            F.max_by(price, key).alias("close"),
            F.min_by(tid, key).alias("first_trade_id"),
        ] + common
    if order == "id":
        # Fixed-width buffers only: the lowest id opens; a null id sorts last,
        # so any null-id row closes a bucket that has one.
        has_null_id = F.count_if(tid.isNull()) > 0
        null_id_price = F.expr("any_value(price) FILTER (WHERE trade_id IS NULL)")
        return [
            F.when(F.count(tid) > 0, F.min_by(price, tid))
            .otherwise(F.any_value(price))
            .alias("open"),
            F.when(has_null_id, null_id_price).otherwise(F.max_by(price, tid)).alias("close"),
            F.min(tid).alias("first_trade_id"),
        ] + common
    raise ValueError(f"order must be 'time' or 'id', got {order!r}")


def partial_aggregates() -> list[Column]:
    """A candle over trade rows in a form that :func:`merge_partials` can combine further."""
    tid, price, t = F.col("trade_id"), F.col("price"), F.col("time_ms")
    trade = F.struct(t.alias("t"), tid.isNull().alias("n"), tid.alias("i"), price.alias("price"))
    return [
        F.min(trade).alias("first"), F.max(trade).alias("last"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.sum("quantity").alias("volume"), F.count(tid).alias("trades"),
    ]


def merge_partials(over: WindowSpec | None = None) -> list[Column]:
    """Combine partial candles, grouped or over a window."""
    merged = {"first": F.min, "last": F.max, "high": F.max, "low": F.min, "volume": F.sum, "trades": F.sum}
    return [(f(c) if over is None else f(c).over(over)).alias(c) for c, f in merged.items()]


def finish_candles(df: DataFrame, keys: Sequence[str], start: Column, end: Column,
                   extra: Sequence[Column] = (), precision: str = "second") -> DataFrame:
    """Project aggregated buffers to the candle columns.

    ``precision`` is that of ``open_time`` / ``close_time``: whole seconds by
    default, or ``"milli"``.
    """
    return df.select(
        *[F.col(k) for k in keys],
        start.alias("window_start"),
        end.alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
        _trade_time("first_ms", precision).alias("open_time"),
        _trade_time("last_ms", precision).alias("close_time"),
        "first_trade_id",
        *extra,
    )


def candles(trades: DataFrame, interval: str = "1 minute", by: Sequence[str] = ("symbol",),
            order: str = "time", precision: str = "second", keep_start: bool = False) -> DataFrame:
    """Candles over fixed, epoch-aligned buckets (``"1 minute"``, ``"1 hour"``...).

    Rows with a null ``time_ms`` join no candle; every other time counts.
    Buckets beyond what a timestamp can hold stay apart, with null bounds.
    Empty buckets give no row.  Repeated rows count each time.  ``keep_start`` adds
    ``start_ms``, the bucket's start in epoch milliseconds.
    """
    width = interval_ms(interval)
    keys = list(by)
    agg = (
        trades.where(F.col("time_ms").isNotNull())
        .groupBy(*[F.col(k) for k in keys], floor_to_ms(F.col("time_ms"), width).alias("_start_ms"))
        .agg(*candle_aggregates(order))
    )
    start = millis_to_ts(F.col("_start_ms"))
    end = millis_to_ts(F.try_add(F.col("_start_ms"), F.lit(width)))
    extra = [F.col("_start_ms").alias("start_ms")] if keep_start else []
    return finish_candles(agg, keys, start, end, extra, precision)


def calendar_day_candles(trades: DataFrame, tz: str = "Europe/Warsaw",
                         by: Sequence[str] = ("symbol",), order: str = "time") -> DataFrame:
    """Candles per local calendar day of ``tz``, with a ``day`` column.

    ``window_start`` / ``window_end`` are the UTC instants of the local
    midnights, so days with a clock change last 23 or 25 hours.
    """
    keys = list(by)
    agg = (
        trades.where(F.col("time_ms").isNotNull())
        .groupBy(*[F.col(k) for k in keys],
                 local_day_num(millis_to_ts(F.col("time_ms")), tz).alias("_day"))
        .agg(*candle_aggregates(order))
    )
    day, start, end = day_bounds_from_day_num(F.col("_day"), tz)
    return finish_candles(agg, keys, start, end, extra=[day.alias("day")])


def rollup_candles(candles_df: DataFrame, interval: str, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Roll finer candles up into coarser fixed buckets.

    Open comes from the earliest candle and close from the latest; high, low,
    volume and trades combine as extremes and sums.  Equal to building the
    coarse candles from the trades directly when the fine candles are exact.
    """
    width = interval_ms(interval)
    keys = list(by)
    start_ms = F.unix_millis(F.col("window_start"))
    agg = candles_df.groupBy(*[F.col(k) for k in keys], floor_to_ms(start_ms, width).alias("_start_ms")).agg(
        F.min_by("open", F.col("window_start")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col("window_start")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("open_time").alias("open_time"),
        F.max("close_time").alias("close_time"),
        F.min_by("first_trade_id", F.col("window_start")).alias("first_trade_id"),
    )
    return agg.select(
        *keys,
        millis_to_ts(F.col("_start_ms")).alias("window_start"),
        millis_to_ts(F.col("_start_ms") + F.lit(width)).alias("window_end"),
        "open", "high", "low", "close", "volume", "trades", "open_time", "close_time", "first_trade_id",
    )


def with_iso_times(candles_df: DataFrame) -> DataFrame:
    """Candles with ``open_time`` / ``close_time`` as ISO-8601 text (UTC)."""
    from kandela.functions.times import iso_text

    return candles_df.withColumn("open_time", iso_text(F.col("open_time"))).withColumn(
        "close_time", iso_text(F.col("close_time"))
    )

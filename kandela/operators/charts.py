"""Candlestick chart data from stored candles.

Stored candle documents are re-bucketed by the calendar minute (or the local
calendar day) of their open time.  Two rules give a bucket's open and close:

* ``extreme`` (the chart's own rule): the greatest open and the least close.
  It gives a true candle only where a bucket's documents agree and otherwise
  leans toward "down".
* ``ordered``: the open of the earliest document and the close of the latest,
  which gives true candles for coarser buckets.

All bucket aggregates are mergeable, so a hot instrument is combined before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.functions.times import day_bounds_from_day_num, local_day_num


def in_range(candles: DataFrame, start=None, end=None, predicate: Column | None = None,
             time_col: str = "open_ts") -> DataFrame:
    """Candles whose ``time_col`` lies in ``[start, end)`` and pass ``predicate``.

    Either bound may be None, meaning no limit on that side.  Rows with a null
    time never qualify.
    """
    t = F.col(time_col)
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (t < F.lit(end).cast("timestamp"))
    if predicate is not None:
        # A null predicate filters the row out; left bare so it reaches the scan.
        cond = cond & predicate
    return candles.where(cond)


def _open_close(rule: str) -> list[Column]:
    if rule == "extreme":
        return [F.max("open").alias("open"), F.min("close").alias("close")]
    if rule == "ordered":
        # Earliest open_ts opens (ties: greatest open); latest close_ts closes
        # (ties: least close); rows without a close time take no part in close.
        open_key = F.struct(
            F.col("open_ts").alias("t"), F.col("open").isNull().alias("n"), (-F.col("open")).alias("v")
        )
        close_key = F.when(
            F.col("close_ts").isNotNull(),
            F.struct(
                F.col("close_ts").alias("t"), F.col("close").isNotNull().alias("n"), (-F.col("close")).alias("v")
            ),
        )
        return [F.min_by("open", open_key).alias("open"), F.max_by("close", close_key).alias("close")]
    raise ValueError(f"rule must be 'extreme' or 'ordered', got {rule!r}")


def minute_buckets(candles: DataFrame, rule: str = "extreme") -> DataFrame:
    """One row per symbol and minute of ``open_ts``: documents, open, high, low, close."""
    return calendar_buckets(candles, "minute", rule=rule)


def bucket_start(ts: Column, unit: str, tz: str = "Europe/Warsaw") -> Column:
    """Start instant of the calendar bucket holding ``ts``.

    Minutes and hours are cut in UTC, which matches the local clock of any
    zone whose offset is a whole number of hours and keeps a repeated autumn
    hour apart.  Days, weeks (from Monday) and months follow the local
    calendar of ``tz``.
    """
    micros = F.unix_micros(ts)
    if unit in ("minute", "hour"):
        width = 60_000_000 if unit == "minute" else 3_600_000_000
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
    if unit not in ("day", "week", "month", "year"):
        raise ValueError(f"unsupported unit {unit!r}")
    date = F.date_from_unix_date(local_day_num(ts, tz).cast("int"))
    if unit != "day":
        date = F.trunc(date, unit)
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(86_400_000_000)), tz)


def calendar_buckets(candles: DataFrame, unit: str = "minute", tz: str = "Europe/Warsaw",
                     rule: str = "extreme", min_count: int = 1) -> DataFrame:
    """Stored candles per symbol and calendar bucket of ``open_ts``.

    Buckets holding fewer than ``min_count`` documents are left out.
    """
    oc = _open_close(rule)
    agg = (
        candles.where(F.col("open_ts").isNotNull())
        .groupBy("symbol", bucket_start(F.col("open_ts"), unit, tz).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("documents"), *oc, F.max("high").alias("high"), F.min("low").alias("low"))
    )
    if min_count > 1:
        agg = agg.where(F.col("documents") >= min_count)
    return agg.select("symbol", "bucket", "documents", "open", "high", "low", "close")


def direction(open_: Column, close: Column) -> Column:
    """``up`` if open < close, ``down`` otherwise (flat is down), null if unknown."""
    return F.when(open_.isNull() | close.isNull(), F.lit(None).cast("string")).when(
        open_ < close, "up"
    ).otherwise("down")


def daily_buckets(candles: DataFrame, tz: str = "Europe/Warsaw", rule: str = "ordered") -> DataFrame:
    """One row per symbol and local calendar day of ``open_ts`` in ``tz``."""
    oc = _open_close(rule)
    agg = (
        candles.where(F.col("open_ts").isNotNull())
        .groupBy("symbol", local_day_num(F.col("open_ts"), tz).alias("_day"))
        .agg(F.count(F.lit(1)).alias("documents"), *oc, F.max("high").alias("high"), F.min("low").alias("low"))
    )
    day, start, _ = day_bounds_from_day_num(F.col("_day"), tz)
    return agg.select(
        "symbol",
        day.alias("day"),
        start.alias("bucket_start"),
        "documents",
        "open",
        "high",
        "low",
        "close",
        direction(F.col("open"), F.col("close")).alias("direction"),
    )


def series(buckets: DataFrame) -> DataFrame:
    """Chart marks per bucket: wick (low to high), body (open to close), colour.

    Rows come sorted by symbol, then bucket; the sort is a range-partitioned
    distributed sort.
    """
    both = F.col("open").isNotNull() & F.col("close").isNotNull()
    return buckets.select(
        "symbol",
        "bucket",
        F.col("low").alias("wick_low"),
        F.col("high").alias("wick_high"),
        F.when(both, F.least("open", "close")).alias("body_low"),
        F.when(both, F.greatest("open", "close")).alias("body_high"),
        direction(F.col("open"), F.col("close")).alias("direction"),
    ).orderBy("symbol", "bucket")


def chart_data(candles: DataFrame, start=None, end=None, predicate: Column | None = None,
               unit: str = "minute", tz: str = "Europe/Warsaw", rule: str = "extreme",
               min_count: int = 1) -> DataFrame:
    """The whole chart query: range and context filter, calendar buckets, marks.

    ``candles`` is a flat store scan (``open_ts`` parsed).  Returns the wick,
    body and colour per symbol and bucket, in time order.
    """
    chosen = in_range(candles, start, end, predicate)
    return series(calendar_buckets(chosen, unit, tz, rule, min_count))

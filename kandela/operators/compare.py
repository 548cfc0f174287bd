"""Comparing two candle sets: which minutes a watermark (or anything else) changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.times import MS_PER_MINUTE, floor_to_ms, millis_to_ts


def close_to(a: Column, b: Column, rel_tol: float = 1e-9) -> Column:
    """Whether two numbers are equal within ``rel_tol``; null equals only null."""
    near = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _same(key: list[str], left: str, right: str) -> Column:
    equal = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in key]
    return equal[0] & equal[1]


def candle_diff(live: DataFrame, batch: DataFrame, late: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Minutes where live and batch candles differ in trades or volume.

    ``live`` and ``batch`` hold ``symbol``, ``window_start``, ``trades`` and
    ``volume``; ``late`` holds the dropped trades (``symbol``, ``time_ms``).
    A candle missing on one side counts as different; volumes within
    ``rel_tol`` relative are equal.  ``late_rows`` counts dropped trades of
    the minute.
    """
    key = ["symbol", "window_start"]
    # Windows beyond what a timestamp can hold have no start; those of an instrument are compared together.
    lv = live.groupBy(*key).agg(F.sum("trades").alias("live_trades"), F.sum("volume").alias("live_volume"), F.lit(True).alias("_l"))
    bt = batch.groupBy(*key).agg(F.sum("trades").alias("batch_trades"), F.sum("volume").alias("batch_volume"), F.lit(True).alias("_b"))
    late_counts = (
        late.where(F.col("time_ms").isNotNull())
        .groupBy("symbol", millis_to_ts(floor_to_ms(F.col("time_ms"), MS_PER_MINUTE)).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    both = lv.alias("l").join(bt.alias("b"), _same(key, "l", "b"), "full_outer").select(
        *[F.coalesce(f"l.{c}", f"b.{c}").alias(c) for c in key], "live_trades", "live_volume", "_l", "batch_trades", "batch_volume", "_b")
    lvol, bvol = F.col("live_volume"), F.col("batch_volume")
    differs = (
        F.col("_l").isNull() | F.col("_b").isNull()
        | ~F.col("live_trades").eqNullSafe(F.col("batch_trades")) | ~close_to(lvol, bvol, rel_tol)
    )
    return (
        both.where(differs).alias("d")
        .join(late_counts.alias("n"), _same(key, "d", "n"), "left")
        .select(*[f"d.{c}" for c in key], "live_trades", "batch_trades", "live_volume", "batch_volume",
                F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"))
    )


_PRICES = ["open", "high", "low", "close"]
_VALUES = [*_PRICES, "volume"]


def store_drift(docs: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Where the latest documents of each store index differ from rebuilt candles.

    ``docs`` has ``index_name``, ``symbol``, ``window_start``, ``batch_id`` and
    the candle values; documents without a window start are left out, and of a
    minute's revisions only those with the greatest ``batch_id`` count.
    ``state`` is ``changed``, ``no_trades`` for a document without a rebuilt
    candle, or ``missing`` for a rebuilt minute that an index lacks although it
    holds the instrument.
    """
    key = ["index_name", "symbol", "window_start"]
    latest = F.max("batch_id").over(Window.partitionBy(*key))
    stored = (
        docs.where(F.col("window_start").isNotNull()).withColumn("_latest", latest)
        .where(F.col("batch_id").eqNullSafe(F.col("_latest")))
        .select(*key, *[F.col(c).alias(f"store_{c}") for c in _VALUES], F.lit(True).alias("_stored"))
    )
    answered = stored.select("index_name", "symbol").distinct()
    expected = rebuilt.join(answered, "symbol").select(*key, *[F.col(c).alias(f"trade_{c}") for c in _VALUES], F.lit(True).alias("_rebuilt"))
    same = close_to(F.col("store_volume"), F.col("trade_volume"), rel_tol)
    for c in _PRICES:
        same = same & F.col(f"store_{c}").eqNullSafe(F.col(f"trade_{c}"))
    state = F.when(F.col("_stored").isNull(), "missing").when(F.col("_rebuilt").isNull(), "no_trades").when(~same, "changed")
    return (stored.join(expected, key, "full_outer").withColumn("state", state).where(F.col("state").isNotNull())
            .select(*key, "state", *[f"store_{c}" for c in _VALUES], *[f"trade_{c}" for c in _VALUES]))

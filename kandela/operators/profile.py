"""Volume profiles: how much was traded at each price level of a day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.functions.times import trade_date
from kandela.operators.spikes import usual_trades
from kandela.operators.validate import finite_positive

# Sums of the same volumes in another order differ by less than this share of the day's volume.
_ROUNDING = 1e-9


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is evaluated once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _total(volumes: Column) -> Column:
    return F.aggregate(volumes, F.lit(0.0), lambda a, b: a + b)


def _value_area(volumes: Column, share: float) -> Column:
    """The first level and the length of the shortest run of levels that holds ``share`` of all volume."""

    def runs(v: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(v)), lambda n: F.transform(
            F.sequence(F.lit(0), F.size(v) - n), lambda at: F.struct(n.alias("length"), at.alias("at"), _total(F.slice(v, at + 1, n)).alias("volume")))))

    def shortest(enough: Column) -> Column:
        return _bound(F.array_min(enough["length"]), lambda least: F.filter(enough, lambda r: r["length"] == least))

    def fullest(found: Column, slack: Column) -> Column:
        # Runs of one length come in the order of their levels.
        return _bound(F.array_max(found["volume"]), lambda most: F.filter(found, lambda r: r["volume"] >= most - slack)[0])

    def area(v: Column, whole: Column) -> Column:
        enough = F.filter(runs(v), lambda r: r["volume"] >= (share - _ROUNDING) * whole)
        return _bound(enough, lambda e: _bound(shortest(e), lambda found: fullest(found, whole * _ROUNDING)))

    return _bound(volumes, lambda v: _bound(_total(v), lambda whole: area(v, whole)))


def volume_profile(trades: DataFrame, levels: int = 24, share: float = 0.7) -> DataFrame:
    """Per instrument, UTC date and price level the volume bought and sold.

    The day's price range is cut into equal ``levels``, all of which are listed; a day
    with one price has one level.  Mistyped prices take no part.
    ``in_value_area`` marks the shortest run of levels with at least ``share`` of the
    day's volume: of equally short ones that with most volume, then the lowest.
    """
    dated = usual_trades(trades).withColumn("day", trade_date(F.col("time_ms"))).where(F.col("day").isNotNull() & finite_positive(F.col("quantity")))
    # One row for each instrument and date.
    ranges = dated.groupBy("symbol", "day").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    low, high = F.col("low"), F.col("high")
    level = F.when(low == high, 0).otherwise(F.least(F.floor(levels * (F.col("price") - low) / (high - low)), F.lit(levels - 1))).cast("int")
    side = lambda sells: F.coalesce(F.sum(F.when(F.col("is_buyer_maker") == sells, F.col("quantity"))), F.lit(0.0))
    sums = dated.join(ranges, ["symbol", "day"]).groupBy("symbol", "day", "low", "high", level.alias("level")).agg(
        F.sum("quantity").alias("volume"), side(False).alias("buy"), side(True).alias("sell"))
    found = sums.groupBy("symbol", "day", "low", "high").agg(F.map_from_entries(F.collect_list(F.struct("level", F.struct("volume", "buy", "sell")))).alias("at"))
    found = found.withColumn("count", F.when(low == high, 1).otherwise(levels))
    volumes = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda i: F.coalesce(F.try_element_at("at", i)["volume"], F.lit(0.0)))
    area = found.withColumn("volumes", volumes).withColumn("area", _value_area(F.col("volumes"), share))
    rows = area.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    here, width = F.try_element_at("at", F.col("level")), (high - low) / F.col("count")
    amount = lambda name: F.coalesce(here[name], F.lit(0.0))
    first = F.col("area.at")
    return rows.select(
        "symbol", "day", "level", (low + F.col("level") * width).alias("price_from"), (low + (F.col("level") + 1) * width).alias("price_to"),
        amount("volume").alias("volume"), amount("buy").alias("buy_volume"), amount("sell").alias("sell_volume"),
        ((F.col("level") >= first) & (F.col("level") < first + F.col("area.length"))).alias("in_value_area"))

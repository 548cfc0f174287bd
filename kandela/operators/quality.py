"""Feed health: how clean and how timely each instrument's trades arrive.

Per instrument and UTC trade date: rows received, rows the validation rules
quarantine, repeated copies of a trade, and rows whose delivery began more than
an hour after the trade, with the largest such delay.  Every measure is a
mergeable aggregate; the distinct count of trade ids is computed by Spark's
two-level distinct aggregation, so a hot instrument is pre-aggregated before
each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.functions.times import MS_PER_HOUR, trade_date
from kandela.operators.validate import rule_reason

# Deliveries are numbered in hours from this instant (batch_no 0 starts here).
FEED_START = dt.datetime(2023, 10, 23, tzinfo=dt.timezone.utc)


def feed_quality_daily(trades: DataFrame, feed_start: dt.datetime = FEED_START) -> DataFrame:
    start_ms = int(feed_start.timestamp() * 1000)
    delivered_ms = F.lit(start_ms) + F.col("batch_no").cast("long") * F.lit(MS_PER_HOUR)
    delay_ms = F.try_subtract(delivered_ms, F.col("time_ms"))
    day = trade_date(F.col("time_ms"))
    return (
        trades.groupBy("symbol", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(rule_reason().isNotNull()).alias("quarantined"),
            (F.count("trade_id") - F.count_distinct("trade_id")).alias("repeated"),
            F.count_if(delay_ms > F.lit(MS_PER_HOUR)).alias("delayed"),
            (F.max(delay_ms) / F.lit(float(MS_PER_HOUR))).alias("max_delay_hours"),
        )
    )

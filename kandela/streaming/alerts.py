"""Alerts for instruments whose price jumps from one closed candle to the next."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kandela.functions.times import MS_PER_MINUTE, millis_to_ts
from kandela.streaming.candles import advance, start_batches, with_delivery
from kandela.streaming.state import BatchState

_CLOSES = "symbol string, start_ms long, close double"


def start_price_alerts(trades: DataFrame, out_path: str, checkpoint: str, least_change: float = 0.01,
                       trigger: dict | None = None) -> StreamingQuery:
    """Write one row for each closed candle whose close moved by ``least_change`` or more.

    Each instrument's last close is kept in the checkpoint folder, so a candle is
    compared with the one before it however long ago that was.  Candles without
    a finite close above 0 are skipped.  As with the final candles, alerts that
    the next delivery could still change are kept apart and written anew by
    every micro-batch; :func:`read_price_alerts` reads both.  Rows that an earlier
    delivery gets for a candle long closed change no alert.
    """
    state = BatchState(f"{checkpoint}/candles")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = advance(batch, batch_id, state)
        end, close = F.try_add("start_ms", F.lit(MS_PER_MINUTE)), F.col("last.price")
        closed = now.merged().where((end > now.reopened_ms) & (end <= now.closing_ms) & (close > 0) & (close < float("inf"))).select(
            "symbol", "start_ms", close.alias("close"), (end <= now.closed_ms).alias("settled"), F.lit(True).alias("fresh"))
        if batch_id:
            before = spark.read.schema(_CLOSES).parquet(f"{checkpoint}/closes/batch_id={batch_id - 1}")
            closed = closed.unionByName(before.select("*", F.lit(True).alias("settled"), F.lit(False).alias("fresh")))
        last = closed.where("settled").groupBy("symbol").agg(F.max(F.struct("start_ms", "close")).alias("last")).select("symbol", "last.*")
        last.write.mode("overwrite").parquet(f"{checkpoint}/closes/batch_id={batch_id}")

        in_time = Window.partitionBy("symbol").orderBy("start_ms")
        compared = closed.withColumn("previous_ms", F.lag("start_ms").over(in_time)).withColumn("previous_close", F.lag("close").over(in_time))
        alerts = compared.withColumn("change", (F.col("close") - F.col("previous_close")) / F.col("previous_close")).where(
            F.col("fresh") & (F.abs("change") >= least_change))
        for settled, part in ((True, "closed"), (False, "closing")):
            alerts.where(F.col("settled") == settled).select(
                "symbol", millis_to_ts(F.col("start_ms")).alias("window_start"), "close",
                millis_to_ts(F.col("previous_ms")).alias("previous_start"), "previous_close", "change",
            ).write.mode("overwrite").parquet(f"{out_path}/{part}/batch_id={batch_id}")

    return start_batches(with_delivery(trades), write, checkpoint, trigger)


def read_price_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alert once."""
    closing = spark.read.parquet(f"{out_path}/closing")
    # The newest micro-batch may have left no such alert, so its number comes from the files.
    newest = max(int(re.search(r"batch_id=(\d+)", name)[1]) for name in closing.inputFiles())
    return spark.read.parquet(f"{out_path}/closed").unionByName(closing.where(F.col("batch_id") == newest)).drop("batch_id")

"""Side output of the candle streams: the trades that come too late to count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kandela.functions.times import millis_to_ts
from kandela.streaming.candles import with_delivery
from kandela.streaming.deliveries import DELAY_SECONDS, latest_times, mark_deliveries, with_lateness
from kandela.streaming.state import BatchState


def start_late_trades(trades: DataFrame, out_path: str, checkpoint: str, delay_seconds: int = DELAY_SECONDS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's late rows, with the time up to which their delivery was late."""
    columns = list(trades.columns)
    state = BatchState(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.forget(batch.sparkSession, batch_id)
        marks = mark_deliveries(latest_times(batch), batch_id, state, delay_seconds)
        late = with_lateness(batch, marks).where("late")
        late.select(*columns, millis_to_ts(F.col("late_ms")).alias("watermark")).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = with_delivery(trades).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()

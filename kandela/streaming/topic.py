"""Streams from the trade topic: live candles per key and a landed trades table.

Records are read from the earliest offset.  Each record is decoded with the
batch decoder; the key text is the instrument, so old producers' constant key
is one instrument of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kandela.operators.messages import decode, with_decode_status
from kandela.schema import TRADE_COLUMNS
from kandela.sinks.store import CandleStore
from kandela.streaming.candles import start_live_candles

RECORD_KEYS = ("topic", "partition_id", "msg_offset")


def start_topic_candles(records: DataFrame, store: CandleStore, index: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Live one-minute candles per key from topic records, upserted into the store.

    The records of one hour of broker time are one delivery.
    """
    hourly = records.withColumn("delivery", F.floor(F.unix_seconds("msg_time") / 3600).cast("long"))
    return start_live_candles(decode(hourly, carry=("delivery",)), store, index, checkpoint, trigger)


def start_topic_landing(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded records below ``path``; :func:`read_landed` tells trades from unusable records.

    Each micro-batch is parsed and written once, to a folder named after it that
    a retry replaces, so every record lands exactly once.
    """
    decoded = with_decode_status(records, carry=RECORD_KEYS).withColumn("usable", F.col("reason").isNull())

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("usable").parquet(f"{path}/batch_id={batch_id}")

    writer = decoded.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The landed trades, and the records without a usable trade with the cause."""
    landed = spark.read.parquet(path)
    return (landed.where(F.col("usable").cast("boolean")).select(*RECORD_KEYS, "symbol", *TRADE_COLUMNS),
            landed.where(~F.col("usable").cast("boolean")).select(*RECORD_KEYS, "reason", "value_text"))

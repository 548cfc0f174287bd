"""Publishing trade deliveries to the topic as they arrive.

:func:`start_publish` encodes each delivery and hands it to the topic sink;
Spark's checkpoint records which files were published.  :func:`start_capped_publish`
stops publishing after ``cap`` records over the whole life of the query,
across restarts.  It counts per batch instead of routing every record through
a single global-limit task: a ledger in the checkpoint folder holds the running
count, a batch below the cap is written whole and in parallel, and only the
one batch that crosses the cap is ranked to pick exactly the remaining number
of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from kandela.operators.messages import encode
from kandela.operators.ranking import rank_rows
from kandela.sinks.topic import Topic


def start_publish(trades: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every trade of every delivery as one record."""
    return topic.write_stream(encode(trades), checkpoint, trigger or {"availableNow": True})


def _published_before(spark: SparkSession, ledger: str, batch_id: int) -> int:
    for b in range(batch_id - 1, -1, -1):
        try:
            rows = spark.read.parquet(f"{ledger}/batch_id={b}").collect()
        except AnalysisException:
            continue
        return int(rows[0]["published"])
    return 0


def start_capped_publish(trades: DataFrame, topic: Topic, checkpoint: str, cap: int,
                         trigger: dict | None = None) -> StreamingQuery:
    """Publish at most ``cap`` records over the whole query."""
    ledger = f"{checkpoint}/ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _published_before(spark, ledger, batch_id)
        remaining = cap - before
        written = 0
        if remaining > 0:
            size = batch.count()
            if size <= remaining:
                chosen = batch
                written = size
            else:
                ranked = rank_rows(batch, [F.col("time_ms").asc_nulls_last(), F.col("trade_id").asc_nulls_last()])
                chosen = ranked.where(F.col("rank") <= remaining).drop("rank")
                written = remaining
            topic.write_batch_once(encode(chosen), batch_id)
        spark.createDataFrame([(before + written,)], "published bigint").write.mode("overwrite").parquet(
            f"{ledger}/batch_id={batch_id}"
        )

    writer = trades.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()

"""Which streamed trades are late, decided by delivery.

A delivery is a set of rows that belong together, such as an hourly file drop.  A
row is late if its time in whole seconds is at least ``delay`` older than the latest
time of the deliveries up to the one before the previous.  The rule reads only
the deliveries' order, so neither the way that files fall into micro-batches nor a
restart changes which rows count.

The ledger has one row for every delivery so far.  A delivery's limit is fixed when
its first rows come, and rows that reach us later are held to the same limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.times import MS_PER_SECOND, floor_to_ms
from kandela.streaming.state import BatchState

DELAY_SECONDS = 60
_LEDGER = "delivery long, latest_ms long, late_ms long, since long"


def latest_times(batch: DataFrame) -> DataFrame:
    """The latest time of each delivery in ``batch``, in whole seconds."""
    return batch.groupBy("delivery").agg(F.max(floor_to_ms(F.col("time_ms"), MS_PER_SECOND)).alias("latest_ms"))


def mark_deliveries(latest: DataFrame, batch_id: int, state: BatchState, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Every delivery so far with its latest time and the time up to which its rows are late (null: none).

    ``latest`` comes from :func:`latest_times`; ``since`` is the micro-batch that first held the delivery.
    """
    seen = latest.select(F.col("delivery").cast("long").alias("delivery"), "latest_ms", F.lit(None).cast("long").alias("late_ms"),
                         F.lit(batch_id).cast("long").alias("since"))
    if batch_id > 0:
        seen = seen.unionByName(state.read(latest.sparkSession, "deliveries", batch_id - 1, _LEDGER))
    # One row for each delivery, so a single task can order them.
    before = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -2)
    limit = F.max("latest_ms").over(before) - delay_seconds * MS_PER_SECOND
    marks = seen.groupBy("delivery").agg(F.max("latest_ms").alias("latest_ms"), F.max("late_ms").alias("late_ms"), F.min("since").alias("since"))
    marks = marks.withColumn("late_ms", F.when(F.col("since") < batch_id, F.col("late_ms")).otherwise(limit))
    return state.write(marks, "deliveries", batch_id)


def with_lateness(rows: DataFrame, marks: DataFrame, seconds: str = "time_ms") -> DataFrame:
    """``rows`` with the limit ``late_ms`` of their delivery and whether they are ``late``."""
    # One row for each delivery: a bounded broadcast.
    found = rows.join(F.broadcast(marks.select("delivery", "late_ms")), "delivery")
    return found.withColumn("late", F.coalesce(floor_to_ms(F.col(seconds), MS_PER_SECOND) <= F.col("late_ms"), F.lit(False)))

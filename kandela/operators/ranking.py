"""Exact global ranks and top-n without funnelling rows through one task.

``earliest(df, n)`` returns the first ``n`` rows in (time, id) order with a
1-based rank.  It proceeds in three steps:

1. Find the cut-off time: count rows in some thousand equal buckets between
   the least and the greatest time, then again inside the cut-off bucket, down
   to single milliseconds.  Each histogram is a small aggregate whatever the
   times are, and the later ones read only a pushed-down time range.
2. Keep only rows at or before the cut-off: about ``n`` rows plus the ties at
   the cut-off millisecond, whatever the table size.
3. Rank them with a range-partitioned sort: each partition is sorted, its row
   count is known, and a row's rank is the rows of earlier partitions plus its
   position.  Rows equal in the order are spread by their row number.  The sorted candidates are checkpointed to the shared folder so
   counts and positions come from the same partitioning, also after a lost
   executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.times import floor_to_ms
from kandela.workspace import shared_dir

_BUCKETS = 4096
_LEAST = -(2**63)


def _cutoff_time(df: DataFrame, time_col: str, n: int) -> int | None:
    """Smallest time T with at least ``n`` non-null-time rows at or before T.

    None when the table holds fewer than ``n`` rows with a time.
    """
    t = F.col(time_col)
    low, high = df.agg(F.min(t), F.max(t)).first()
    before = 0
    while low is not None:
        width = (high - low) // _BUCKETS + 1
        hist = df.where(t.between(low, high)).groupBy(floor_to_ms(t, width).alias("b")).count().orderBy("b").collect()
        for row in hist:
            if before + row["count"] >= n:
                break
            before += row["count"]
        else:
            return None
        # The lowest bucket of all has no start in 64 bits.
        start = _LEAST if row["b"] is None else row["b"]
        if width == 1:
            return start
        low, high = max(low, start), min(high, (start // width + 1) * width - 1)
    return None


def rank_rows(df: DataFrame, order: list[Column], partitions: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based rank in ``order``, computed across many tasks."""
    spark = df.sparkSession
    shared_dir(spark)
    nparts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [*order, F.col("_row")]
    ordered = df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(nparts, *order).sortWithinPartitions(*order)
    ordered = ordered.checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition of the sorted candidates: a bounded broadcast.
    ranked = positioned.join(F.broadcast(offsets), "_pid")
    return ranked.select(
        *df.columns,
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias(rank_col),
    )


def earliest(df: DataFrame, n: int, time_col: str = "time_ms", id_col: str = "trade_id") -> DataFrame:
    """The first ``n`` rows by time then id (nulls last in both), with ``rank``."""
    t, i = F.col(time_col), F.col(id_col)
    order = [t.asc_nulls_last(), i.asc_nulls_last()]
    cut = _cutoff_time(df, time_col, n)
    candidates = df if cut is None else df.where(t <= F.lit(cut))
    ranked = rank_rows(candidates, order)
    return ranked.where(F.col("rank") <= n)

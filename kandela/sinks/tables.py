"""Parquet tables that are replaced as a whole.

Each write is a version of its own beside the others, and becomes the table in one
step when it is complete (see :mod:`kandela.sinks.versions`).
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.functions.times import trade_date
from kandela.sinks.versions import FolderList


def _versions(path: str) -> str:
    # Hidden, so that nobody reads all versions as one table.
    return f"{path.rstrip('/')}/_versions"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Make ``df`` the table at ``path``; it may read the version it replaces."""
    version = f"v{time.time_ns()}"
    df.write.partitionBy(*partition_by).parquet(f"{_versions(path)}/{version}")
    FolderList(_versions(path)).change(df.sparkSession, lambda _: [version])


def read_replaced(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table that :func:`replace_table` last completed at ``path``."""
    _, names = FolderList(_versions(path)).current(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{_versions(path)}/{name}" for name in names])


def write_trades(trades: DataFrame, path: str, by_date: bool = True) -> None:
    """Replace a trades table, optionally partitioned by UTC trade date.

    With ``by_date`` a ``trade_date`` column becomes the folder layout, so time-range
    reads prune whole folders before opening a file.  It is null for rows
    without a time or with one beyond the dates that Spark can hold.
    """
    if not by_date:
        return replace_table(trades, path)
    return replace_table(trades.withColumn("trade_date", trade_date(F.col("time_ms"))), path, ["trade_date"])

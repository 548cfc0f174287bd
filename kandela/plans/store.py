"""Batch jobs over the candle store: scans, chart data and maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.operators.candles import candles
from kandela.operators.charts import daily_buckets, in_range, minute_buckets, series
from kandela.operators.compare import store_drift
from kandela.operators.store_ops import compact_latest, duplicate_minutes, invalid_docs
from kandela.sinks.tables import read_replaced, replace_table
from kandela.sources.store import opened_near, scan_docs
from kandela.sources.trades import read_table, read_trades
from kandela.workspace import run_dir

# The dashboard's default view: a time range of open times and a context filter.
RANGE_START = dt.datetime(2023, 10, 28, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2023, 10, 31, tzinfo=dt.timezone.utc)
MIN_TRADES = 2


def candle_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of every index as one flat candle table."""
    return scan_docs(read_table(spark, tables_dir, "candle_docs"))


def candles_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles opened in the dashboard range that pass its context filter."""
    return in_range(
        scan_docs(opened_near(read_table(spark, tables_dir, "candle_docs"), RANGE_START, RANGE_END)),
        start=RANGE_START,
        end=RANGE_END,
        predicate=F.col("trades") >= MIN_TRADES,
    )


def chart_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles per symbol and minute of open time, chart's extreme rule."""
    return minute_buckets(candle_store_scan(spark, tables_dir), rule="extreme")


def chart_buckets_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles per symbol and minute, open from the earliest, close from the latest."""
    return minute_buckets(candle_store_scan(spark, tables_dir), rule="ordered")


def chart_rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles on the Europe/Warsaw calendar from stored candles, with direction."""
    return daily_buckets(candle_store_scan(spark, tables_dir), "Europe/Warsaw", rule="ordered")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wick, body and colour per symbol and minute bucket, in time order."""
    return series(chart_buckets(spark, tables_dir))


def compact_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Put the latest documents of the revision log at ``path`` in its place."""
    # With the schema given, an index named like a number stays text.
    replace_table(compact_latest(read_replaced(spark, path, schema)), path, ["index_name"])


def compact_candle_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take over the revision log and compact it to the latest document per index, symbol and minute."""
    path = f"{run_dir(spark, 'compact_candle_revisions')}/store"
    log = candle_store_scan(spark, tables_dir)
    replace_table(log, path, ["index_name"])
    compact_log(spark, path, log.schema)
    return read_replaced(spark, path, log.schema).select(*log.columns)


def duplicate_candle_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes an index holds more than once."""
    return duplicate_minutes(read_table(spark, tables_dir, "candle_docs"))


def invalid_candle_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents breaking candle rules, with every rule broken."""
    return invalid_docs(candle_store_scan(spark, tables_dir))


def store_candles_vs_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes at which a store index differs from the candles rebuilt from all trades."""
    return store_drift(scan_docs(read_table(spark, tables_dir, "stored_candles")), candles(read_trades(spark, tables_dir), "1 minute"))

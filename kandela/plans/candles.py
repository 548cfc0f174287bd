"""Batch candle jobs: candles at several widths, backfill and upsert of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.operators.candles import calendar_day_candles, candles, with_iso_times
from kandela.operators.indicators import closes, indicators
from kandela.operators.profile import volume_profile
from kandela.operators.store_ops import CANDLE_DOC_COLUMNS, doc_id, merge_candles
from kandela.operators.ticker import ticker
from kandela.sinks.store import CandleStore
from kandela.sources.trades import read_table, read_trades
from kandela.workspace import run_dir


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV candles per instrument over every trade."""
    return candles(read_trades(spark, tables_dir), "1 minute", by=["symbol"])


def candles_1m_id_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles with open and close chosen by trade id alone."""
    return candles(read_trades(spark, tables_dir), "1 minute", by=["symbol"], order="id")


def candles_1h_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV candles per instrument."""
    return candles(read_trades(spark, tables_dir), "1 hour", by=["symbol"])


def candles_1d_warsaw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles per instrument on the Europe/Warsaw calendar."""
    return calendar_day_candles(read_trades(spark, tables_dir), "Europe/Warsaw", by=["symbol"])


def candle_indicators_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages, Bollinger bands and relative strength from hourly closes."""
    return indicators(closes(read_trades(spark, tables_dir), "1 hour"))


def ticker_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's past 24 hours at every full hour, with the top gainers."""
    return ticker(read_trades(spark, tables_dir))


def volume_profile_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume bought and sold at each of 24 price levels of a day."""
    return volume_profile(read_trades(spark, tables_dir))


def candle_documents(candles_df: DataFrame) -> DataFrame:
    """Candles with ``start_ms`` as store documents: ISO text times and a ``doc_id`` per (symbol, minute)."""
    docs = with_iso_times(candles_df)
    return docs.select(doc_id(F.col("symbol"), F.col("window_start"), F.col("start_ms")).alias("doc_id"), *CANDLE_DOC_COLUMNS)


def backfill(trades: DataFrame, store: CandleStore, index: str) -> None:
    """Write one-minute candles of ``trades`` into ``index`` as an upsert by (symbol, window_start)."""
    store.write(candle_documents(candles(trades, "1 minute", by=["symbol"], keep_start=True)), index)


def backfill_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the candle store from stored trades; return the index read back."""
    store = CandleStore(run_dir(spark, "backfill_candles"))
    backfill(read_trades(spark, tables_dir), store, "ohlc-backfill")
    return store.read(spark, "ohlc-backfill").select(*CANDLE_DOC_COLUMNS)


def upsert_store_candles(spark: SparkSession, tables_dir: str, index: str = "ohlc-live-v37") -> DataFrame:
    """Merge fresh one-minute candles into an existing upsert index and write it back."""
    raw = read_table(spark, tables_dir, "candle_docs").where(
        (F.col("index_name") == index) & F.col("window").isNotNull() & F.col("window.start").isNotNull()
    )
    # Documents that share an id are numbered, so that all of them stay.
    copies = Window.partitionBy("doc_id").orderBy("open_time", "close_time", "trades", "volume")
    key = F.coalesce("doc_id", doc_id(F.col("symbol"), F.col("window.start")))
    existing = raw.withColumn("doc_id", key).withColumn("copy", F.row_number().over(copies)).select(
        F.when(F.col("copy") > 1, F.concat_ws("#", "doc_id", "copy")).otherwise(F.col("doc_id")).alias("doc_id"),
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "open", "high", "low", "close", "volume", "trades",
        "open_time", "close_time",
        F.col("idx").alias("first_trade_id"),
    )
    store = CandleStore(run_dir(spark, "upsert_store_candles"))
    # The fresh candles are computed once and then serve both sides of the merge.
    backfill(read_trades(spark, tables_dir), store, "fresh")
    store.write(merge_candles(existing, store.read(spark, "fresh")), index)
    return store.read(spark, index).select(*CANDLE_DOC_COLUMNS, "source")

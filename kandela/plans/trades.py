"""Batch jobs over trades: ingest, normalise, validate, de-duplicate, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.functions.times import iso_text, millis_to_ts, parse_iso_instant, seconds_ts
from kandela.operators.candles import candles
from kandela.operators.dedup import dedup_first_delivery
from kandela.operators import orders, spikes
from kandela.operators.history import consolidate
from kandela.operators.messages import decode
from kandela.operators.ranking import earliest
from kandela.operators.quality import feed_quality_daily
from kandela.operators.validate import with_reason
from kandela.schema import TRADES_TABLE_COLUMNS
from kandela.sinks.tables import read_replaced, replace_table
from kandela.sources.csv_lines import check_trade_lines, parse_trade_lines, split_checked, symbol_from_file_name
from kandela.sources.trades import normalize_trades, read_table, read_trades, table_path
from kandela.workspace import run_dir

# The publishers' cap on the number of trades fed to the topic.
PUBLISH_CAP = 500_000
# The archive export holds this instrument only and does not name it.
ARCHIVE_SYMBOL = "ZORB-USDQ"


def ingest_csv_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines and write them once, valid and quarantined ones in folders of their own.

    The result replaces what ``path`` held.  Returns the typed trades and the quarantined lines as read back.
    """
    checked = check_trade_lines(lines).withColumn("line", F.when(~F.col("_valid"), F.col("line")))
    replace_table(checked, path, ["_valid"])
    return split_checked(read_replaced(lines.sparkSession, path, checked.schema))


def ingest_trade_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV export lines -> typed Parquet trades table (read back)."""
    trades, _ = ingest_csv_lines(read_table(spark, tables_dir, "trade_csv"), run_dir(spark, "ingest_trade_csv"))
    return trades


def csv_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles per instrument from the valid CSV export lines."""
    trades, _ = parse_trade_lines(read_table(spark, tables_dir, "trade_csv"))
    with_symbol = trades.withColumn("symbol", symbol_from_file_name(F.col("file_name")))
    return candles(with_symbol, "1 minute", by=["symbol"])


def normalize_trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timestamped archive layout under the normalised names and types."""
    return normalize_trades(spark.read.parquet(table_path(tables_dir, "trade_archive")))


def archive_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles of the archive's single instrument (no symbol column)."""
    return candles(normalize_trade_archive(spark, tables_dir), "1 minute", by=[])


def quarantine_bad_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write usable trades and quarantined trades (with reason) as two tables.

    Returns every row of both, read back, with ``reason`` null for usable rows.
    """
    out = run_dir(spark, "quarantine_bad_trades")
    tagged = with_reason(read_trades(spark, tables_dir))
    replace_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/valid")
    replace_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    valid = read_replaced(spark, f"{out}/valid").withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(read_replaced(spark, f"{out}/quarantine"))


def dedup_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (symbol, trade_id), from its earliest delivery; null ids kept."""
    return dedup_first_delivery(read_trades(spark, tables_dir)).select(*TRADES_TABLE_COLUMNS)


def trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade's time as second and millisecond timestamps and ISO text."""
    t = read_trades(spark, tables_dir)
    ts = seconds_ts(F.col("time_ms"))
    # The text is built once behind a generator and parsed from that column,
    # instead of inlining its expression into every reference the parser makes.
    texts = t.select(
        "trade_id",
        "symbol",
        "time_ms",
        F.inline(F.array(F.struct(ts.alias("ts"), millis_to_ts(F.col("time_ms")).alias("ts_milli"),
                                  iso_text(ts).alias("iso")))),
    )
    return texts.select("*", parse_iso_instant(F.col("iso")).alias("back"))


def earliest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest 500,000 trades in (time, id) order, with their rank."""
    return earliest(read_trades(spark, tables_dir), PUBLISH_CAP)



def trade_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and UTC trade date: rows, quarantined, repeated, delayed rows."""
    return feed_quality_daily(read_trades(spark, tables_dir))


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced more than twice or less than half the day's median, with the minute they spoil."""
    return spikes.price_spikes(read_trades(spark, tables_dir))


def taker_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market orders behind the trades, joined from their fills."""
    return orders.taker_orders(read_trades(spark, tables_dir))


def consolidate_trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one clean history of all trades in the table, exports, archive and topic."""
    exported, _ = parse_trade_lines(read_table(spark, tables_dir, "trade_csv"))
    history = consolidate({
        "trades": read_trades(spark, tables_dir),
        "csv": exported.withColumn("symbol", symbol_from_file_name(F.col("file_name"))),
        "archive": normalize_trade_archive(spark, tables_dir).withColumn("symbol", F.lit(ARCHIVE_SYMBOL)),
        "topic": decode(read_table(spark, tables_dir, "trade_messages")),
    })
    path = f"{run_dir(spark, 'consolidate_trade_history')}/trades"
    replace_table(history, path)
    return read_replaced(spark, path)

"""Batch jobs over topic records: encode, decode, publish, rebuild candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from kandela.operators.candles import candles
from kandela.operators.messages import decode, encode, records_as_trades, undecodable
from kandela.sinks.topic import Topic
from kandela.sources.trades import read_table, read_trades
from kandela.workspace import run_dir

RECORD_KEYS = ("topic", "partition_id", "msg_offset")

# The topic the exchange feed is published to.
TRADE_TOPIC = "exchange.trades"


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade as a topic record: instrument key bytes and JSON value bytes."""
    return encode(read_trades(spark, tables_dir), carry=("trade_id", "symbol", "time_ms"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records as trade rows, any of the three layouts; junk gives nulls."""
    return decode(read_table(spark, tables_dir, "trade_messages"), carry=RECORD_KEYS)


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a usable trade, with the cause, written to a quarantine table."""
    bad = undecodable(read_table(spark, tables_dir, "trade_messages"), carry=RECORD_KEYS)
    path = f"{run_dir(spark, 'undecodable_messages')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_table(trades: DataFrame, topic: Topic) -> None:
    """Publish every trade row as one record, in one distributed write."""
    topic.write_batch(encode(trades))


def publish_trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the whole trades table to a topic and read the records back."""
    topic = Topic(TRADE_TOPIC, path=f"{run_dir(spark, 'publish_trade_table')}/topic")
    publish_table(read_trades(spark, tables_dir), topic)
    return records_as_trades(topic.read_batch(spark))


def topic_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles per key rebuilt from every record of the topic."""
    trades = decode(read_table(spark, tables_dir, "trade_messages"))
    return candles(trades, "1 minute", by=["symbol"])



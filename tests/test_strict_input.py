"""Text that only looks like a trade gives none; odd times stay in the result."""

import pytest
from pyspark.sql import functions as F

from kandela.operators.candles import calendar_day_candles, candles
from kandela.operators.compare import candle_diff
from kandela.operators.messages import with_decode_status
from kandela.operators.quality import feed_quality_daily
from kandela.plans.candles import backfill
from kandela.schema import TRADES_TABLE_SCHEMA
from kandela.sinks.store import CandleStore
from kandela.sinks.tables import read_replaced, write_trades
from kandela.sources.csv_lines import parse_trade_lines
from kandela.workspace import run_dir

GOOD = '{"trade_id":1,"price":2.5,"time_ms":3}'


@pytest.mark.parametrize("text,reason", [
    (GOOD, None), (f" {GOOD}\n", None), ("{}", "no_trade"), (f"{GOOD}garbage", "not_json"), (f"{GOOD}{GOOD}", "not_json"),
    (f"{GOOD},{GOOD}", "not_json"), (f"[{GOOD}]", "not_json"), (GOOD.replace('"', "'"), "not_json"), (GOOD.replace("2.5", "NaN"), "not_json"),
    (GOOD[:-1], "not_json"), ("null", "not_json"), ("", "not_json"), ("12", "not_json"), (None, "null_value"),
])
def test_only_one_whole_object_decodes(spark, text, reason):
    records = spark.createDataFrame([("X", text)], "key string, value string").select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    row = with_decode_status(records).first()
    assert row.reason == reason
    assert row.price == (2.5 if reason is None else None)


def test_padded_whole_numbers_are_quarantined(spark):
    lines = ["1,2,3,4,5,true,true", "\t1,2,3,4,5,true,true", "1,2,3,4,5\t,true,true", " 1 ,2,3,4, 5,true,true"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    trades, quarantine = parse_trade_lines(table)
    assert {r.line_no for r in trades.collect()} == {0, 3} and {r.line_no for r in quarantine.collect()} == {1, 2}


def test_every_time_counts(spark):
    times = [0, 1682899200000000000, 2**63 - 1, -(2**63)]
    trades = spark.createDataFrame([(i, "X", 1.0, 1.0, t) for i, t in enumerate(times)], "trade_id long, symbol string, price double, quantity double, time_ms long")
    found = candles(trades).collect()
    assert len(found) == 4 and sum(r.trades for r in found) == 4 and sum(r.window_start is None for r in found) == 3


# The least and greatest number, nanoseconds for milliseconds, and the first and last days a timestamp can hold.
ODD_TIMES = [-(2**63), 2**63 - 1, 1682899200000000000, -(2**63) // 1000 + 1, (2**63 - 1) // 1000, 0, None]


def test_odd_times_stop_no_job(spark):
    rows = [(i, "X", 1.0, 1.0, 1.0, t, True, True, 0) for i, t in enumerate(ODD_TIMES)]
    trades = spark.createDataFrame(rows, TRADES_TABLE_SCHEMA)
    timed = len(ODD_TIMES) - 1
    store, work = CandleStore(run_dir(spark, "odd-times")), run_dir(spark, "odd-times")
    for _ in range(2):
        backfill(trades, store, "idx")
    docs = store.read(spark, "idx")
    assert docs.count() == docs.select("doc_id").distinct().count() == candles(trades).count() == timed
    assert candle_diff(docs, candles(trades), trades.limit(0)).count() == 0
    # Python has no dates before year 1, so the days stay in Spark.
    assert calendar_day_candles(trades).agg(F.sum("trades")).first()[0] == timed
    assert sum(r.rows for r in feed_quality_daily(trades).collect()) == len(ODD_TIMES)
    write_trades(trades, f"{work}/trades")
    assert read_replaced(spark, f"{work}/trades").count() == len(ODD_TIMES)

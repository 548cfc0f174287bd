"""Candle aggregate on small inputs built here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import Row

from kandela.operators.candles import calendar_day_candles, candles, rollup_candles
from kandela.schema import TRADES_TABLE_SCHEMA

T0 = 1682899200000  # 2023-05-01 00:00:00 UTC


def trades(spark, rows):
    full = [
        Row(trade_id=i, symbol=s, price=p, quantity=q, base_quantity=None, time_ms=t,
            is_buyer_maker=True, is_best_match=True, batch_no=0)
        for (i, s, p, q, t) in rows
    ]
    return spark.createDataFrame(full, TRADES_TABLE_SCHEMA)


def utc(*a):
    return dt.datetime(*a)


# Trades 4 and 5 sit either side of a minute boundary, trade 3 is out of
# order, trade 8 is very late and minute 00:02 is empty.
BOUNDARY_ROWS = [
    (1, "X", 100.0, 1.0, T0 + 100),
    (2, "X", 105.0, 2.0, T0 + 30500),
    (4, "X", 102.0, 1.0, T0 + 59999),
    (5, "X", 103.0, 4.0, T0 + 60000),
    (3, "X", 95.0, 3.0, T0 + 45000),
    (6, "X", 101.0, 1.0, T0 + 190000),
    (7, "X", 104.0, 2.0, T0 + 200000),
    (8, "X", 999.0, 1.0, T0 + 10000),
    (9, "X", 106.0, 1.0, T0 + 250000),
]


def test_minute_candles_any_row_order(spark):
    df = trades(spark, BOUNDARY_ROWS).repartition(3)
    got = {r["window_start"]: r for r in candles(df, "1 minute").collect()}
    assert sorted(got) == [utc(2023, 5, 1, 0, 0), utc(2023, 5, 1, 0, 1), utc(2023, 5, 1, 0, 3), utc(2023, 5, 1, 0, 4)]
    c0 = got[utc(2023, 5, 1, 0, 0)]
    assert (c0.open, c0.high, c0.low, c0.close, c0.volume, c0.trades) == (100.0, 999.0, 95.0, 102.0, 8.0, 5)
    assert c0.open_time == utc(2023, 5, 1, 0, 0, 0) and c0.close_time == utc(2023, 5, 1, 0, 0, 59)
    assert c0.first_trade_id == 1
    c3 = got[utc(2023, 5, 1, 0, 3)]
    assert (c3.open, c3.close, c3.trades, c3.first_trade_id) == (101.0, 104.0, 2, 6)
    assert c3.window_end == utc(2023, 5, 1, 0, 4)


def test_same_millisecond_lower_id_opens_and_null_id_closes(spark):
    rows = [(11, "X", 10.0, 1.0, T0), (10, "X", 9.0, 1.0, T0), (None, "X", 7.0, 1.0, T0), (12, "X", 8.0, 1.0, T0)]
    c = candles(trades(spark, rows), "1 minute").collect()[0]
    assert c.open == 9.0 and c.first_trade_id == 10
    assert c.close == 7.0  # the null id sorts after every id of its millisecond
    assert c.trades == 3


def test_null_time_joins_no_candle_and_null_price_opens(spark):
    rows = [(1, "X", None, 1.0, T0), (2, "X", 5.0, None, T0 + 1), (3, "X", 6.0, 2.0, None)]
    out = candles(trades(spark, rows), "1 minute").collect()
    assert len(out) == 1
    c = out[0]
    assert c.open is None and c.close == 5.0 and c.high == 5.0 and c.low == 5.0
    assert c.volume == 1.0 and c.trades == 2


def test_repeated_rows_count_twice_and_empty_input(spark):
    rows = [(1, "X", 5.0, 1.0, T0), (1, "X", 5.0, 1.0, T0)]
    c = candles(trades(spark, rows), "1 minute").collect()[0]
    assert c.trades == 2 and c.volume == 2.0
    assert candles(trades(spark, []), "1 minute").count() == 0


def test_before_1970_floors(spark):
    rows = [(1, "X", 5.0, 1.0, -1)]
    c = candles(trades(spark, rows), "1 minute").collect()[0]
    assert c.window_start == utc(1969, 12, 31, 23, 59)
    assert c.open_time == utc(1969, 12, 31, 23, 59, 59)


def test_repeated_autumn_hour_stays_apart(spark):
    # Both instants read 02:30 on the Warsaw clock on 2023-10-29.
    rows = [(1, "X", 5.0, 1.0, 1698539400000), (2, "X", 6.0, 1.0, 1698543000000)]
    assert candles(trades(spark, rows), "1 minute").count() == 2


def test_warsaw_day_of_clock_change_lasts_25_hours(spark):
    rows = [(1, "X", 5.0, 1.0, 1698539400000), (2, "X", 6.0, 1.0, 1698543000000)]
    c = calendar_day_candles(trades(spark, rows), "Europe/Warsaw").collect()[0]
    assert c.day == dt.date(2023, 10, 29)
    assert (c.window_end - c.window_start) == dt.timedelta(hours=25)
    assert c.window_start == utc(2023, 10, 28, 22, 0)


@pytest.mark.parametrize("order", ["time", "id"])
def test_hourly_equals_rollup_of_minutes(spark, order):
    df = trades(spark, BOUNDARY_ROWS)
    direct = sorted(tuple(r) for r in candles(df, "1 hour").collect())
    rolled = sorted(tuple(r) for r in rollup_candles(candles(df, "1 minute"), "1 hour").collect())
    assert direct == rolled


def test_id_order_uses_ids_alone(spark):
    rows = [(2, "X", 10.0, 1.0, T0), (1, "X", 20.0, 1.0, T0 + 5000), (3, "X", 30.0, 1.0, T0 + 1000)]
    c = candles(trades(spark, rows), "1 minute", order="id").collect()[0]
    assert (c.open, c.close, c.first_trade_id) == (20.0, 30.0, 1)


def test_candle_prices_within_range(spark):
    df = trades(spark, BOUNDARY_ROWS)
    for c in candles(df, "1 minute").collect():
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high


def test_millisecond_trade_times_on_request(spark):
    rows = [(1, "X", 5.0, 1.0, T0 + 1234), (2, "X", 6.0, 1.0, T0 + 5678)]
    c = candles(trades(spark, rows), "1 minute", precision="milli").collect()[0]
    assert c.open_time == utc(2023, 5, 1, 0, 0, 1, 234000) and c.close_time == utc(2023, 5, 1, 0, 0, 5, 678000)

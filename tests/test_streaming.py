"""Lateness follows deliveries: not micro-batches, restarts or idle time."""

import datetime as dt
from pathlib import Path

import pytest

from kandela.sinks.store import CandleStore
from kandela.sources.trades import stream_trade_files
from kandela.plans.candles import backfill
from kandela.schema import TRADES_TABLE_SCHEMA
from kandela.streaming.alerts import read_price_alerts, start_price_alerts
from kandela.streaming.candles import read_final_candles, start_candle_revisions, start_final_candles, start_live_candles, with_delivery
from kandela.streaming.late import start_late_trades
from kandela.workspace import local_path, run_dir

NANOSECONDS, LEAST = 1682899200000000000, -(2**63)


def deliver(spark, path, *deliveries):
    """Each delivery is a number and the times of its trades in seconds, or in milliseconds if huge."""
    for batch_no, seconds in deliveries:
        rows = [(i, "X", float(i), 1.0, 1.0, s if abs(s) > 10**15 else s * 1000, True, True, batch_no) for i, s in enumerate(seconds)]
        spark.createDataFrame(rows, TRADES_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def minutes(frame):
    return {(r.window_start.minute if r.window_start else None): r.trades for r in frame.collect()}


@pytest.mark.parametrize("legs", [[0, 1, 2, 3, 4], [0, 4], [0, 2, 4]])
@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_late_trades_of_the_watermarks_own_minute(spark, legs, files_per_batch):
    work = run_dir(spark, "streaming-test")
    source = f"{work}/trades"
    all_deliveries = [(0, [200]), (1, [210]), (2, [130, 220]), (3, [400])]
    store = CandleStore(f"{work}/store")
    for first, stop in zip(legs, legs[1:]):
        deliver(spark, source, *all_deliveries[first:stop])
        for start in (
            lambda t: start_live_candles(with_delivery(t), store, "live", f"{work}/c1"),
            lambda t: start_final_candles(t, f"{work}/final", f"{work}/c2"),
            lambda t: start_candle_revisions(t, f"{work}/log", f"{work}/c3"),
            lambda t: start_late_trades(t, f"{work}/late", f"{work}/c4"),
        ):
            start(stream_trade_files(spark, source, files_per_batch=files_per_batch)).awaitTermination()
    assert minutes(store.read(spark, "live")) == {3: 3, 6: 1}
    assert minutes(read_final_candles(spark, f"{work}/final")) == {3: 3}
    revisions = {(r.batch_no, r.trades) for r in spark.read.parquet(f"{work}/log").collect()}
    assert revisions == {(0, 1), (1, 2), (2, 3), (3, 1)}
    late = spark.read.parquet(f"{work}/late").collect()
    assert [(r.time_ms, r.watermark) for r in late] == [(130_000, dt.datetime(1970, 1, 1, 0, 2, 20))]


def test_a_restart_loses_no_trade(spark):
    work = run_dir(spark, "streaming-test")
    store = CandleStore(f"{work}/store")
    for delivery in [(0, [60]), (1, [600]), (2, [300])]:
        deliver(spark, f"{work}/trades", delivery)
        start_live_candles(with_delivery(stream_trade_files(spark, f"{work}/trades")), store, "live", f"{work}/c").awaitTermination()
    assert minutes(store.read(spark, "live")) == {1: 1, 10: 1, 5: 1}


def test_live_revisions_replace_a_backfill(spark):
    work = run_dir(spark, "streaming-test")
    store = CandleStore(f"{work}/store")
    deliver(spark, f"{work}/trades", (0, [60]))
    backfill(spark.read.parquet(f"{work}/trades"), store, "live")
    deliver(spark, f"{work}/trades", (1, [61]))
    start_live_candles(with_delivery(stream_trade_files(spark, f"{work}/trades")), store, "live", f"{work}/c").awaitTermination()
    assert minutes(store.read(spark, "live")) == {1: 2}


def test_times_beyond_timestamps_do_not_stop_a_stream(spark):
    work = run_dir(spark, "streaming-test")
    deliver(spark, f"{work}/trades", (0, [60, NANOSECONDS, LEAST, 2**63 - 1]))
    start_candle_revisions(stream_trade_files(spark, f"{work}/trades"), f"{work}/log", f"{work}/c").awaitTermination()
    log = spark.read.parquet(f"{work}/log").collect()
    assert sum(r.trades for r in log) == 4
    assert sum(r.trades for r in log if r.window_start is None) == 3


@pytest.mark.parametrize("legs", [[0, 1, 2, 3, 4], [0, 4]])
def test_price_alerts_follow_the_settled_close(spark, legs):
    work = run_dir(spark, "streaming-test")
    # (delivery, (second, price)): the third delivery changes a close that had already raised an alert.
    trades = [(0, [(30, 100.0)]), (1, [(70, 110.0), (190, 110.5)]), (2, [(100, 100.5)]), (3, [(400, 50.0), (900, 60.0)])]
    for first, stop in zip(legs, legs[1:]):
        for batch_no, fills in trades[first:stop]:
            rows = [(i, "X", price, 1.0, 1.0, s * 1000, True, True, batch_no) for i, (s, price) in enumerate(fills)]
            spark.createDataFrame(rows, TRADES_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/trades")
        start_price_alerts(stream_trade_files(spark, f"{work}/trades"), f"{work}/alerts", f"{work}/c").awaitTermination()
        if stop == 2:
            assert [r.close for r in read_price_alerts(spark, f"{work}/alerts").collect()] == [110.0]
        if stop == 3:
            assert read_price_alerts(spark, f"{work}/alerts").count() == 0
    found = read_price_alerts(spark, f"{work}/alerts").orderBy("window_start").collect()
    assert [(r.window_start.minute, r.previous_start.minute, r.close, r.previous_close) for r in found] == [(3, 1, 110.5, 100.5), (6, 3, 50.0, 110.5)]


# An earlier delivery gets another trade after its minute has closed.
STRAGGLER = [(0, [60, 61]), (1, [600]), (2, [700]), (3, [800]), (2, [70])]


@pytest.mark.parametrize("legs", [[0, 5], [0, 4, 5], [0, 1, 2, 3, 4, 5]])
def test_a_straggler_completes_its_closed_candle(spark, legs):
    work = run_dir(spark, "streaming-test")
    store = CandleStore(f"{work}/store")
    for first, stop in zip(legs, legs[1:]):
        deliver(spark, f"{work}/trades", *STRAGGLER[first:stop])
        for start in (
            lambda t: start_live_candles(with_delivery(t), store, "live", f"{work}/c1"),
            lambda t: start_final_candles(t, f"{work}/final", f"{work}/c2"),
            lambda t: start_late_trades(t, f"{work}/late", f"{work}/c3"),
        ):
            start(stream_trade_files(spark, f"{work}/trades")).awaitTermination()
    assert minutes(store.read(spark, "live")) == {1: 3, 10: 1, 11: 1, 13: 1}
    assert minutes(read_final_candles(spark, f"{work}/final")) == {1: 3, 10: 1, 11: 1}
    assert spark.read.parquet(f"{work}/late").count() == 0


def test_a_stragglers_own_limit_holds(spark):
    work = run_dir(spark, "streaming-test")
    for deliveries in ([(0, [60]), (1, [600]), (2, [700]), (3, [800])], [(3, [70]), (2, [71])]):
        deliver(spark, f"{work}/trades", *deliveries)
        start_late_trades(stream_trade_files(spark, f"{work}/trades"), f"{work}/late", f"{work}/c").awaitTermination()
    assert [(r.batch_no, r.time_ms) for r in spark.read.parquet(f"{work}/late").collect()] == [(3, 70_000)]


def test_the_checkpoint_keeps_only_what_a_replay_needs(spark):
    work = run_dir(spark, "streaming-test")
    deliver(spark, f"{work}/trades", *[(n, [n * 600]) for n in range(8)])
    trades = with_delivery(stream_trade_files(spark, f"{work}/trades", files_per_batch=1))
    start_live_candles(trades, CandleStore(f"{work}/store"), "live", f"{work}/c").awaitTermination()
    for name in ("seconds", "fresh", "open", "deliveries"):
        kept = sorted(p.name for p in Path(local_path(f"{work}/c/candles/{name}")).iterdir())
        assert kept == ["batch_id=6", "batch_id=7"]

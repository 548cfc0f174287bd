"""Physical plans: pushed filters, pruned reads, one shuffle, no Python."""

import os
import random
import re

import pytest

from kandela.operators.candles import candles
from kandela.plans import candles as C
from kandela.plans import messages as M
from kandela.plans import store as S
from kandela.plans import trades as T
from kandela.schema import TRADES_TABLE_SCHEMA


def _plan(df):
    # Long filter lists are cut off by default.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_minute_candles_plan(spark, data_root):
    plan = _plan(C.candles_1m(spark, os.path.join(data_root, "sf0.01")))
    assert _shuffles(plan) == 1
    assert "partial_min_by" in plan and "partial_sum" in plan
    assert "IsNotNull(time_ms)" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "base_quantity" not in read and "is_buyer_maker" not in read and "batch_no" not in read


def test_context_filter_reaches_the_scan(spark, data_root):
    plan = _plan(S.candles_in_range(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(trades,2)" in plan
    assert "GreaterThanOrEqual(open_time,2023-10-27)" in plan and "LessThan(open_time,2023-11-02)" in plan


@pytest.mark.parametrize(
    "job",
    [C.candles_1m, C.candles_1m_id_order, C.candles_1h_by_symbol, C.candles_1d_warsaw, T.csv_candles_1m,
     T.trade_times, T.dedup_trades, T.trade_feed_quality, M.decode_messages, M.encode_messages,
     M.topic_candles_1m, S.chart_series, S.chart_rollup_daily, S.duplicate_candle_docs, S.invalid_candle_docs],
)
def test_no_python_in_plans(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_hot_bucket_is_combined_before_the_shuffle(spark):
    # One instrument-minute holds a third of the rows.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        sym = "HOT" if hot else f"S{i % 17}"
        t = 1682899200000 + (rng.randrange(60000) if hot else rng.randrange(3_600_000))
        rows.append((i, sym, float(rng.randrange(1, 500)), 1.0, None, t, True, True, 0))
    df = spark.createDataFrame(rows, TRADES_TABLE_SCHEMA).repartition(6)
    out = {(r.symbol, r.window_start): r for r in candles(df, "1 minute").collect()}
    hot = [r for (s, _), r in out.items() if s == "HOT"]
    assert len(hot) == 1 and hot[0].trades == 1000
    first = min((t, i, p) for (i, s, p, _, _, t, _, _, _) in rows if s == "HOT")
    last = max((t, i, p) for (i, s, p, _, _, t, _, _, _) in rows if s == "HOT")
    assert hot[0].open == first[2] and hot[0].close == last[2] and hot[0].first_trade_id == first[1]
    assert "partial_min_by" in _plan(candles(df, "1 minute"))

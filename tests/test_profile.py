"""Volume profiles against plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import median

import pytest

from kandela.operators.profile import volume_profile
from kandela.schema import TRADES_TABLE_SCHEMA
from kandela.sources.trades import read_trades

DAY = 86_400_000


def expected(rows):
    finite = lambda x: x is not None and math.isfinite(x) and x > 0
    days = defaultdict(list)
    for r in rows:
        if r.time_ms is not None and finite(r.price):
            days[r.symbol, r.time_ms // DAY].append(r)
    found = {}
    for (symbol, day), trades in days.items():
        middle = median(t.price for t in trades)
        trades = [t for t in trades if not (t.price > 2 * middle or 2 * t.price < middle) and finite(t.quantity)]
        if not trades or not -719_162 <= day <= 2_932_896:
            continue
        low, high = min(t.price for t in trades), max(t.price for t in trades)
        count = 1 if low == high else 24
        levels = [[0.0, 0.0, 0.0] for _ in range(count)]
        for t in trades:
            at = 0 if count == 1 else min(math.floor(24 * (t.price - low) / (high - low)), 23)
            levels[at][0] += t.quantity
            if t.is_buyer_maker is not None:
                levels[at][2 if t.is_buyer_maker else 1] += t.quantity
        total = sum(v[0] for v in levels)
        for length in range(1, count + 1):
            runs = [sum(v[0] for v in levels[i:i + length]) for i in range(count - length + 1)]
            if max(runs) >= (0.7 - 1e-9) * total:
                first = next(i for i, v in enumerate(runs) if v >= max(runs) - 1e-9 * total)
                break
        for i, sums in enumerate(levels):
            bounds = [low + i * (high - low) / count, low + (i + 1) * (high - low) / count]
            found[symbol, dt.date(1970, 1, 1) + dt.timedelta(day), i] = (*bounds, *sums, first <= i < first + length)
    return found


def check(trades):
    got = {(r.symbol, r.day, r.level): tuple(r)[3:] for r in volume_profile(trades).collect()}
    want = expected(trades.collect())
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:5] == pytest.approx(row[:5], rel=1e-9) and got[key][5] == row[5], key


def test_small_days(spark):
    fills = [("A", 10.0, 1.0, 5, True), ("A", 12.4, 1.0, 5, False), ("A", 12.4, 1.0, 5, False), ("A", 11.0, 1.0, 6, None), ("A", 99.0, 5.0, 6, True),
             ("B", 3.0, 2.0, DAY, True), ("B", 3.0, 2.0, DAY, None), ("B", None, 2.0, DAY, True), ("B", 3.0, 0.0, -1, True), ("B", 3.0, 1.0, None, True),
             ("C", 1.0, 1.0, 2**62, True), ("D", 1.0, 1.0, 0, True), ("D", 1.9, 1.0, 0, True)]
    rows = [(n, s, p, q, None, t, side, None, 0) for n, (s, p, q, t, side) in enumerate(fills)]
    check(spark.createDataFrame(rows, TRADES_TABLE_SCHEMA))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    check(read_trades(spark, os.path.join(data_root, folder)))

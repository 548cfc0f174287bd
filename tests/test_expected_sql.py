"""Batch jobs against DuckDB SQL that states what they return."""

import os

import pytest

from kandela.plans import candles as C
from kandela.plans import messages as M
from kandela.plans import expected_sql as R
from kandela.plans import store as S
from kandela.plans import trades as T
from tests.compare import assert_same_rows, duck

CASES = [
    ("candles_1m", C.candles_1m, R.ONE_MINUTE_CANDLES_SQL),
    ("candles_1m_id_order", C.candles_1m_id_order, R.ID_ORDER_CANDLES_SQL),
    ("candles_1h_by_symbol", C.candles_1h_by_symbol, R.HOURLY_CANDLES_SQL),
    ("candles_1d_warsaw", C.candles_1d_warsaw, R.WARSAW_DAILY_CANDLES_SQL),
    ("normalize_trade_archive", T.normalize_trade_archive, R.NORMALIZED_ARCHIVE_SQL),
    ("archive_candles_1m", T.archive_candles_1m, R.ARCHIVE_CANDLES_SQL),
    ("quarantine_bad_trades", T.quarantine_bad_trades, R.TRADE_RULES_SQL),
    ("trade_times", T.trade_times, R.TRADE_TIMES_SQL),
    ("publish_trade_table", M.publish_trade_table, R.PUBLISHED_TRADES_SQL),
    ("candle_store_scan", S.candle_store_scan, R.STORE_SCAN_SQL),
    ("candles_in_range", S.candles_in_range, R.CANDLES_IN_RANGE_SQL),
    ("chart_buckets", S.chart_buckets, R.CHART_BUCKETS_SQL),
    ("chart_buckets_ordered", S.chart_buckets_ordered, R.CHART_BUCKETS_ORDERED_SQL),
    ("chart_rollup_daily", S.chart_rollup_daily, R.CHART_DAILY_SQL),
    ("chart_series", S.chart_series, R.CHART_SERIES_SQL),
    ("duplicate_candle_docs", S.duplicate_candle_docs, R.DUPLICATE_DOCS_SQL),
    ("trade_feed_quality", T.trade_feed_quality, R.FEED_QUALITY_SQL),
    ("invalid_candle_docs", S.invalid_candle_docs, R.INVALID_DOCS_SQL),
    ("decode_messages", M.decode_messages, R.DECODED_MESSAGES_SQL),
    ("undecodable_messages", M.undecodable_messages, R.UNDECODABLE_MESSAGES_SQL),
    ("topic_candles_1m", M.topic_candles_1m, R.TOPIC_CANDLES_SQL),
    ("price_spikes", T.price_spikes, R.PRICE_SPIKES_SQL),
    ("taker_orders", T.taker_orders, R.TAKER_ORDERS_SQL),
    ("ticker_24h", C.ticker_24h, R.TICKER_SQL),
    ("candle_indicators_1h", C.candle_indicators_1h, R.INDICATORS_SQL),
]


# Candle jobs whose open and close may come from any of several rows tied on
# the ordering key: (source, bucket expression, key columns, order columns).
_MS = "time_ms - (((time_ms % {w}) + {w}) % {w})"
_WARSAW_DAY = "CAST(timezone('Europe/Warsaw', to_timestamp(time_ms / 1000.0)) AS DATE)"
TIED = {
    "candles_1m": ("trades", _MS.format(w=60000), ["symbol"], "time_ms, trade_id"),
    "candles_1h_by_symbol": ("trades", _MS.format(w=3600000), ["symbol"], "time_ms, trade_id"),
    "candles_1m_id_order": ("trades", _MS.format(w=60000), ["symbol"], "trade_id"),
    "candles_1d_warsaw": ("trades", _WARSAW_DAY, ["symbol"], "time_ms, trade_id"),
    "archive_candles_1m": (f"({R.NORMALIZED_ARCHIVE_SQL})", _MS.format(w=60000), [], "time_ms, trade_id"),
}


def _admissible(tables, name):
    """Per candle: every price (and id) of the rows tied at the first and last key."""
    src, bucket, keys, order = TIED[name]
    k = "".join(f"{c}, " for c in keys)
    cols = [c.strip() for c in order.split(",")]
    key_expr = "(" + ", ".join(f"{c} IS NULL, {c}" for c in cols) + ")"
    sql = f"""
    WITH t AS (SELECT *, {bucket} AS b, {key_expr} AS o FROM {src} WHERE time_ms IS NOT NULL),
    e AS (SELECT {k}b, min(o) AS lo, max(o) AS hi FROM t GROUP BY {k}b)
    SELECT {k}t.b,
           list(price) FILTER (WHERE t.o = e.lo) AS opens,
           list(price) FILTER (WHERE t.o = e.hi) AS closes
    FROM t JOIN e USING ({k}b) GROUP BY {k}t.b"""
    return duck(tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    got = job(spark, tables).toPandas()
    want = duck(tables, sql)
    assert list(got.columns) == list(want.columns)
    cols = list(got.columns)
    if name in TIED:
        # Open and close are checked against every tied row below.
        check_ties(got, tables, name)
        cols = [c for c in cols if c not in ("open", "close")]
    assert_same_rows(got, want, cols, ordered=(name == "chart_series"))


def check_ties(got, tables, name):
    src, bucket, keys, _ = TIED[name]
    adm = _admissible(tables, name)
    assert len(adm) == len(got)
    import pandas as pd

    if name == "candles_1d_warsaw":
        def start(r):
            return str(pd.Timestamp(r["day"]).date())

        def norm(b):
            return str(pd.Timestamp(b).date())
    else:
        def start(r):
            return int(r["window_start"].value // 1_000_000)

        def norm(b):
            return int(b)
    allowed = {}
    for rec in adm.to_dict("records"):
        allowed[tuple(rec[c] for c in keys) + (norm(rec["b"]),)] = (rec["opens"], rec["closes"])
    for rec in got.to_dict("records"):
        b = start(rec)
        opens, closes = allowed[tuple(rec[c] for c in keys) + (b,)]
        assert _member(rec["open"], opens), (rec, opens)
        assert _member(rec["close"], closes), (rec, closes)


def _member(v, options):
    import math

    import numpy as np

    def null(x):
        return x is None or x is np.ma.masked or (isinstance(x, float) and math.isnan(x))

    for o in list(options):
        if null(o) and null(v):
            return True
        if not null(o) and not null(v) and o == v:
            return True
    return False



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_merge_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = C.upsert_store_candles(spark, tables).toPandas()
    want = duck(tables, R.UPSERT_STORE_SQL)
    cols = [c for c in got.columns if c not in ("open", "close")]
    assert_same_rows(got, want, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_drift_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    # Where one trade id has several prices, any of them may open or close the rebuilt minute.
    undecided = duck(tables, f"""
        SELECT DISTINCT symbol, make_timestamp(({_MS.format(w=60000)}) * 1000) AS window_start
        FROM (SELECT symbol, time_ms FROM trades WHERE time_ms IS NOT NULL
              GROUP BY symbol, time_ms, trade_id HAVING count(DISTINCT coalesce(price, -1)) > 1)""")
    undecided = set(zip(undecided["symbol"], undecided["window_start"]))

    def decided(rows):
        return rows[[key not in undecided for key in zip(rows["symbol"], rows["window_start"])]]

    got = S.store_candles_vs_trades(spark, tables).toPandas()
    want = duck(tables, R.STORE_DRIFT_SQL)
    assert list(got.columns) == list(want.columns)
    assert {"missing", "no_trades", "changed"} == set(got["state"])
    assert_same_rows(decided(got), decided(want), list(got.columns))

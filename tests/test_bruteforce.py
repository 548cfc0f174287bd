"""Jobs without SQL against plain-Python versions of the same rules."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from kandela.plans import candles as C
from kandela.plans import messages as M
from kandela.plans import trades as T

FOLDERS = ["sf0.01", "odd"]

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _table(data_root, folder, name):
    return pq.read_table(os.path.join(data_root, folder, f"{name}.parquet")).to_pylist()


def parse_line(line):
    """(ok, fields) for one CSV export line; None when blank."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip() == "" or re.fullmatch(r"\s*", line):
        return None
    parts = [p.strip(" ") for p in line.split(",")]
    if len(parts) != 7:
        return False, None
    out = []
    for i, p in enumerate(parts):
        if p == "":
            out.append(None)
        elif i in (0, 4):
            if not INT_RE.match(p) or not (LONG_MIN <= int(p) <= LONG_MAX):
                return False, None
            out.append(int(p))
        elif i in (1, 2, 3):
            if not DEC_RE.match(p) or not math.isfinite(float(p)):
                return False, None
            out.append(float(p))
        else:
            if p.lower() not in ("true", "false"):
                return False, None
            out.append(p.lower() == "true")
    return True, out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_csv_matches_python(spark, data_root, folder):
    rows = _table(data_root, folder, "trade_csv")
    want = {}
    for r in rows:
        res = parse_line(r["line"])
        if res and res[0]:
            want[(r["file_name"], r["line_no"])] = tuple(res[1])
    got = {
        (r.file_name, r.line_no): (r.trade_id, r.price, r.quantity, r.base_quantity, r.time_ms,
                                   r.is_buyer_maker, r.is_best_match)
        for r in T.ingest_trade_csv(spark, os.path.join(data_root, folder)).collect()
    }
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def iso_ms(text):
    m = ISO_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:].ljust(6, "0")
    off = m.group(8)
    try:
        base = dt.datetime(y, mo, d, h, mi, s, int(frac), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        digits = off[1:].replace(":", "")
        hh, mm = int(digits[:2]), int(digits[2:])
        if hh > 18 or mm > 59:
            return None
        base -= sign * dt.timedelta(hours=hh, minutes=mm)
    micros = (base - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return micros // 1000


NAMES = {
    "trade_id": (["trade_id", "ID"], "long"),
    "price": (["price", "PRICE"], "double"),
    "quantity": (["quantity", "QUANTITY"], "double"),
    "base_quantity": (["base_quantity", "BASE_QUANTITY", "BASE QUANTITY"], "double"),
    "is_buyer_maker": (["is_buyer_maker", "IS_BUYER_MAKER", "IS BUYER MAKER"], "bool"),
    "is_best_match": (["is_best_match", "IS_BEST_MATCH", "IS BEST MATCH"], "bool"),
}


def _typed(v, kind):
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX else None
    if kind == "double":
        ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(float(v))
        return float(v) if ok else None
    return v if isinstance(v, bool) else None


def decode_value(value):
    """(fields dict, reason) for one record value."""
    empty = dict.fromkeys(["trade_id", "price", "quantity", "base_quantity", "time_ms", "is_buyer_maker",
                           "is_best_match"])
    if value is None:
        return empty, "null_value"
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return empty, "not_json"
    if not isinstance(obj, dict):
        return empty, "not_json"
    out = dict(empty)
    for field, (names, kind) in NAMES.items():
        for n in names:
            if n in obj and _typed(obj[n], kind) is not None:
                out[field] = _typed(obj[n], kind)
                break
    t = _typed(obj.get("time_ms"), "long")
    if t is None:
        t = _typed(obj.get("TIME"), "long")
    if t is None and isinstance(obj.get("TIME"), str):
        t = iso_ms(obj["TIME"])
    out["time_ms"] = t
    reason = "no_trade" if out["time_ms"] is None or out["price"] is None else None
    return out, reason


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_undecodable_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = _table(data_root, folder, "trade_messages")
    cols = ["trade_id", "price", "quantity", "base_quantity", "time_ms", "is_buyer_maker", "is_best_match"]
    got = {(r.topic, r.partition_id, r.msg_offset): r for r in M.decode_messages(spark, tables).collect()}
    bad = {(r.topic, r.partition_id, r.msg_offset): r.reason for r in M.undecodable_messages(spark, tables).collect()}
    want_bad = {}
    assert len(got) == len(rows)
    for r in rows:
        key = (r["topic"], r["partition_id"], r["msg_offset"])
        fields, reason = decode_value(r["value"])
        g = got[key]
        assert g.symbol == r["key"].decode("utf-8", errors="replace")
        assert tuple(getattr(g, c) for c in cols) == tuple(fields[c] for c in cols), (key, r["value"][:200])
        if reason:
            want_bad[key] = reason
    assert bad == want_bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_matches_python(spark, data_root, folder):
    rows = _table(data_root, folder, "trades")
    best = {}
    nulls = 0
    for r in rows:
        if r["trade_id"] is None:
            nulls += 1
            continue
        k = (r["symbol"], r["trade_id"])
        best[k] = min(best.get(k, r["batch_no"]), r["batch_no"])
    got = T.dedup_trades(spark, os.path.join(data_root, folder)).collect()
    assert sum(1 for r in got if r.trade_id is None) == nulls
    keyed = [r for r in got if r.trade_id is not None]
    assert len(keyed) == len(best)
    assert all(best[(r.symbol, r.trade_id)] == r.batch_no for r in keyed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_earliest_matches_sort(spark, data_root, folder):
    rows = _table(data_root, folder, "trades")

    def key(r):
        return (r["time_ms"] is None, r["time_ms"] or 0, r["trade_id"] is None, r["trade_id"] or 0)

    want = sorted(key(r) for r in rows)[: T.PUBLISH_CAP]
    got = T.earliest_trades(spark, os.path.join(data_root, folder)).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, len(want) + 1))
    assert [key(r.asDict()) for r in sorted(got, key=lambda r: r["rank"])] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_rerun_leaves_same_documents(spark, data_root, folder):
    from kandela.plans.candles import backfill
    from kandela.sinks.store import CandleStore
    from kandela.sources.trades import read_trades
    from kandela.workspace import run_dir

    tables = os.path.join(data_root, folder)
    store = CandleStore(run_dir(spark, "backfill-rerun"))
    trades = read_trades(spark, tables)
    backfill(trades, store, "idx")
    first = sorted(tuple(r) for r in store.read(spark, "idx").collect())
    backfill(trades, store, "idx")
    second = sorted(tuple(r) for r in store.read(spark, "idx").collect())
    assert first == second
    assert len(second) == C.candles_1m(spark, tables).count()


def _duck_candles(frame, keys="symbol"):
    import duckdb

    from kandela.plans.expected_sql import _fixed_candles

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("parsed", frame)
    return con.execute(_fixed_candles("parsed", 60_000, keys=keys)).df()


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_candles_match_python_parse(spark, data_root, folder):
    import pandas as pd

    from tests.compare import assert_same_rows

    recs = []
    for r in _table(data_root, folder, "trade_csv"):
        res = parse_line(r["line"])
        if res and res[0]:
            f = res[1]
            recs.append({"symbol": r["file_name"].split("-trades")[0], "trade_id": f[0], "price": f[1],
                         "quantity": f[2], "time_ms": f[4]})
    frame = pd.DataFrame(recs).astype({"trade_id": "Int64", "time_ms": "Int64", "price": "float64",
                                       "quantity": "float64"})
    want = _duck_candles(frame)
    got = T.csv_candles_1m(spark, os.path.join(data_root, folder)).toPandas()
    assert_same_rows(got, want, list(want.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_candles_match_python_decode(spark, data_root, folder):
    import pandas as pd

    from tests.compare import assert_same_rows

    recs = []
    for r in _table(data_root, folder, "trade_messages"):
        fields, _ = decode_value(r["value"])
        recs.append({"symbol": r["key"].decode("utf-8", errors="replace"), "trade_id": fields["trade_id"],
                     "price": fields["price"], "quantity": fields["quantity"], "time_ms": fields["time_ms"]})
    frame = pd.DataFrame(recs).astype({"trade_id": "Int64", "time_ms": "Int64", "price": "float64",
                                       "quantity": "float64"})
    want = _duck_candles(frame)
    got = M.topic_candles_1m(spark, os.path.join(data_root, folder)).toPandas()
    assert_same_rows(got, want, list(want.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_values_parse_back_to_the_row(spark, data_root, folder):
    fields = ["trade_id", "price", "quantity", "base_quantity", "time_ms", "is_buyer_maker", "is_best_match"]
    rows = _table(data_root, folder, "trades")
    want = sorted(
        (r["symbol"], tuple((f, r[f]) for f in fields if r[f] is not None and not (isinstance(r[f], float) and math.isnan(r[f]))))
        for r in rows
    )
    got = []
    for r in M.encode_messages(spark, os.path.join(data_root, folder)).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) <= set(fields)
        got.append((bytes(r.key).decode("utf-8"), tuple((f, obj[f]) for f in fields if f in obj)))
    assert sorted(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_compaction_keeps_the_latest_revision(spark, data_root, folder):
    from kandela.plans import store as S

    tables = os.path.join(data_root, folder)
    scan = S.candle_store_scan(spark, tables).where("window_start IS NOT NULL").collect()
    best = {}
    for r in scan:
        k = (r.index_name, r.symbol, r.window_start)
        rank = (r.batch_id is not None, r.batch_id or 0, r.trades is not None, r.trades or 0)
        best[k] = max(best.get(k, rank), rank)
    got = S.compact_candle_revisions(spark, tables).collect()
    assert len(got) == len(best)
    for r in got:
        k = (r.index_name, r.symbol, r.window_start)
        assert (r.batch_id is not None, r.batch_id or 0, r.trades is not None, r.trades or 0) == best[k]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consolidated_history_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    fields = ["trade_id", "price", "quantity", "base_quantity", "time_ms", "is_buyer_maker", "is_best_match"]
    sources = {
        "trades": _table(data_root, folder, "trades"),
        "csv": [r.asDict() | {"symbol": r.file_name.split("-trades-")[0]} for r in T.ingest_trade_csv(spark, tables).collect()],
        "archive": [r.asDict() | {"symbol": "ZORBUSDQ"} for r in T.normalize_trade_archive(spark, tables).collect()],
        "topic": [r.asDict() for r in M.decode_messages(spark, tables).collect()],
    }
    held = {}
    for rank, (name, rows) in enumerate(sources.items()):
        for r in rows:
            numbers = [r["price"], r["quantity"]]
            if r["trade_id"] is None or r["time_ms"] is None or any(x is None or not 0 < x < math.inf for x in numbers):
                continue
            order = [rank] + [(r[f] is None, r[f] or 0) for f in ["time_ms", *fields[1:4], *fields[5:]]]
            held.setdefault((r["symbol"].replace("-", ""), r["trade_id"]), []).append((order, name, [r[f] for f in fields[1:]]))
    want = {k: (*min(v, key=lambda x: x[0])[2], [n for n in sources if n in {x[1] for x in v}], len(v)) for k, v in held.items()}
    got = T.consolidate_trade_history(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r.symbol, r.trade_id): (*[r[f] for f in fields[1:]], r.sources, r.copies) for r in got} == want

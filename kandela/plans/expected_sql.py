"""DuckDB SQL stating what the batch jobs return, used to test them.

Each constant runs over the tables registered as views under their own names
(``trades``, ``trade_archive``, ``candle_docs``...).  Times are epoch
arithmetic on milliseconds, floors included, so no time zone setting plays a
part; results are naive UTC timestamps.
"""

from __future__ import annotations


def _pmod(a: str, m: int) -> str:
    return f"((({a}) % {m}) + {m}) % {m}"


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def _candle_aggs(order: str = "time_ms, trade_id NULLS LAST") -> str:
    return f"""
       first(price ORDER BY {order}) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY {order}) AS close,
       sum(quantity) AS volume,
       count(trade_id) AS trades,
       {_ts("min(time_ms) - " + _pmod("min(time_ms)", 1000))} AS open_time,
       {_ts("max(time_ms) - " + _pmod("max(time_ms)", 1000))} AS close_time,
       first(trade_id ORDER BY {order}) AS first_trade_id"""


def _fixed_candles(source: str, width: int, keys: str = "symbol") -> str:
    key_sel = f"{keys}, " if keys else ""
    key_grp = f"{keys}, " if keys else ""
    start = f"time_ms - {_pmod('time_ms', width)}"
    return f"""
SELECT {key_sel}{_ts("s")} AS window_start, {_ts(f"s + {width}")} AS window_end,{_candle_aggs()}
FROM (SELECT *, {start} AS s FROM {source} WHERE time_ms IS NOT NULL)
GROUP BY {key_grp}s"""


# One-minute candles per instrument over every trade.
ONE_MINUTE_CANDLES_SQL = _fixed_candles("trades", 60_000)

# Hourly candles per instrument.
HOURLY_CANDLES_SQL = _fixed_candles("trades", 3_600_000)

# One-minute candles with open and close by trade id alone.
ID_ORDER_CANDLES_SQL = f"""
SELECT symbol, {_ts("s")} AS window_start, {_ts("s + 60000")} AS window_end,
       first(price ORDER BY trade_id NULLS LAST) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_id NULLS LAST) AS close,
       sum(quantity) AS volume, count(trade_id) AS trades,
       {_ts("min(time_ms) - " + _pmod("min(time_ms)", 1000))} AS open_time,
       {_ts("max(time_ms) - " + _pmod("max(time_ms)", 1000))} AS close_time,
       min(trade_id) AS first_trade_id
FROM (SELECT *, time_ms - {_pmod('time_ms', 60000)} AS s FROM trades WHERE time_ms IS NOT NULL)
GROUP BY symbol, s"""

# Daily candles on the Europe/Warsaw calendar.
WARSAW_DAILY_CANDLES_SQL = f"""
SELECT symbol,
       timezone('UTC', timezone('Europe/Warsaw', CAST(day AS TIMESTAMP))) AS window_start,
       timezone('UTC', timezone('Europe/Warsaw', CAST(day + 1 AS TIMESTAMP))) AS window_end,{_candle_aggs()},
       day
FROM (SELECT *, CAST(timezone('Europe/Warsaw', to_timestamp(time_ms / 1000.0)) AS DATE) AS day
      FROM trades WHERE time_ms IS NOT NULL)
GROUP BY symbol, day"""

# The archive's trades under the normalised names.
NORMALIZED_ARCHIVE_SQL = """
SELECT id AS trade_id, price, quantity, base_quantity,
       CAST(floor(epoch_us(trade_time) / 1000) AS BIGINT) AS time_ms,
       is_buyer_maker, is_best_match
FROM trade_archive"""

# One-minute candles of the archive's single instrument.
ARCHIVE_CANDLES_SQL = _fixed_candles(f"({NORMALIZED_ARCHIVE_SQL})", 60_000, keys="")

# Trades with the first validation rule each breaks.
TRADE_RULES_SQL = """
SELECT *, CASE
    WHEN trade_id IS NULL THEN 'null_id'
    WHEN time_ms IS NULL THEN 'null_time'
    WHEN price IS NULL THEN 'null_price'
    WHEN NOT (isfinite(price) AND price > 0) THEN 'bad_price'
    WHEN quantity IS NULL THEN 'null_quantity'
    WHEN NOT (isfinite(quantity) AND quantity > 0) THEN 'bad_quantity'
  END AS reason
FROM trades"""

# Each trade's time as timestamps and ISO text.
TRADE_TIMES_SQL = f"""
SELECT trade_id, symbol, time_ms,
       {_ts("time_ms - " + _pmod("time_ms", 1000))} AS ts,
       {_ts("time_ms")} AS ts_milli,
       strftime({_ts("time_ms - " + _pmod("time_ms", 1000))}, '%Y-%m-%dT%H:%M:%S.000+0000') AS iso,
       {_ts("time_ms - " + _pmod("time_ms", 1000))} AS back
FROM trades"""

# Every trade row published and read back: the instrument as key text.
PUBLISHED_TRADES_SQL = """
SELECT symbol AS key_text, trade_id, price, quantity, base_quantity, time_ms, is_buyer_maker, is_best_match
FROM trades"""

# ISO-8601 text to an instant, the store's accepted forms only.
_ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"


def _iso(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO_RE}') THEN "
        f"timezone('UTC', try_strptime(regexp_replace(regexp_replace({col}, 'Z$', '+00:00'), "
        f"'([+-]\\d{{2}}):?(\\d{{2}})$', '\\1\\2'), "
        f"['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])) END"
    )


# The candle store as one flat table.
STORE_SCAN_SQL = f"""
SELECT index_name, doc_id, batch_id, symbol,
       timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end,
       open, high, low, close, volume, trades,
       {_iso("open_time")} AS open_ts, {_iso("close_time")} AS close_ts,
       idx AS first_trade_id
FROM candle_docs"""

# Stored candles in the dashboard's default range passing its context filter.
CANDLES_IN_RANGE_SQL = f"""
SELECT * FROM ({STORE_SCAN_SQL})
WHERE open_ts >= TIMESTAMP '2023-10-28 00:00:00' AND open_ts < TIMESTAMP '2023-10-31 00:00:00' AND trades >= 2"""

# Stored candles per symbol and minute of open time, extreme rule.
CHART_BUCKETS_SQL = f"""
SELECT symbol, date_trunc('minute', open_ts) AS bucket, count(*) AS documents,
       max(open) AS open, max(high) AS high, min(low) AS low, min(close) AS close
FROM ({STORE_SCAN_SQL}) WHERE open_ts IS NOT NULL
GROUP BY 1, 2"""

# Stored candles per symbol and minute, ordered rule.
CHART_BUCKETS_ORDERED_SQL = f"""
SELECT symbol, date_trunc('minute', open_ts) AS bucket, count(*) AS documents,
       first(open ORDER BY open_ts, open DESC NULLS LAST) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY close_ts DESC, close NULLS LAST) FILTER (WHERE close_ts IS NOT NULL) AS close
FROM ({STORE_SCAN_SQL}) WHERE open_ts IS NOT NULL
GROUP BY 1, 2"""

# Daily Warsaw candles from stored candles, ordered rule, with direction.
CHART_DAILY_SQL = f"""
SELECT *, CASE WHEN open IS NULL OR close IS NULL THEN NULL WHEN open < close THEN 'up' ELSE 'down' END AS direction
FROM (
  SELECT symbol, day,
         timezone('UTC', timezone('Europe/Warsaw', CAST(day AS TIMESTAMP))) AS bucket_start,
         count(*) AS documents,
         first(open ORDER BY open_ts, open DESC NULLS LAST) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY close_ts DESC, close NULLS LAST) FILTER (WHERE close_ts IS NOT NULL) AS close
  FROM (SELECT *, CAST(timezone('Europe/Warsaw', timezone('UTC', open_ts)) AS DATE) AS day
        FROM ({STORE_SCAN_SQL}) WHERE open_ts IS NOT NULL)
  GROUP BY symbol, day)"""

# Chart marks per minute bucket.
CHART_SERIES_SQL = f"""
SELECT symbol, bucket, low AS wick_low, high AS wick_high,
       CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS body_low,
       CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS body_high,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL WHEN open < close THEN 'up' ELSE 'down' END AS direction
FROM ({CHART_BUCKETS_SQL})
ORDER BY symbol, bucket"""

# Minutes an index holds more than once.
DUPLICATE_DOCS_SQL = """
SELECT index_name, symbol, timezone('UTC', "window"."start") AS window_start,
       count(*) AS documents, count(DISTINCT doc_id) AS doc_ids,
       count(DISTINCT (index_name, doc_id, batch_id, symbol, "window", open, high, low, close, volume,
                       trades, open_time, close_time, idx)) = 1 AS identical
FROM candle_docs
WHERE "window" IS NOT NULL AND "window"."start" IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2"""

# Feed health per instrument and UTC trade date.
FEED_QUALITY_SQL = f"""
SELECT symbol,
       CAST(make_timestamp((time_ms - {_pmod('time_ms', 86400000)}) * 1000) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(trade_id) - count(DISTINCT trade_id) AS repeated,
       count(*) FILTER (WHERE 1698019200000 + batch_no * 3600000 - time_ms > 3600000) AS delayed,
       max(1698019200000 + batch_no * 3600000 - time_ms) / 3600000.0 AS max_delay_hours
FROM ({TRADE_RULES_SQL})
GROUP BY 1, 2"""

# Fresh one-minute candles merged into the upsert index ohlc-live-v37.
UPSERT_STORE_SQL = f"""
WITH fresh AS ({ONE_MINUTE_CANDLES_SQL}),
existing AS (
  SELECT symbol, timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end,
         open, high, low, close, volume, trades, open_time, close_time, idx AS first_trade_id
  FROM candle_docs
  WHERE index_name = 'ohlc-live-v37' AND "window" IS NOT NULL AND "window"."start" IS NOT NULL)
SELECT symbol, window_start, window_end, open, high, low, close, volume, trades,
       strftime(open_time, '%Y-%m-%dT%H:%M:%S.000+0000') AS open_time,
       strftime(close_time, '%Y-%m-%dT%H:%M:%S.000+0000') AS close_time,
       first_trade_id, 'trades' AS source
FROM fresh
UNION ALL
SELECT e.*, 'store' AS source FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = e.symbol AND f.window_start = e.window_start)"""

# Stored documents breaking candle rules, with every rule broken, in order.
INVALID_DOCS_SQL = f"""
SELECT index_name, doc_id, batch_id, symbol, window_start, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'no_window' END,
      CASE WHEN open_ts IS NULL THEN 'bad_open_time' END,
      CASE WHEN close_ts IS NULL THEN 'bad_close_time' END,
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
           THEN 'null_value' END,
      CASE WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                AND NOT (low <= open AND open <= high AND low <= close AND close <= high) THEN 'bad_range' END,
      CASE WHEN coalesce(open_ts > close_ts, false)
                OR coalesce(open_ts < window_start, false) OR coalesce(open_ts >= window_end, false)
                OR coalesce(close_ts < window_start, false) OR coalesce(close_ts >= window_end, false)
           THEN 'bad_times' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({STORE_SCAN_SQL}))
WHERE len(reasons) > 0"""


def _json_typed(path: str, kind: str) -> str:
    t = f"json_type(v, '{path}')"
    if kind == "long":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '{path}') AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '{path}') AS DOUBLE) END"
    return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(v, '{path}') AS BOOLEAN) END"


def _json_field(names: list[str], kind: str) -> str:
    parts = ", ".join(_json_typed(f'$."{n}"', kind) for n in names)
    return f"coalesce({parts})"


_TIME_TEXT = "json_extract_string(v, '$.\"TIME\"')"

# Topic records decoded by the three layouts; v is the text when it is one JSON object.
_DECODED_COLUMNS = f"""
       {_json_field(["trade_id", "ID"], "long")} AS trade_id,
       {_json_field(["price", "PRICE"], "double")} AS price,
       {_json_field(["quantity", "QUANTITY"], "double")} AS quantity,
       {_json_field(["base_quantity", "BASE_QUANTITY", "BASE QUANTITY"], "double")} AS base_quantity,
       coalesce({_json_typed('$."time_ms"', "long")}, {_json_typed('$."TIME"', "long")},
                CASE WHEN json_type(v, '$."TIME"') = 'VARCHAR'
                     THEN CAST(floor(epoch_us({_iso(_TIME_TEXT)}) / 1000) AS BIGINT) END) AS time_ms,
       {_json_field(["is_buyer_maker", "IS_BUYER_MAKER", "IS BUYER MAKER"], "bool")} AS is_buyer_maker,
       {_json_field(["is_best_match", "IS_BEST_MATCH", "IS BEST MATCH"], "bool")} AS is_best_match"""

_RECORDS = """
rec_raw AS (SELECT topic, partition_id, msg_offset, msg_time, decode(key) AS symbol, value, decode(value) AS raw
      FROM trade_messages),
rec_text AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS jv FROM rec_raw),
rec_obj AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS v FROM rec_text),
rec AS (SELECT topic, partition_id, msg_offset, msg_time, symbol, value, raw, v IS NOT NULL AS obj,""" + _DECODED_COLUMNS + """
      FROM rec_obj)"""

# Every record as a trade row; unreadable payloads give nulls.
DECODED_MESSAGES_SQL = f"""
WITH {_RECORDS}
SELECT topic, partition_id, msg_offset, symbol, trade_id, price, quantity, base_quantity, time_ms,
       is_buyer_maker, is_best_match
FROM rec"""

# Records without a usable trade, with the cause.
UNDECODABLE_MESSAGES_SQL = f"""
WITH {_RECORDS}
SELECT topic, partition_id, msg_offset,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT obj THEN 'not_json' ELSE 'no_trade' END AS reason,
       raw AS value_text
FROM rec
WHERE value IS NULL OR NOT obj OR time_ms IS NULL OR price IS NULL"""

# One-minute candles per key from every record.
TOPIC_CANDLES_SQL = _fixed_candles(f"(WITH {_RECORDS} SELECT * FROM rec)", 60_000)


_PRICED = "isfinite(price) AND price > 0"

# Trades more than twice or less than half the day's median price.
PRICE_SPIKES_SQL = f"""
WITH priced AS (
  SELECT *, time_ms - {_pmod("time_ms", 86_400_000)} AS day FROM trades WHERE time_ms IS NOT NULL AND {_PRICED}),
medians AS (SELECT symbol, day, median(price) AS median_price FROM priced GROUP BY ALL)
SELECT trade_id, symbol, price, quantity, base_quantity, time_ms, is_buyer_maker, is_best_match, batch_no, median_price,
       {_ts("time_ms - " + _pmod("time_ms", 60_000))} AS window_start
FROM priced JOIN medians USING (symbol, day)
WHERE price > 2 * median_price OR price < median_price / 2"""

# Market orders joined from their distinct fills.
TAKER_ORDERS_SQL = f"""
WITH fills AS (
  SELECT DISTINCT * EXCLUDE (batch_no) FROM trades
  WHERE time_ms IS NOT NULL AND is_buyer_maker IS NOT NULL AND {_PRICED} AND isfinite(quantity) AND quantity > 0)
SELECT symbol, time_ms, if(is_buyer_maker, 'sell', 'buy') AS side, count(*) AS fills, sum(quantity) AS quantity,
       sum(price * quantity) / sum(quantity) AS avg_price, min(price) AS low_price, max(price) AS high_price,
       min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id
FROM fills GROUP BY symbol, time_ms, is_buyer_maker"""

# Chart overlays from hourly closes; the greatest of tied prices closes an hour.
INDICATORS_SQL = f"""
WITH closes AS (
  SELECT symbol, s, last(price ORDER BY time_ms, trade_id NULLS LAST, price NULLS FIRST) AS close
  FROM (SELECT *, time_ms - {_pmod("time_ms", 3_600_000)} AS s FROM trades WHERE time_ms IS NOT NULL) GROUP BY symbol, s),
moves AS (
  SELECT *, close - lag(close) OVER w AS change, row_number() OVER w AS n, list(close) OVER w AS history
  FROM closes WHERE isfinite(close) WINDOW w AS (PARTITION BY symbol ORDER BY s)),
sums AS (
  SELECT *, avg(close) OVER w20 AS mean, stddev_pop(close) OVER w20 AS deviation,
         sum(greatest(change, 0)) OVER w14 AS rises, sum(greatest(-change, 0)) OVER w14 AS falls
  FROM moves
  WINDOW w20 AS (PARTITION BY symbol ORDER BY s ROWS 19 PRECEDING), w14 AS (PARTITION BY symbol ORDER BY s ROWS 13 PRECEDING))
SELECT symbol, {_ts("s")} AS window_start, close,
       CASE WHEN n >= 20 THEN mean END AS sma_20,
       CASE WHEN n >= 20 THEN mean - 2 * deviation END AS band_low,
       CASE WHEN n >= 20 THEN mean + 2 * deviation END AS band_high,
       CASE WHEN n >= 15 AND rises + falls > 0 THEN 100 * rises / (rises + falls) END AS rsi_14,
       list_reduce(history, lambda before, price: before + 2 / 13 * (price - before)) AS ema_12,
       list_reduce(history, lambda before, price: before + 2 / 27 * (price - before)) AS ema_26
FROM sums"""

# Store documents that differ from the candles of all trades, and minutes a store index lacks.
STORE_DRIFT_SQL = f"""
WITH docs AS (
  SELECT *, "window"."start" AT TIME ZONE 'UTC' AS window_start FROM stored_candles WHERE "window"."start" IS NOT NULL),
latest AS (
  SELECT * FROM docs QUALIFY rank() OVER (PARTITION BY index_name, symbol, window_start ORDER BY batch_id DESC NULLS LAST) = 1),
rebuilt AS ({ONE_MINUTE_CANDLES_SQL}),
expected AS (SELECT index_name, r.* FROM rebuilt r JOIN (SELECT DISTINCT index_name, symbol FROM latest) USING (symbol))
SELECT index_name, symbol, window_start,
       CASE WHEN d.index_name IS NULL THEN 'missing' WHEN e.index_name IS NULL THEN 'no_trades' ELSE 'changed' END AS state,
       d.open AS store_open, d.high AS store_high, d.low AS store_low, d.close AS store_close, d.volume AS store_volume,
       e.open AS trade_open, e.high AS trade_high, e.low AS trade_low, e.close AS trade_close, e.volume AS trade_volume
FROM latest d FULL JOIN expected e USING (index_name, symbol, window_start)
WHERE d.index_name IS NULL OR e.index_name IS NULL
   OR (d.open, d.high, d.low, d.close) IS DISTINCT FROM (e.open, e.high, e.low, e.close)
   OR (d.volume IS NULL) <> (e.volume IS NULL)
   OR abs(d.volume - e.volume) > 1e-9 * greatest(abs(d.volume), abs(e.volume))"""


# Every full hour's view of the 24 hours before it.
TICKER_SQL = f"""
WITH t AS (SELECT *, time_ms - {_pmod('time_ms', 3_600_000)} AS h FROM trades
           WHERE time_ms BETWEEN -62135596800000 AND 253402300799999
             AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0),
d AS (SELECT symbol, h + k * 3600000 AS as_of_ms, first(price ORDER BY time_ms, trade_id NULLS LAST, price) AS open_price,
             last(price ORDER BY time_ms, trade_id NULLS LAST, price) AS last_price, max(price) AS high, min(price) AS low,
             sum(quantity) AS volume, sum(price * quantity) AS turnover, count(*) AS trades
      FROM t, range(1, 25) r(k) GROUP BY ALL)
SELECT symbol, {_ts("as_of_ms")} AS as_of, open_price, last_price, 100 * (last_price - open_price) / open_price AS change_pct,
       high, low, volume, turnover, turnover / volume AS avg_price, trades,
       rank() OVER (PARTITION BY as_of_ms ORDER BY 100 * (last_price - open_price) / open_price DESC) AS gain_rank
FROM d"""

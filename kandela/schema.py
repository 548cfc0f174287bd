"""Column names and types of the data model.

Trades carry seven fields in the order of the exchange's CSV exports.  The
normalised names below are used everywhere inside the package; the readers map
the older upper-case, spaced and timestamped layouts onto them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven trade fields, in CSV column order, with their types.
TRADE_FIELDS: list[tuple[str, T.DataType]] = [
    ("trade_id", T.LongType()),
    ("price", T.DoubleType()),
    ("quantity", T.DoubleType()),
    ("base_quantity", T.DoubleType()),
    ("time_ms", T.LongType()),
    ("is_buyer_maker", T.BooleanType()),
    ("is_best_match", T.BooleanType()),
]

TRADE_COLUMNS = [name for name, _ in TRADE_FIELDS]

TRADE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRADE_FIELDS])

# The stored trades table: the seven fields plus the instrument and the
# delivery (hours since the start of the feed) in which the row arrived.
TRADES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("base_quantity", T.DoubleType(), True),
        T.StructField("time_ms", T.LongType(), True),
        T.StructField("is_buyer_maker", T.BooleanType(), True),
        T.StructField("is_best_match", T.BooleanType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
    ]
)

TRADES_TABLE_COLUMNS = [f.name for f in TRADES_TABLE_SCHEMA.fields]

# Names the trade fields have had in earlier layouts, mapped to ours.  Keys are
# compared after lower-casing and turning spaces into underscores.
TRADE_ALIASES: dict[str, str] = {
    "id": "trade_id",
    "trade_id": "trade_id",
    "price": "price",
    "quantity": "quantity",
    "qty": "quantity",
    "base_quantity": "base_quantity",
    "quote_qty": "base_quantity",
    "time": "time_ms",
    "time_ms": "time_ms",
    "trade_time": "time_ms",
    "is_buyer_maker": "is_buyer_maker",
    "is_best_match": "is_best_match",
}

# Topic records, as a message broker hands them out.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Candle columns, in output order, for the timestamp and the text variants.
CANDLE_VALUE_COLUMNS = [
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trades",
    "open_time",
    "close_time",
    "first_trade_id",
]

# Columns of a candle document as the candle store holds it.
STORE_COLUMNS = [
    "index_name",
    "doc_id",
    "batch_id",
    "symbol",
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trades",
    "open_ts",
    "close_ts",
    "first_trade_id",
]

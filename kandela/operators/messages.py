"""Trades to topic records and back.

``encode`` gives one record per trade: the instrument name as key bytes and
the JSON of the seven trade fields as value bytes.  Keying by instrument
spreads records over the topic's partitions while keeping each instrument in
order on one of them.

``decode`` turns records into trade rows and never fails; ``undecodable``
is its side output: the records that carry no usable trade, with the cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.functions.json_codec import (
    decode_trade_json,
    encode_key,
    encode_trade_json,
    parse_trade_json,
    utf8_text,
)
from kandela.schema import TRADE_COLUMNS


def encode(trades: DataFrame, key: Column | None = None, carry: tuple[str, ...] = (),
           charset: str = "UTF-8") -> DataFrame:
    """Records ``key``, ``value`` (binary) for each trade, plus ``carry`` columns.

    The key defaults to the instrument name, which spreads instruments over
    the topic's partitions; pass ``key=F.lit("key")`` for a constant key.
    """
    k = encode_key(F.col("symbol") if key is None else key, charset)
    return trades.select(*[F.col(c) for c in carry], k.alias("key"),
                         encode_trade_json(charset=charset).alias("value"))


def parsed_records(records: DataFrame, carry: tuple[str, ...] = (), keep_value: bool = False,
                   charset: str = "UTF-8") -> DataFrame:
    """Records with their text and JSON parse computed once per record.

    The parse sits behind a generator, so later projections and filters read
    the parsed struct instead of repeating the parse for every field.
    """
    text = utf8_text(F.col("value"), charset)
    once = F.struct(
        utf8_text(F.col("key"), charset).alias("_key_text"),
        text.alias("_text"),
        parse_trade_json(text).alias("_json"),
    )
    extra = [F.col("value").isNull().alias("_null_value")] if keep_value else []
    return records.select(*[F.col(c) for c in carry], *extra, F.inline(F.array(once)))


def _fields(df: DataFrame) -> dict[str, Column]:
    return decode_trade_json(F.col("_text"), F.col("_json"))


def decode(records: DataFrame, carry: tuple[str, ...] = (), charset: str = "UTF-8") -> DataFrame:
    """Trade rows from records: ``carry`` columns, ``symbol`` (key text), trade fields."""
    p = parsed_records(records, carry, charset=charset)
    fields = _fields(p)
    return p.select(*[F.col(c) for c in carry], F.col("_key_text").alias("symbol"),
                    *[fields[c] for c in TRADE_COLUMNS])


def _reason(fields: dict[str, Column]) -> Column:
    return (
        F.when(F.col("_null_value"), "null_value")
        .when(F.col("_json").isNull(), "not_json")
        .when(fields["time_ms"].isNull() | fields["price"].isNull(), "no_trade")
    )


def with_decode_status(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decoded trade rows plus ``reason`` and ``value_text`` of each record.

    One pass serves both the landed trades (null reason) and the quarantine.
    """
    p = parsed_records(records, carry, keep_value=True)
    fields = _fields(p)
    return p.select(
        *[F.col(c) for c in carry],
        F.col("_key_text").alias("symbol"),
        *[fields[c] for c in TRADE_COLUMNS],
        _reason(fields).alias("reason"),
        F.col("_text").alias("value_text"),
    )


def undecodable(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Records without a usable trade: ``carry`` columns, ``reason``, ``value_text``."""
    return (
        with_decode_status(records, carry)
        .select(*[F.col(c) for c in carry], "reason", "value_text")
        .where(F.col("reason").isNotNull())
    )


def records_as_trades(records: DataFrame) -> DataFrame:
    """Read-back view of published records: ``key_text`` and the decoded fields."""
    p = parsed_records(records)
    fields = _fields(p)
    return p.select(F.col("_key_text").alias("key_text"), *[fields[c] for c in TRADE_COLUMNS])

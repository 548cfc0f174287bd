"""The trade wire format: JSON text in UTF-8 bytes.

Encoding writes the seven trade fields under our names and leaves null fields
out.  Decoding accepts three layouts: ours, the older upper-case one with
``TIME`` in epoch milliseconds, and the older spaced one with ``TIME`` as
ISO-8601 text.  A field takes the first present value of the right JSON type
among its names; anything unreadable becomes null and decoding never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kandela.functions.times import parse_iso_instant
from kandela.schema import TRADE_COLUMNS

# Names each trade field may have in a message, in order of preference.
FIELD_NAMES: dict[str, list[str]] = {
    "trade_id": ["trade_id", "ID"],
    "price": ["price", "PRICE"],
    "quantity": ["quantity", "QUANTITY"],
    "base_quantity": ["base_quantity", "BASE_QUANTITY", "BASE QUANTITY"],
    "time_ms": ["time_ms", "TIME"],
    "is_buyer_maker": ["is_buyer_maker", "IS_BUYER_MAKER", "IS BUYER MAKER"],
    "is_best_match": ["is_best_match", "IS_BEST_MATCH", "IS BEST MATCH"],
}

_FIELD_TYPES = {
    "trade_id": "bigint",
    "price": "double",
    "quantity": "double",
    "base_quantity": "double",
    "time_ms": "bigint",
    "is_buyer_maker": "boolean",
    "is_best_match": "boolean",
}


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {typ}" for name, typ in fields)


# One parse reads every name a field may have, typed as the field; a value of
# the wrong JSON type reads as null (partial results).  Names such as "price"
# and "PRICE" differ only in case, so the parsed struct is cast positionally to
# unique names before fields are picked out.
_TYPED_FIELDS = [(n, _FIELD_TYPES[f]) for f, names in FIELD_NAMES.items() for n in names]
_MARKER = "_end"
_TYPED_COLUMNS = ",".join(f"`{n}`:{t}" for n, t in [*_TYPED_FIELDS, (_MARKER, "int")])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_POSITIONAL = {n: f"f{i}" for i, (n, _) in enumerate(_TYPED_FIELDS)}
_POSITIONAL_TYPE = "struct<" + ",".join(f"f{i}:{t}" for i, (_, t) in enumerate(_TYPED_FIELDS)) + ",marker:int>"
# A second parse reads TIME as text, for the layout that sends ISO-8601 text.
_TIME_TEXT_SCHEMA = _ddl([("TIME", "string")])


def utf8_text(b: Column, charset: str = "UTF-8") -> Column:
    """Bytes read as text; for UTF-8, invalid sequences become U+FFFD."""
    if charset.upper().replace("-", "") == "UTF8":
        return F.make_valid_utf8(b.cast("string"))
    return F.decode(b, charset)


def encode_key(symbol: Column, charset: str = "UTF-8") -> Column:
    """Record key: the bytes of the instrument name."""
    return F.encode(symbol, charset)


def encode_trade_json(df_cols: dict[str, Column] | None = None, charset: str = "UTF-8") -> Column:
    """Record value: JSON of the seven trade fields in ``charset``, nulls left out."""
    cols = df_cols or {c: F.col(c) for c in TRADE_COLUMNS}
    packed = F.struct(*[cols[c].alias(c) for c in TRADE_COLUMNS])
    return F.encode(F.to_json(packed), charset)


def _finite(x: Column) -> Column:
    # JSON numbers are always finite; NaN or infinity can only come from a
    # string such as "NaN", which is the wrong JSON type for a number field.
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_trade_json(text: Column) -> Column:
    """The typed parse of a record's JSON text, as one struct column; null unless the text is one JSON object.

    Build it once per record (see :func:`kandela.operators.messages.parsed_records`)
    and pass the column to :func:`decode_trade_json`.
    """
    # Set in an array before a marker, only text that is one whole object leaves two elements with the marker last.
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":1}}]'))
    parsed = F.from_json(marked, f"array<struct<{_TYPED_COLUMNS}>>", _STRICT).cast(f"array<{_POSITIONAL_TYPE}>")

    def record(p: Column) -> Column:
        whole = (F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull() & (F.get(p, F.lit(1)).getField("marker") == 1)
        return F.when(whole, F.get(p, F.lit(0)))

    # As the argument of a function the parse is evaluated once, however often the function reads it.
    return F.transform(F.array(parsed), record)[0]


def decode_trade_json(text: Column, typed: Column | None = None) -> dict[str, Column]:
    """Trade fields decoded from JSON text, as named columns.

    ``typed`` is the result of :func:`parse_trade_json` over ``text``, when it
    has already been computed.  Returns a dict of the seven trade columns.  A
    null, non-JSON or cut-off text gives nulls in all of them.
    """
    if typed is None:
        typed = parse_trade_json(text)
    out: dict[str, Column] = {}
    for field, names in FIELD_NAMES.items():
        vals = [typed.getField(_POSITIONAL[n]) for n in names]
        if _FIELD_TYPES[field] == "double":
            vals = [_finite(v) for v in vals]
        out[field] = F.coalesce(*vals) if len(vals) > 1 else vals[0]
    numeric_time = F.coalesce(typed.getField(_POSITIONAL["time_ms"]), typed.getField(_POSITIONAL["TIME"]))
    # Only records without a numeric time are parsed a second time, for ISO text.
    time_text = F.when(typed.isNotNull(), F.from_json(text, _TIME_TEXT_SCHEMA).getField("TIME"))
    iso_ms = F.unix_millis(parse_iso_instant(time_text))
    out["time_ms"] = F.when(numeric_time.isNotNull(), numeric_time).otherwise(iso_ms)
    return {c: out[c].alias(c) for c in TRADE_COLUMNS}

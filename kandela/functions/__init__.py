"""Column expressions shared by the jobs; all run inside the JVM."""

from kandela.functions.times import (
    floor_to_ms,
    iso_text,
    millis_to_ts,
    parse_iso_instant,
    seconds_ts,
    warsaw_day_bounds,
)
from kandela.functions.json_codec import (
    decode_trade_json,
    encode_key,
    encode_trade_json,
    parse_trade_json,
    utf8_text,
)

__all__ = [
    "floor_to_ms",
    "iso_text",
    "millis_to_ts",
    "parse_iso_instant",
    "seconds_ts",
    "warsaw_day_bounds",
    "decode_trade_json",
    "encode_key",
    "encode_trade_json",
    "parse_trade_json",
    "utf8_text",
]

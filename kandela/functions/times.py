"""Time conversions that do not depend on the session or machine time zone.

Every value is an instant.  Truncation to seconds, minutes or hours is integer
arithmetic on epoch milliseconds (flooring, also before 1970); ISO-8601 text is
built from the UTC calendar date and the time of day, so the text names UTC
whatever ``spark.sql.session.timeZone`` says.  Calendar days of a named zone
go through ``from_utc_timestamp`` / ``to_utc_timestamp``, which shift by the
zone's own offset only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000

_UNITS_MS = {
    "millisecond": 1,
    "second": MS_PER_SECOND,
    "minute": MS_PER_MINUTE,
    "hour": MS_PER_HOUR,
    "day": MS_PER_DAY,
}

# ISO-8601 instants the store accepts: date, 'T', time with an optional
# fraction of up to six digits, then 'Z' or a numeric offset with or without a colon.
# Spark's parser reads one to six fraction digits for SSSSSS, and either
# offset spelling through the two optional offset sections.
ISO_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX][XX]"
ISO_USUAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"

ISO_INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"
)


# Timestamps count microseconds in 64 bits.
_MOST_MS = (2**63 - 1) // 1000
_MOST_SHIFTED = 2**63 - 1 - 2 * MICROS_PER_DAY
# Days of 0001-01-01 and 9999-12-31.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def interval_ms(interval: str) -> int:
    """Width of a fixed interval such as ``"1 minute"`` or ``"4 hours"``, in ms."""
    parts = interval.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"interval must look like '1 minute', got {interval!r}")
    count, unit = int(parts[0]), parts[1].rstrip("s")
    if unit not in _UNITS_MS or count <= 0:
        raise ValueError(f"unsupported interval {interval!r}")
    return count * _UNITS_MS[unit]


def floor_to_ms(ms: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding epoch milliseconds ``ms`` (floor).

    Null if the bucket would start before the least 64-bit number.
    """
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms)))


def trade_date(ms: Column) -> Column:
    """UTC date of epoch milliseconds; null outside years 1 to 9999."""
    day = F.floor(ms / MS_PER_DAY)
    return F.when(day.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(day.try_cast("int")))


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, keeping the milliseconds; null beyond what a timestamp can hold."""
    return F.when(ms.between(-_MOST_MS, _MOST_MS), F.timestamp_millis(ms))


def seconds_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp truncated to the whole second (floor)."""
    return millis_to_ts(floor_to_ms(ms, MS_PER_SECOND))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def iso_text(ts: Column, fraction: bool = True) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` text of an instant, in UTC.

    Built from the UTC date and time of day, so no time zone setting plays a
    part.  With ``fraction=False`` the milliseconds are written as ``.000``.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    rem_ms = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1000)).cast("long")
    hh = (rem_ms / MS_PER_HOUR).cast("long")
    mi = (F.pmod(rem_ms, F.lit(MS_PER_HOUR)) / MS_PER_MINUTE).cast("long")
    ss = (F.pmod(rem_ms, F.lit(MS_PER_MINUTE)) / MS_PER_SECOND).cast("long")
    frac = F.lpad(F.pmod(rem_ms, F.lit(1000)).cast("string"), 3, "0") if fraction else F.lit("000")
    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        _two(hh),
        F.lit(":"),
        _two(mi),
        F.lit(":"),
        _two(ss),
        F.lit("."),
        frac,
        F.lit("+0000"),
    )
    return F.when(ts.isNotNull(), text)


def parse_iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 text names, or null for anything else.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six
    digits, then ``Z``, ``+hhmm``, ``-hhmm``, ``+hh:mm`` or ``-hh:mm``.
    Impossible dates and times, words, empty text and bare numbers give null.
    The offset in the text decides the instant; the session zone does not.
    The pattern check and the parse each read the text once.
    """
    # The store's usual spelling (milliseconds and +0000) takes a fixed
    # pattern, about twice as fast as the one with optional sections.
    usual = (F.length(text) == 28) & text.endswith("+0000")
    parsed = F.when(usual, F.try_to_timestamp(text, F.lit(ISO_USUAL_FORMAT))).otherwise(
        F.try_to_timestamp(text, F.lit(ISO_PARSE_FORMAT))
    )
    return F.when(text.rlike(ISO_INSTANT_PATTERN), parsed)


def _in_zone(convert: Callable[[Column, str], Column], ts: Column, tz: str) -> Column:
    """``ts`` moved by the zone's offset; null within two days of what a timestamp can hold."""
    return F.when(F.unix_micros(ts).between(-_MOST_SHIFTED, _MOST_SHIFTED), convert(ts, tz))


def warsaw_day_bounds(ts: Column, tz: str = "Europe/Warsaw") -> tuple[Column, Column, Column]:
    """Local calendar day of an instant in ``tz``: (day, start, end).

    ``day`` is the local date; ``start`` and ``end`` are the UTC instants of
    that day's local midnight and the next one, so a day with a clock change
    lasts 23 or 25 hours.
    """
    return day_bounds_from_day_num(local_day_num(ts, tz), tz)


def day_bounds_from_day_num(day_num: Column, tz: str) -> tuple[Column, Column, Column]:
    """(date, start instant, end instant) of local day ``day_num`` in ``tz``."""
    start, end = (_in_zone(F.to_utc_timestamp, F.timestamp_micros(F.try_multiply(day, F.lit(MICROS_PER_DAY))), tz) for day in (day_num, day_num + 1))
    return F.date_from_unix_date(day_num.cast("int")), start, end


def local_day_num(ts: Column, tz: str) -> Column:
    """Days since 1970-01-01 of the local calendar date of ``ts`` in ``tz``; the UTC date at the ends of time."""
    local_micros = F.unix_micros(F.coalesce(_in_zone(F.from_utc_timestamp, ts, tz), ts))
    return F.floor(local_micros / F.lit(MICROS_PER_DAY)).cast("long")


def minute_of(ts: Column) -> Column:
    """Start of the UTC minute holding an instant (equal to the local minute in
    any zone whose offset is a whole number of minutes)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))

"""Raw trade CSV exports: positional parsing with a quarantine.

An export line is ``id,price,qty,quote_qty,time_ms,is_buyer_maker,is_best_match``
without quoting.  Lines are validated field by field with JVM-side expressions:
a valid line becomes one typed trade, anything else (headers, junk, cut-off
lines, unparsable fields) goes to the quarantine with its text.  Blank lines
are skipped.  Parsing is a narrow projection, so it splits across any number
of tasks; no line depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.schema import TRADE_COLUMNS

# Characters of a decimal number with an optional exponent.  With only these,
# a cast accepts exactly sign, digits, point and exponent: no NaN, infinity,
# hexadecimal or type suffix.
_DEC_CHARS = "0123456789+-.eE"


def _strip_cr(line: Column) -> Column:
    # Drop exactly one trailing carriage return.
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def parse_trade_lines(lines: DataFrame, line_col: str = "line",
                      keys: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into (trades, quarantine).

    ``trades`` has ``keys`` plus the seven typed trade columns, one row per
    valid line.  ``quarantine`` has ``keys`` plus ``line`` (without the
    trailing carriage return) for every other non-blank line.
    """
    checked = check_trade_lines(lines, line_col, keys)
    return split_checked(checked, keys)


def split_checked(checked: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(trades, quarantine) from the output of :func:`check_trade_lines`."""
    trades = checked.where("_valid").select(*keys, *TRADE_COLUMNS)
    quarantine = checked.where(~F.col("_valid")).select(*keys, "line")
    return trades, quarantine


def check_trade_lines(lines: DataFrame, line_col: str = "line",
                      keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every non-blank line with ``_valid`` and the typed fields (null when invalid)."""
    text = _strip_cr(F.col(line_col))
    base = lines.select(*[F.col(k) for k in keys], text.alias("line")).where(~F.col("line").rlike(r"^\s*$"))
    parts = F.split(F.col("line"), ",", -1)
    fields = [_field(parts, i).alias(f"_f{i}") for i in range(7)]
    staged = base.select("*", F.size(parts).alias("_n"), *fields)

    def as_long(i: int) -> tuple[Column, Column]:
        # An ANSI cast takes an optional sign and base-10 digits within 64 bits.
        s = F.col(f"_f{i}")
        # The cast also trims other white space, which a number may not hold.
        v = F.when(F.translate(s, "+-0123456789", "") == "", s.try_cast("bigint"))
        ok = (s == "") | v.isNotNull()
        return F.when(s != "", v), ok

    def as_double(i: int) -> tuple[Column, Column]:
        s = F.col(f"_f{i}")
        d = F.when(F.translate(s, _DEC_CHARS, "") == "", s.try_cast("double"))
        finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
        ok = (s == "") | finite
        return F.when((s != "") & finite, d), ok

    def as_bool(i: int) -> tuple[Column, Column]:
        s = F.lower(F.col(f"_f{i}"))
        ok = (s == "") | s.isin("true", "false")
        return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False)), ok

    parsers = [as_long, as_double, as_double, as_double, as_long, as_bool, as_bool]
    values, oks = [], [F.col("_n") == 7]
    for i, (name, parse) in enumerate(zip(TRADE_COLUMNS, parsers)):
        v, ok = parse(i)
        values.append(v.alias(name))
        oks.append(ok)
    valid = oks[0]
    for ok in oks[1:]:
        valid = valid & F.coalesce(ok, F.lit(False))
    # Each line is parsed once into a struct behind a generator; a filter on
    # its validity cannot then be pushed down by repeating the parse inline.
    parsed = F.struct(valid.alias("_valid"), *values)
    return staged.select(*[F.col(k) for k in keys], "line", F.inline(F.array(parsed)))


def symbol_from_file_name(file_name: Column) -> Column:
    """Instrument of an export file: the name up to ``-trades`` (``AADUSDQ``)."""
    return F.substring_index(file_name, "-trades", 1)


def read_trade_csv_files(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read trade CSV files by position with the seven-column schema.

    No header.  ``multiline`` stays off by default: with it on, Spark reads
    each file in a single task.  Malformed lines are kept as rows of nulls
    (permissive mode); use :func:`parse_trade_lines` on line tables for a
    quarantine with reasons.
    """
    from kandela.schema import TRADE_SCHEMA

    return (
        spark.read.schema(TRADE_SCHEMA)
        .option("header", "false")
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw CSV files with their file name.

    A convenience for files on disk; line numbers are not known this way, so
    ``line_no`` is null.  The exported line tables carry their own numbers.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )

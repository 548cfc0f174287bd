"""Reading the candle store as one flat candle table.

Documents come from several indices written by different jobs: final candles,
backfills, revision logs and upsert indices.  Each index is read on its own and
the reads are combined by column name, so an index lacking a column gives
nulls for it.  The nested window is flattened and the ISO-8601 time texts are
parsed into instants (null when unreadable).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.functions.times import parse_iso_instant
from kandela.schema import STORE_COLUMNS

_TYPES = {
    "index_name": "string",
    "doc_id": "string",
    "batch_id": "bigint",
    "symbol": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "trades": "bigint",
    "open_ts": "timestamp",
    "close_ts": "timestamp",
    "first_trade_id": "bigint",
}


def _col_or_null(df: DataFrame, name: str, typ: str) -> Column:
    if name in df.columns:
        return F.col(f"`{name}`").cast(typ)
    return F.lit(None).cast(typ)


def _time(df: DataFrame, text_name: str) -> Column:
    if text_name not in df.columns:
        return F.lit(None).cast("timestamp")
    dtype = df.schema[text_name].dataType
    if isinstance(dtype, T.StringType):
        return parse_iso_instant(F.col(text_name))
    return F.col(text_name).cast("timestamp")


def flatten_docs(docs: DataFrame) -> DataFrame:
    """Candle documents as flat rows with parsed times (see ``STORE_COLUMNS``)."""
    if "window" in docs.columns:
        ws, we = F.col("window.start"), F.col("window.end")
    else:
        ws = _col_or_null(docs, "window_start", "timestamp")
        we = _col_or_null(docs, "window_end", "timestamp")
    first_id = F.col("idx") if "idx" in docs.columns else _col_or_null(docs, "first_trade_id", "bigint")
    cols = {
        "window_start": ws,
        "window_end": we,
        "open_ts": _time(docs, "open_time"),
        "close_ts": _time(docs, "close_time"),
        "first_trade_id": first_id,
    }
    out = []
    for name in STORE_COLUMNS:
        c = cols.get(name, None)
        if c is None:
            c = _col_or_null(docs, name, _TYPES[name])
        out.append(c.cast(_TYPES[name]).alias(name))
    return docs.select(*out)


def read_store(spark: SparkSession, index_paths: dict[str, str], fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read every index of a store and combine them as one flat candle table.

    ``index_paths`` maps index names to the path (or resource name) the format
    reads; each read is flattened before the union.
    """
    parts = []
    for name, path in index_paths.items():
        df = spark.read.format(fmt).options(**(options or {})).load(path)
        if "index_name" not in df.columns:
            df = df.withColumn("index_name", F.lit(name))
        parts.append(flatten_docs(df))
    if not parts:
        raise ValueError("no index to read")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def opened_near(docs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Documents whose ``open_time`` text may name an instant in ``[start, end)``.

    The text is compared by its date, so the filter reaches the scan.  An offset
    of up to 18 hours moves the date by at most one day, which the bounds allow
    for; the exact range is left to the parsed time.
    """
    first = start.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
    after = end.astimezone(dt.timezone.utc).date() + dt.timedelta(days=2)
    return docs.where((F.col("open_time") >= first.isoformat()) & (F.col("open_time") < after.isoformat()))


def scan_docs(docs: DataFrame, index_names: Sequence[str] | None = None) -> DataFrame:
    """Flatten a table of documents of many indices, optionally only some indices."""
    if index_names is not None:
        docs = docs.where(F.col("index_name").isin(list(index_names)))
    return flatten_docs(docs)

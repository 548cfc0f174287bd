"""Candle-store maintenance: merge, compaction, duplicates and rule checks.

Every operation groups by the document key (index, instrument, minute) with
mergeable aggregates, so a hot instrument is combined before the shuffle and
no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.schema import STORE_COLUMNS

CANDLE_DOC_COLUMNS = [
    "symbol",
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


def doc_id(symbol: Column, window_start: Column, start_ms: Column | None = None) -> Column:
    """Document id of a candle: ``<symbol>|<window start as ISO text>``.

    A window beyond what a timestamp can hold is named by its epoch milliseconds.
    """
    from kandela.functions.times import iso_text

    start = iso_text(window_start)
    return F.concat_ws("|", symbol, start if start_ms is None else F.coalesce(start, start_ms.cast("string")))


def merge_candles(existing: DataFrame, fresh: DataFrame, keys: tuple[str, ...] = ("symbol", "window_start")) -> DataFrame:
    """Upsert ``fresh`` candles into ``existing`` documents.

    Every fresh key is held once, by the fresh candle (``source='trades'``);
    existing documents of other keys stay as they are (``source='store'``),
    all of them if a key was held more than once.  The anti-join is planned by
    Spark: a shuffle join on the key at scale, a broadcast only when adaptive
    execution measures one side as small.
    """
    cols = ["doc_id", *CANDLE_DOC_COLUMNS]
    # An anti-join needs no distinct keys on its right side.
    kept = existing.join(fresh.select(*keys), list(keys), "left_anti")
    return fresh.select(*cols, F.lit("trades").alias("source")).unionByName(
        kept.select(*cols, F.lit("store").alias("source"))
    )


def compact_latest(docs: DataFrame) -> DataFrame:
    """One document per (index, symbol, window_start): the latest revision.

    Latest means the greatest ``batch_id`` (null counts as lowest), then the
    most trades.  Rows without a window start are left out.
    """
    key = F.struct(
        F.col("batch_id").isNotNull().alias("b0"),
        F.col("batch_id").alias("b"),
        F.col("trades").isNotNull().alias("t0"),
        F.col("trades").alias("t"),
    )
    return (
        docs.where(F.col("window_start").isNotNull())
        .groupBy("index_name", "symbol", "window_start")
        .agg(F.max_by(F.struct(*STORE_COLUMNS), key).alias("_doc"))
        .select(*[F.col(f"_doc.{c}").alias(c) for c in STORE_COLUMNS])
    )


def duplicate_minutes(raw_docs: DataFrame) -> DataFrame:
    """Minutes an index holds more than once, from raw documents.

    ``identical`` is true when every document of the group is equal in every
    column (nulls equal): the least and greatest whole row then coincide.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in raw_docs.columns])
    grouped = (
        raw_docs.where(F.col("window").isNotNull() & F.col("window.start").isNotNull())
        .groupBy("index_name", "symbol", F.col("window.start").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("doc_id").alias("doc_ids"),
            F.min(whole).alias("_lo"),
            F.max(whole).alias("_hi"),
        )
    )
    return grouped.where(F.col("documents") >= 2).select(
        "index_name",
        "symbol",
        "window_start",
        "documents",
        "doc_ids",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def rule_violations(docs: DataFrame) -> Column:
    """Array of the candle rules a flat document breaks, in rule order."""
    ws, we = F.col("window_start"), F.col("window_end")
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    ot, ct = F.col("open_ts"), F.col("close_ts")
    known4 = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    in_range = (lo <= o) & (o <= h) & (lo <= c) & (c <= h)

    def outside(t: Column) -> Column:
        before = t.isNotNull() & ws.isNotNull() & (t < ws)
        after = t.isNotNull() & we.isNotNull() & (t >= we)
        return before | after

    bad_times = (ot.isNotNull() & ct.isNotNull() & (ot > ct)) | outside(ot) | outside(ct)
    checks = [
        ("no_window", ws.isNull() | we.isNull()),
        ("bad_open_time", ot.isNull()),
        ("bad_close_time", ct.isNull()),
        ("null_value", o.isNull() | h.isNull() | lo.isNull() | c.isNull() | F.col("volume").isNull()),
        ("bad_range", known4 & ~in_range),
        ("bad_times", bad_times),
    ]
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def invalid_docs(docs: DataFrame) -> DataFrame:
    """Documents breaking at least one rule, with every rule they break."""
    return (
        docs.select("index_name", "doc_id", "batch_id", "symbol", "window_start",
                    rule_violations(docs).alias("reasons"))
        .where(F.size("reasons") > 0)
    )

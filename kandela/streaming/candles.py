"""Streaming candles: final, live and the revision log.

One pass over a micro-batch sums its trades by instrument, second and delivery.
Everything else follows from these sums: which deliveries came, which trades are
late by the rule of :mod:`kandela.streaming.deliveries`, and the partial candles of
each minute.

Partial candles of windows that later deliveries can still change pass from one
micro-batch to the next.  Those of closed windows go to an archive by UTC day.  If
an earlier delivery gets further rows for a closed window, the archived parts are
read back for the few days concerned, so the candle is whole again.  A
retried micro-batch starts from the same state and replaces what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kandela.functions.times import MS_PER_DAY, MS_PER_MINUTE, MS_PER_SECOND, floor_to_ms, millis_to_ts
from kandela.operators.candles import finish_candles, merge_partials, partial_aggregates
from kandela.operators.messages import decode, encode
from kandela.plans.candles import candle_documents
from kandela.sinks.store import CandleStore
from kandela.streaming.deliveries import DELAY_SECONDS, mark_deliveries, with_lateness
from kandela.streaming.state import BatchState

_WINDOW = ["symbol", "start_ms"]


@dataclass
class CandleBatch:
    """Partial candles of one micro-batch by delivery, those from before it, and the bounds of closed windows.

    Windows that end at or before ``closed_ms`` get no trade of a new delivery any
    more; ``reopened_ms`` is that bound as it was before this micro-batch.  Those that
    end at or before ``closing_ms`` have closed by the latest time seen.
    """

    fresh: DataFrame
    before: DataFrame
    reopened_ms: int
    closed_ms: int
    closing_ms: int

    def merged(self) -> DataFrame:
        """All windows as they stand now, and whether this batch touched them."""
        both = self.before.withColumn("touched", F.lit(False)).unionByName(self.fresh.drop("delivery").withColumn("touched", F.lit(True)))
        return both.groupBy(*_WINDOW).agg(*merge_partials(), F.max("touched").alias("touched"))

    def revisions(self) -> DataFrame:
        """Each touched window as it stood after each delivery."""
        rows = self.before.withColumn("delivery", F.lit(None).cast("long")).unionByName(self.fresh)
        so_far = Window.partitionBy(*_WINDOW).orderBy(F.asc_nulls_first("delivery")).rowsBetween(Window.unboundedPreceding, 0)
        return rows.select(*_WINDOW, "delivery", *merge_partials(so_far)).where(F.col("delivery").isNotNull())


def _candles(partials: DataFrame, *extra: str) -> DataFrame:
    flat = partials.select(
        *_WINDOW, *extra, "high", "low", "volume", "trades", F.col("first.price").alias("open"), F.col("last.price").alias("close"),
        F.col("first.i").alias("first_trade_id"), F.col("first.t").alias("first_ms"), F.col("last.t").alias("last_ms"))
    start = F.col("start_ms")
    return finish_candles(flat, ["symbol"], millis_to_ts(start), millis_to_ts(F.try_add(start, F.lit(MS_PER_MINUTE))), extra=[F.col(c) for c in extra])


def advance(batch: DataFrame, batch_id: int, state: BatchState, delay_seconds: int = DELAY_SECONDS) -> CandleBatch:
    """Take in one micro-batch of trades with a ``delivery``; keep the open windows and archive the closed ones."""
    spark = batch.sparkSession
    state.forget(spark, batch_id)
    second = floor_to_ms(F.col("time_ms"), MS_PER_SECOND)
    seconds = state.write(batch.groupBy("symbol", "delivery", second.alias("second_ms"), F.col("time_ms").isNotNull().alias("timed"))
                          .agg(*partial_aggregates()), "seconds", batch_id)
    marks = mark_deliveries(seconds.groupBy("delivery").agg(F.max("second_ms").alias("latest_ms")), batch_id, state, delay_seconds)
    counted = with_lateness(seconds.where("timed"), marks, "second_ms").where(~F.col("late"))
    fresh = state.write(counted.groupBy("symbol", floor_to_ms(F.col("second_ms"), MS_PER_MINUTE).alias("start_ms"), "delivery")
                        .agg(*merge_partials()), "fresh", batch_id)

    bounds = marks.agg(F.max("late_ms").alias("closed"), F.max(F.when(F.col("since") < batch_id, F.col("late_ms"))).alias("before"),
                       F.max("latest_ms").alias("latest")).first()
    never = -(2**62)
    closed, reopened = (never if bound is None else bound for bound in (bounds["closed"], bounds["before"]))
    closing = never if bounds["latest"] is None else bounds["latest"] - delay_seconds * MS_PER_SECOND

    parts = fresh.drop("delivery")
    still_open = state.read(spark, "open", batch_id - 1, parts.schema) if batch_id else parts.limit(0)
    end, day = F.try_add("start_ms", F.lit(MS_PER_MINUTE)), F.floor(F.col("start_ms") / MS_PER_DAY).cast("long")
    current = still_open.unionByName(parts).groupBy(*_WINDOW).agg(*merge_partials())
    state.write(current.where(F.coalesce(end > closed, F.lit(True))), "open", batch_id)
    state.archive(current.where(end <= closed).withColumn("day", day), "closed", batch_id)

    stragglers = fresh.where(end <= reopened)
    days = [row["day"] for row in stragglers.select(day.alias("day")).distinct().collect()]
    if days:
        archived = state.archived(spark, "closed", days, batch_id, parts.schema)
        still_open = still_open.unionByName(archived.join(stragglers.select(*_WINDOW), _WINDOW, "left_semi"))
    return CandleBatch(fresh, still_open, reopened, closed, closing)


def start_batches(trades: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Pass each micro-batch to ``handle``; by default take in what has arrived and stop."""
    writer = trades.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def with_delivery(trades: DataFrame) -> DataFrame:
    return trades.withColumn("delivery", F.col("batch_no").cast("long"))


def start_final_candles(trades: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each candle when no later delivery can change its window.

    Should an earlier delivery get further rows for it, the candle is written again
    and the newer one counts.

    Windows that have closed by the latest time but could still get a trade from
    the next delivery are kept apart; every micro-batch writes them anew.
    :func:`read_final_candles` reads both.
    """

    state = BatchState(f"{checkpoint}/candles")

    def write(batch: DataFrame, batch_id: int) -> None:
        now = advance(batch, batch_id, state)
        end = F.try_add("start_ms", F.lit(MS_PER_MINUTE))
        merged = now.merged().drop("touched")
        _candles(merged.where(end <= now.closed_ms), "start_ms").write.mode("overwrite").parquet(f"{out_path}/closed/batch_id={batch_id}")
        closing = merged.where((end > now.closed_ms) & (end <= now.closing_ms))
        _candles(closing).write.mode("overwrite").parquet(f"{out_path}/closing/batch_id={batch_id}")

    return start_batches(with_delivery(trades), write, checkpoint, trigger)


def read_final_candles(spark: SparkSession, out_path: str) -> DataFrame:
    """Every closed candle once."""
    closing, closed = (spark.read.parquet(f"{out_path}/{part}") for part in ("closing", "closed"))
    latest = closed.agg(F.max("batch_id")).first()[0]
    batches = closing.agg(F.max("batch_id")).first()[0]
    newest = max((b for b in (latest, batches) if b is not None), default=-1)
    columns = [c for c in closing.columns if c != "batch_id"]
    final = closed.groupBy(*_WINDOW).agg(F.max_by(F.struct(*columns), "batch_id").alias("candle")).select("candle.*")
    return final.unionByName(closing.where(F.col("batch_id") == newest).select(*columns))


def start_live_candles(trades: DataFrame, store: CandleStore, index: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Upsert every touched candle into the store after each micro-batch.

    ``trades`` has a ``delivery`` column; see :func:`with_delivery`.
    """

    state = BatchState(f"{checkpoint}/candles")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = advance(batch, batch_id, state).merged().where("touched")
        store.write(candle_documents(_candles(touched, "start_ms")), index)

    return start_batches(trades, upsert, checkpoint, trigger)


def round_trip(trades: DataFrame) -> DataFrame:
    """Trades passed through the record encoding and back (the wire format)."""
    return decode(encode(trades, carry=("delivery",)), carry=("delivery",))


def start_candle_revisions(trades: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log every candle that a delivery touched, as it stood after that delivery."""

    state = BatchState(f"{checkpoint}/candles")

    def log(batch: DataFrame, batch_id: int) -> None:
        revisions = _candles(advance(batch, batch_id, state).revisions(), "delivery")
        rows = revisions.withColumn("batch_no", F.col("delivery").cast("int")).drop("delivery")
        rows.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return start_batches(with_delivery(trades), log, checkpoint, trigger)

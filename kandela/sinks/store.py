"""The candle store: named indices of candle documents.

With a document-store connector (``fmt`` set to its format name) a write is
an indexing request keyed by ``doc_id``, which the store treats as an upsert.

On files, an index is a log of segments, ``<index>/segment=<n>/``, numbered by
the clock for every writer alike and partitioned by the UTC day of the window.
Reading takes the latest segment's document for every id, which makes each
write an upsert: a retried micro-batch or a rerun of a backfill writes its
documents again and adds no copies, and of a backfill and a stream the one that
wrote last counts.  Reading some days opens only their folders.

A list names the segments that count (see :mod:`kandela.sinks.versions`), so
readers never see half a write, and :meth:`CandleStore.compact` can put one
segment of current documents in place of many while writers go on.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.functions.times import trade_date
from kandela.sinks.versions import FolderList

_PLACE = ("segment", "window_day")
_EPOCH = dt.date(1970, 1, 1)


def _day_number(day: dt.date) -> int:
    return (day - _EPOCH).days


@dataclass
class CandleStore:
    root: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    _lists: dict[str, FolderList] = field(default_factory=dict, repr=False, compare=False)

    def index_path(self, index: str) -> str:
        return f"{self.root.rstrip('/')}/{index}"

    def _segments(self, index: str) -> FolderList:
        return self._lists.setdefault(index, FolderList(self.index_path(index)))

    def _write_segment(self, docs: DataFrame, index: str, number: int) -> str:
        name = f"segment={number}"
        day = F.unix_date(trade_date(F.unix_millis("window_start")))
        # Few files for each day; Spark splits a day that is too large for one.
        dated = docs.withColumn("window_day", day).hint("rebalance", F.col("window_day"))
        dated.write.partitionBy("window_day").parquet(f"{self.index_path(index)}/{name}")
        return name

    def write(self, docs: DataFrame, index: str) -> None:
        """Upsert ``docs``, which have a ``doc_id`` and a ``window_start`` column, into ``index``."""
        if self.fmt != "parquet":
            (docs.write.format(self.fmt).options(**{"es.mapping.id": "doc_id", **self.options})
             .mode("append").save(index))
            return
        name = self._write_segment(docs, index, time.time_ns() // 1000)
        self._segments(index).change(docs.sparkSession, lambda names: [*names, name])

    def _log(self, spark: SparkSession, index: str, names: Sequence[str], days: Sequence[dt.date] | None = None) -> DataFrame:
        path = self.index_path(index)
        log = spark.read.option("basePath", path).parquet(*[f"{path}/{name}" for name in names])
        return log if days is None else log.where(F.col("window_day").isin([_day_number(day) for day in days]))

    def read_log(self, spark: SparkSession, index: str, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Every live segment's documents, with the ``segment`` number."""
        return self._log(spark, index, self._segments(index).current(spark)[1], days).drop("window_day")

    def read(self, spark: SparkSession, index: str, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Current documents of ``index``, or only those of windows that start on the given UTC ``days``."""
        if self.fmt != "parquet":
            return spark.read.format(self.fmt).options(**self.options).load(index)
        return self._latest(spark, index, self._segments(index).current(spark)[1], days)

    def _latest(self, spark: SparkSession, index: str, names: Sequence[str], days: Sequence[dt.date] | None = None) -> DataFrame:
        log = self._log(spark, index, names, days)
        columns = [c for c in log.columns if c not in _PLACE]
        if len(names) == 1:
            # A segment holds a document once.
            return log.select(*columns)
        latest = F.max_by(F.struct(*columns), "segment").alias("_d")
        return log.groupBy("doc_id").agg(latest).select("_d.*")

    def compact(self, spark: SparkSession, index: str) -> None:
        """Put one segment of current documents in place of the segments that ``index`` has now.

        What other writers add meanwhile stays and still counts as newer.  If this
        fails midway, the index is as it was.
        """
        segments = self._segments(index)
        _, old = segments.current(spark)
        if len(old) < 2:
            return
        newest = max(int(name.split("=")[1]) for name in old)
        merged = self._write_segment(self._latest(spark, index, old), index, newest + 1)
        segments.change(spark, lambda names: [merged, *(name for name in names if name not in old)])

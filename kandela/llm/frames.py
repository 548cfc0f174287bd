"""DataFrame helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.workspace import run_dir, shared_dir

BROADCAST_BYTES = 32 << 20


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps start from the written rows, also after an executor is lost.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def beside(side: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``side`` of a join, marked for broadcast only if its counted rows fit ``limit`` bytes.

    Beyond that the join shuffles both sides.  ``side`` should be a stored table.
    """
    return F.broadcast(side) if side.count() * row_bytes <= limit else side


def map_columns(frame: DataFrame, schema: str, function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of ``frame``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return frame.mapInArrow(each, schema)


def hash_sample(frame: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` of the distinct ``key`` values, one row for each, picked by a hash of the first.

    No task sorts the table: the share of the hashes to keep follows from the
    estimated number of distinct keys.  A table with fewer is kept whole.
    """
    draw = F.xxhash64(key[0])
    distinct = frame.agg(F.approx_count_distinct(F.xxhash64(*key), 0.02)).first()[0]
    if distinct > rows:
        frame = frame.where(draw < F.lit(int(2**64 * (rows / distinct)) - 2**63))
    return frame.dropDuplicates(list(key))


def in_order(frame: DataFrame, *order: str) -> DataFrame:
    """``frame`` range-partitioned and sorted by ``order``, kept in the checkpoint folder."""
    shared_dir(frame.sparkSession)
    return frame.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def running_totals(ordered: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_before``: the sum of ``column`` over all earlier rows of the global order.

    ``ordered`` comes from :func:`in_order`.  Each partition's total is one row
    for the driver; the rows themselves are summed where they lie.
    """
    part = F.spark_partition_id()
    totals = ordered.groupBy(part.alias("part")).agg(*[F.sum(c).alias(c) for c in columns]).orderBy("part").collect()
    begins: dict[int, list[int]] = {}
    at = [0] * len(columns)
    for row in totals:
        begins[row["part"]] = at
        at = [a + row[c] for a, c in zip(at, columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = list(begins.get(TaskContext.get().partitionId(), [0] * len(columns)))
        for batch in batches:
            arrays = list(batch.columns)
            for k, c in enumerate(columns):
                values = batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).astype(np.int64)
                after = np.cumsum(values) + sums[k]
                arrays.append(pa.array(after - values))
                sums[k] = int(after[-1]) if len(after) else sums[k]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, *(f"{c}_before" for c in columns)])

    sums_schema = [T.StructField(f"{c}_before", T.LongType()) for c in columns]
    return ordered.mapInArrow(add, T.StructType([*ordered.schema.fields, *sums_schema]))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")

"""The trade topic as a sink and a source.

A topic is addressed by a :class:`Topic`: a broker format (``kafka``) with its
servers and topic name, or a folder of Parquet record files with the same
``key`` / ``value`` columns, which is what tests and offline replays use.
Batch publishing is one distributed write; streaming publishing is a
checkpointed query.  Records are keyed by instrument, so records with equal
keys share a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: What the open files of one task buffer together.
_BUFFER_BYTES = 128 << 20


@dataclass
class Topic:
    """Where records live: ``fmt="kafka"`` with servers, or a Parquet folder."""

    name: str
    fmt: str = "parquet"
    path: str | None = None
    servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 8

    def _broker_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.servers or "", "topic": self.name}
        opts.update(self.options)
        return opts

    def _records(self, records: DataFrame) -> DataFrame:
        # Records with equal keys land in the same partition, as a broker's
        # key partitioner would place them.
        part = F.pmod(F.hash(F.col("key")), F.lit(self.partitions)).alias("partition_id")
        return records.select(F.lit(self.name).alias("topic"), part, "key", "value")

    @contextmanager
    def _open_partitions(self, spark: SparkSession) -> Iterator[dict[str, str]]:
        """Writes keep a file open for each partition; gives their options.

        Otherwise every task would first sort its records by partition, which
        holds all of them in memory.
        """
        before = spark.conf.get(_OPEN_FILES)
        spark.conf.set(_OPEN_FILES, str(self.partitions))
        try:
            yield {"parquet.block.size": str(max(_BUFFER_BYTES // self.partitions, 1 << 20))}
        finally:
            spark.conf.set(_OPEN_FILES, before)

    def write_batch(self, records: DataFrame) -> None:
        """Publish ``records`` (``key``, ``value``) in one distributed write."""
        if self.fmt == "kafka":
            records.select("key", "value").write.format("kafka").options(**self._broker_options()).save()
            return
        with self._open_partitions(records.sparkSession) as options:
            self._records(records).write.mode("append").options(**options).partitionBy("partition_id").parquet(self.path)

    def write_batch_once(self, records: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch; on a folder topic a retry replaces the batch."""
        if self.fmt == "kafka":
            self.write_batch(records)
            return
        with self._open_partitions(records.sparkSession) as options:
            self._records(records).write.mode("overwrite").options(**options).partitionBy("partition_id").parquet(
                f"{self.path}/batch_id={batch_id}"
            )

    def write_stream(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Publish a stream of records; progress is kept in ``checkpoint``."""
        if self.fmt == "kafka":
            writer = records.select("key", "value").writeStream.format("kafka").options(**self._broker_options())
        else:
            writer = self._records(records).writeStream.format("parquet").option("path", self.path)
        writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """Every record of the topic, from the earliest offset."""
        if self.fmt == "kafka":
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers or "")
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .options(**self.options)
                .load()
                .withColumnRenamed("partition", "partition_id")
                .withColumnRenamed("offset", "msg_offset")
                .withColumnRenamed("timestamp", "msg_time")
            )
        return spark.read.parquet(self.path)

    def read_stream(self, spark: SparkSession, schema=None, files_per_batch: int | None = None) -> DataFrame:
        """The topic as a stream from the earliest offset."""
        if self.fmt == "kafka":
            return (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers or "")
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .options(**self.options)
                .load()
                .withColumnRenamed("partition", "partition_id")
                .withColumnRenamed("offset", "msg_offset")
                .withColumnRenamed("timestamp", "msg_time")
            )
        reader = spark.readStream.format("parquet")
        if schema is not None:
            reader = reader.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self.path)

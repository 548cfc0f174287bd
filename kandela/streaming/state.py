"""What a streaming job keeps between its micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.workspace import exists, remove


class BatchState:
    """Small tables, one folder for each name and micro-batch, and an archive by day.

    A micro-batch reads what the one before it left and replaces its own folders
    when it is retried.  Older folders serve no replay: those that this object
    wrote go when the micro-batch after next begins.  After a restart the last few of
    the earlier run stay.
    """

    def __init__(self, root: str):
        self.root = root
        self._written: dict[str, int] = {}

    def write(self, frame: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write ``frame`` and return it as read back."""
        path = f"{self.root}/{name}/batch_id={batch_id}"
        frame.write.mode("overwrite").parquet(path)
        self._written[path] = batch_id
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def read(self, spark: SparkSession, name: str, batch_id: int, schema: T.StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def forget(self, spark: SparkSession, batch_id: int) -> None:
        """Remove what no replay can need once ``batch_id`` has begun."""
        for path in [path for path, written in self._written.items() if written < batch_id - 1]:
            remove(spark, path)
            del self._written[path]

    def archive(self, frame: DataFrame, name: str, batch_id: int) -> None:
        """Add ``frame``, which has a ``day`` column, to the archive ``name``; a retry replaces its rows."""
        dated = frame.withColumn("batch_id", F.lit(batch_id).cast("long"))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{self.root}/{name}")

    def archived(self, spark: SparkSession, name: str, days: Sequence[int], batch_id: int, schema: T.StructType) -> DataFrame:
        """What the micro-batches before ``batch_id`` archived for ``days``; no other day is listed or read."""
        base = f"{self.root}/{name}"
        paths = [f"{base}/day={day}" for day in days if exists(spark, f"{base}/day={day}")]
        if not paths:
            return spark.createDataFrame([], schema)
        whole = T.StructType([*schema.fields, T.StructField("day", T.LongType()), T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(whole).option("basePath", base).parquet(*paths)
        return rows.where(F.col("batch_id") < batch_id).select(*schema.names)

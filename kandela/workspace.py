"""Where jobs write their outputs, checkpoints and intermediate tables.

Every job writes below the shared folder the cluster names in
``spark.checkpoint.dir``, never below a machine-local temporary folder, so that
outputs and checkpoints survive the loss of any executor.  Only a local-mode
session without that setting (a test or a laptop) gets a fresh folder of its
own, which is then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster session without the setting; a local session gets a
    new folder of its own.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    registered = spark.sparkContext.getCheckpointDir()
    if base and not registered:
        # DataFrame.checkpoint() needs the folder registered with the context.
        spark.sparkContext.setCheckpointDir(base)
    base = base or registered
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for its outputs"
        )
    base = tempfile.mkdtemp(prefix="kandela-")
    spark.sparkContext.setCheckpointDir(base)
    spark.conf.set(_CHECKPOINT_KEY, base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/kandela/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = hadoop_path(spark, path)
    return files.exists(found)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the caller made in this run."""
    files, found = hadoop_path(spark, path)
    files.delete(found, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools can open the same folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

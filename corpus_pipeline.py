"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the documents that the stage before it kept, and the
folder with the other tables.  Its result is written as Parquet and read again
as the next stage's documents.  All but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kandela.llm.benchmark_overlap import without_items
from kandela.llm.frames import documents, stored
from kandela.llm.mixing import mixed_documents
from kandela.llm.near_duplicates import without_near_duplicates
from kandela.llm.sharding import shard_documents
from kandela.llm.weak_quality import good_documents

SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat the documents of small sources so that all sources reach their weights."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each document, of nearly equal bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

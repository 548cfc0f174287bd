"""Mix the sources of a corpus to temperature-scaled weights.

A source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come) and the results are normalised.  The exponent is
bisected: the largest one whose weights reach a target entropy, given as a part
of the entropy of equal weights, and not below the one at which the source
repeated most stays within ``most_repeats``.

The largest source is used once and the others are repeated in proportion, so
no document is left out.  A source is read as a stream of epochs, each a fresh
permutation of its documents, up to its token budget.  The streams are cut into
blocks that hold every source at its weight, and each block is shuffled.

Tokens are white-space separated words; a null or empty text counts as one.
Documents without a source form a source of their own.  Rows that agree in id
and source move together.  An empty table gives an empty mixture.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.llm.frames import beside, documents, in_order, running_totals, stored


@dataclass(frozen=True)
class SizeClass:
    """Sources of about the same size: their number and mean tokens."""

    sources: int
    tokens: float


def entropy(classes: list[SizeClass], exponent: float) -> float:
    """Entropy in nats of the weights that ``exponent`` gives."""
    largest = max(c.tokens for c in classes)
    raised = [(c.sources, (c.tokens / largest) ** exponent) for c in classes]
    total = sum(n * x for n, x in raised)
    return -sum(n * x / total * math.log(x / total) for n, x in raised if x > 0)


def _largest(holds, steps: int = 60) -> float:
    """Bisect for the largest exponent in [0, 1] at which ``holds``, which is true up to some point."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def fit_exponent(classes: list[SizeClass], target_entropy: float, most_repeats: float) -> float:
    goal = target_entropy * math.log(max(sum(c.sources for c in classes), 1))
    by_entropy = _largest(lambda a: entropy(classes, a) >= goal - 1e-12)
    ratio = min(c.tokens for c in classes) / max(c.tokens for c in classes)
    by_repeats = _largest(lambda a: ratio ** (a - 1) > most_repeats)
    return max(by_entropy, by_repeats if ratio ** -1 > most_repeats else 0.0)


def mixture(docs: DataFrame, target_entropy: float = 0.9, most_repeats: float = 4.0,
            block_tokens: int = 1_000_000) -> DataFrame:
    """One row for each use of a document: epoch, block, place in the block and the source's weight."""
    words = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")
    keys = stored(docs.select("doc_id", "source", words.alias("tokens")).groupBy("doc_id", "source")
                  .agg(F.sum("tokens").alias("tokens")), "mixing-documents")
    sources = keys.groupBy(F.col("source").alias("from")).agg(F.sum("tokens").alias("source_tokens"))
    by_size = sources.groupBy(F.round(F.log("source_tokens") * 32)).agg(
        F.count(F.lit(1)).alias("n"), F.avg("source_tokens").alias("tokens"), F.max("source_tokens").alias("largest")).collect()
    classes = [SizeClass(r["n"], r["tokens"]) for r in by_size] or [SizeClass(1, 1.0)]
    exponent = fit_exponent(classes, target_entropy, most_repeats)
    largest = max([r["largest"] for r in by_size], default=1)
    sources = sources.withColumn("repeats", F.greatest(F.lit(1.0), F.pow(F.col("source_tokens") / largest, F.lit(exponent - 1))))
    sources = stored(sources.withColumn("budget", F.col("source_tokens") * F.col("repeats")), "mixing-sources")
    total = sources.agg(F.sum("budget")).first()[0] or 1.0
    blocks = max(1, math.ceil(total / block_tokens))

    uses = (keys.join(beside(sources, 100), F.col("source").eqNullSafe(F.col("from")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("repeats") - 1e-9).cast("int"))))
            .select("doc_id", "source", "tokens", "source_tokens", "repeats", "budget", "epoch",
                    F.xxhash64("doc_id", "epoch").alias("draw")))
    streams = running_totals(in_order(uses, "source", "epoch", "draw", "doc_id"), ["tokens"])
    begins = streams.groupBy(F.col("source").alias("from")).agg(F.min("tokens_before").alias("begin"))
    begins = beside(stored(begins, "mixing-begins"), 100)
    offset = F.col("tokens_before") - F.col("begin")
    placed = (streams.join(begins, F.col("source").eqNullSafe(F.col("from")))
              .where((F.col("epoch") <= F.floor(F.col("repeats") + 1e-9)) | (offset < F.col("budget")))
              .withColumn("block", F.least(F.floor(offset / F.col("budget") * blocks), F.lit(blocks - 1)).cast("int")))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("draw", "block"), "doc_id", "source")
    return placed.select("doc_id", "source", "tokens", "epoch", "block", (F.row_number().over(shuffled) - 1).alias("position"),
                         (F.col("budget") / total).alias("weight"))


def mixed_documents(docs: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixture` uses it."""
    uses = mixture(docs, **options).groupBy(F.col("doc_id").alias("id"), F.col("source").alias("from")).agg(
        F.count(F.lit(1)).cast("int").alias("uses"))
    uses = beside(stored(uses, "mixing-uses"), 60)
    # Packed, so that no column of the documents can clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    rows = rows.join(uses, F.col("document.doc_id").eqNullSafe(F.col("id")) & F.col("document.source").eqNullSafe(F.col("from")))
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("document.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of every document in a mixture at nine tenths of the greatest entropy."""
    return mixture(documents(spark, tables_dir))

"""Contiguous shards of nearly equal size in bytes.

Documents stand in one global order: by the hash of their text, then by id, so
equal texts are neighbours.  Each range partition sums its bytes, the sums of
the partitions before it give every document its offset, and the order is cut
where the offset passes equal shares of the total.  The cuts are a few keys, so
assigning a document to a shard needs neither a join nor a shuffle.

Equal texts share a shard.  A small group that a cut would split goes whole to
the next shard.  Large groups, above ``whole_group`` of a shard's share, are few;
they are dealt first, each to the emptiest shard, and stand at its beginning.
The other documents fill what room the shards have left.  Only a group that is too
large for the room in any shard is cut, between two ids.

Null texts count as empty.  Rows that agree in text and id always share a
shard.  An empty table has no cuts and no rows.  A column ``shard`` that the
documents already have is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import documents, in_order, running_totals

_LEAST, _GREATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Cut:
    """The first key of a shard; ``doc_id`` is None where a whole group of equal texts moves."""

    text_key: int
    doc_id: int | None


@dataclass(frozen=True)
class Plan:
    """The cuts of the global order, and the shard of each large group that stands outside it."""

    cuts: list[Cut] = field(default_factory=list)
    groups: dict[int, int] = field(default_factory=dict)


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, plus one for the record's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _keys(docs: DataFrame) -> list[Column]:
    return [F.xxhash64("text").alias("text_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("id_key")]


def ordered_sizes(docs: DataFrame) -> DataFrame:
    """Ids and sizes in the global order, with the bytes before each."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *_keys(docs), text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return running_totals(in_order(rows, "text_key", "id_key"), ["size"])


def deal_groups(sizes: dict[int, int], shards: int, share: int) -> tuple[dict[int, int], list[int]]:
    """Give each group, largest first, to the shard with the most room; also the room that is left."""
    room, placed = [share] * shards, {}
    for key, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        shard = max(range(shards), key=lambda k: (room[k], -k))
        if size <= room[shard]:
            placed[key] = shard
            room[shard] -= size
    return placed, room


def plan_shards(sizes: DataFrame, shards: int, whole_group: float = 0.05) -> Plan:
    """Where :func:`ordered_sizes` is cut so that ``shards`` shards get equal bytes."""
    share = -(-(sizes.agg(F.sum("size")).first()[0] or 0) // shards)
    if not share:
        return Plan()
    large = sizes.groupBy("text_key").agg(F.sum("size").alias("size"), F.min("size_before").alias("begin")).where(F.col("size") > whole_group * share)
    found = {r["text_key"]: r for r in large.collect()}
    groups, room = deal_groups({k: r["size"] for k, r in found.items()}, shards, share)
    outside = sorted((found[k]["begin"], found[k]["size"]) for k in groups)
    targets, filled = [], 0
    for left in room[:-1]:
        filled += left
        at = filled
        for begin, size in outside:
            at += size if begin <= at else 0
        targets.append(at)
    begin, end = F.col("size_before"), F.col("size_before") + F.col("size")
    at_cut = F.exists(F.array(*map(F.lit, targets)), lambda t: (t >= begin) & (t < end)) if targets else F.lit(False)
    crossed = sizes.where(at_cut).select("text_key", "id_key", begin.alias("begin"), end.alias("end")).collect()
    cuts = []
    for target in targets:
        row = next((r for r in crossed if r["begin"] <= target < r["end"]), None)
        split = row is not None and row["text_key"] in found
        cuts.append(Cut(row["text_key"] if row else _GREATEST, row["id_key"] if split else None))
    return Plan(cuts, groups)


def shard_of(plan: Plan, text_key: Column, id_key: Column) -> Column:
    """The shard of a row: that of its large group, or else the number of cuts at or before its key."""
    shard = F.lit(0)
    for cut in plan.cuts:
        after = text_key >= cut.text_key if cut.doc_id is None else (
            (text_key > cut.text_key) | ((text_key == cut.text_key) & (id_key >= F.lit(cut.doc_id))))
        shard = shard + after.cast("int")
    if plan.groups:
        own = F.create_map(*[F.lit(x) for group in plan.groups.items() for x in group])
        shard = F.coalesce(F.try_element_at(own, text_key), shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """All columns of ``docs`` and ``shard``, numbered from 0."""
    plan = plan_shards(ordered_sizes(docs), shards)
    text_key, id_key = _keys(docs)
    return docs.withColumn("shard", shard_of(plan, text_key, id_key))


def shard_listing(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: its shard and its place there, without the text."""
    sizes = ordered_sizes(docs)
    plan = plan_shards(sizes, shards)
    placed = sizes.drop("size_before").withColumn("shard", shard_of(plan, F.col("text_key"), F.col("id_key"))).withColumn("rows", F.lit(1).cast("long"))
    # Large groups first, so that each shard is one stretch of the order.
    placed = placed.withColumn("later", ~F.col("text_key").isin(list(plan.groups)))
    placed = running_totals(in_order(placed, "shard", "later", "text_key", "id_key"), ["rows"])
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("rows_before").alias("first")).collect()}
    begin = F.lit(0).cast("long")
    for shard, rows in first.items():
        begin = F.when(F.col("shard") == shard, F.lit(rows)).otherwise(begin)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("rows_before") - begin).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def eight_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return shard_listing(documents(spark, tables_dir), 8)

"""The prefixes that conversations share, as a trie with totals for every subtree.

A node stands for a sequence of first turns (role and text) and its members are
the conversations that start with it.  What a conversation repeats of an earlier
one can be served from a cache, so each node tells how many bytes its subtree
saves.

Subtree totals come from a centroid decomposition.  In every component of the
trie the deepest node with more than half of the weight is its centroid.  The
component's totals at and below the centroid are added to the nodes on the path
from the centroid to the component's top; then the centroid goes, and the rest
above it and each subtree below it are components of their own.  Every step
halves the components, so long conversations take no more steps than short ones.
Components above ``LOCAL_ROWS`` are split by Spark joins, all at once; smaller
ones are finished whole inside a task.

The weight of a subtree, its members' turns in it, follows from one aggregate.
Nodes are known by a 128-bit hash of their turns.

Turns are ordered by ``turn``, null first, and equal ones by their content.  A null
role or text is empty.  Rows without a ``conv_id`` are left out.  Without
conversations there is no node.  One task sorts the turns of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.llm.frames import beside, stored

#: Turns of the conversations in a component that one task finishes.
LOCAL_ROWS = 1 << 17
_TOTALS = ("n_leaves", "saved_tokens")
_ROOT = bytes(16)
_NOTHING = hashlib.sha256().hexdigest()


def _prefix_key(row: Column, so_far: Window) -> Column:
    """A 128-bit hash of the turns up to this row; every turn is hashed with its place."""
    halves = [F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "depth", row)).over(so_far)), 16, "0") for seed in (1, 2)]
    return F.unhex(F.concat(*halves))


def turn_paths(turns: DataFrame) -> DataFrame:
    """The node of every turn, its parent, and the number of turns of its conversation."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(0), text, role).alias("b")).alias("said"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "said")
    numbered = rows.select("conv_id", "bytes", "said", "turn", F.row_number().over(order).alias("depth"), F.count(F.lit(1)).over(whole).alias("length"))
    keyed = numbered.withColumn("node", _prefix_key(F.col("said"), order.rowsBetween(Window.unboundedPreceding, 0)))
    return keyed.select("conv_id", "depth", "length", "bytes", "node", F.coalesce(F.lag("node").over(order), F.lit(_ROOT)).alias("parent"))


def _nodes(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node: smallest member, members, weight, and its own share of the totals."""
    below = paths.groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("bytes").alias("bytes"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(_ROOT).alias("node"), F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("parent"), "conv_id", "n_convs",
        (F.col("n_convs") + paths.count()).alias("weight"), F.lit(0).cast("long").alias("bytes"))
    nodes = stored(below.unionByName(root), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, "node", "left").select(
        "node", "depth", "parent", "conv_id", "n_convs", "weight", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))


def _split(parts: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component: the finished centroids, and the other nodes in their new components."""
    # One row for each large component: a small share of the turns.
    total = parts.groupBy("top").agg(F.max("weight").alias("total"))
    heavy = parts.join(F.broadcast(total), "top").where("2 * weight > total")
    cuts = heavy.groupBy("top").agg(F.max_by(F.struct("node", "conv_id", "depth", "weight"), "depth").alias("cut"))
    cuts = beside(stored(cuts.select("top", *[F.col(f"cut.{c}").alias(f"cut_{c}") for c in ("node", "conv_id", "depth", "weight")]), "trie-cuts"), 100)

    # A node lies below the cut if the path of its smallest member passes there; the next node on it leads its new component.
    after = paths.select("conv_id", F.col("parent").alias("cut_node"), F.col("node").alias("next"))
    placed = parts.join(cuts, "top").join(after, ["conv_id", "cut_node"], "left")
    deeper = F.col("depth") > F.col("cut_depth")
    is_cut = F.col("node") == F.col("cut_node")
    placed = stored(placed.withColumn("next", F.when(deeper, F.col("next"))).withColumn("is_cut", is_cut), "trie-placed")

    sums = placed.where("is_cut or next is not null").groupBy("top").agg(*[F.sum(c).alias(f"{c}_cut") for c in _TOTALS])
    carried = cuts.join(sums, "top").join(paths.select(F.col("conv_id").alias("cut_conv_id"), "node", "depth"), "cut_conv_id")
    root = cuts.join(sums, "top").withColumns({"node": F.lit(_ROOT), "depth": F.lit(0)})
    carried = carried.unionByName(root, allowMissingColumns=True).where("depth <= cut_depth").select(
        "top", "node", F.col("cut_weight").alias("taken"), *[f"{c}_cut" for c in _TOTALS])
    added = placed.join(carried, ["top", "node"], "left").withColumns(
        {f"{c}_below": F.col(f"{c}_below") + F.coalesce(f"{c}_cut", F.lit(0)) for c in _TOTALS})
    added = stored(added.withColumn("weight", F.col("weight") - F.coalesce("taken", F.lit(0))).withColumn("top", F.coalesce("next", "top")), "trie-parts")
    return added.where("is_cut").select("node", *[f"{c}_below" for c in _TOTALS]), added.where("not is_cut").select(*parts.columns)


def _preorder(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes so that every subtree is a run, and the end of each node's run."""
    by_parent = np.argsort(parents, kind="stable")
    bounds = np.searchsorted(parents[by_parent], np.arange(-1, len(parents) + 1)).tolist()
    children = by_parent.tolist()
    order, waiting = [], children[:bounds[1]]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting.extend(children[bounds[node + 1]:bounds[node + 2]])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ends = list(range(1, len(order) + 1))
    above = np.where(parents >= 0, place[parents], -1)[order].tolist()
    for at in range(len(order) - 1, -1, -1):
        if above[at] >= 0:
            ends[above[at]] = max(ends[above[at]], ends[at])
    return np.array(order), np.array(ends)


def centroid_totals(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each node's subtree; ``parents`` holds row numbers, -1 for a top."""
    order, ends = _preorder(parents)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    above = np.where(parents >= 0, place[parents], -1)[order].tolist()
    ordered, totals = values[order], np.zeros_like(values)
    parts = [np.arange(top, ends[top]) for top, up in enumerate(above) if up < 0]
    while parts:
        part = parts.pop()
        sizes = np.searchsorted(part, ends[part]) - np.arange(len(part))
        cut = int(np.flatnonzero(2 * sizes > len(part))[-1])
        stop = cut + int(sizes[cut])
        total, node = ordered[part[cut:stop]].sum(axis=0), int(part[cut])
        while node >= part[0]:
            totals[node] += total
            node = above[node]
        if cut:
            parts.append(np.concatenate([part[:cut], part[stop:]]))
        child = cut + 1
        while child < stop:
            parts.append(part[child:child + sizes[child]])
            child += int(sizes[child])
    found = np.empty_like(totals)
    found[order] = totals
    return found


def _finish(parts: pa.Table) -> pa.Table:
    nodes, parents, tops = (parts[c].to_pylist() for c in ("node", "parent", "top"))
    rows = {node: row for row, node in enumerate(nodes)}
    above = np.array([-1 if node == top else rows[parent] for node, parent, top in zip(nodes, parents, tops)])
    totals = centroid_totals(above, np.stack([parts[c].to_numpy() for c in _TOTALS], axis=1))
    return pa.table({"node": parts["node"], **{f"{c}_below": parts[f"{c}_below"].to_numpy() + totals[:, i] for i, c in enumerate(_TOTALS)}})


def subtree_totals(nodes: DataFrame, paths: DataFrame, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Per node the sums of its subtree."""
    parts = nodes.select("node", "parent", "conv_id", "depth", "weight", *_TOTALS, F.lit(_ROOT).alias("top"),
                         *[F.lit(0).cast("long").alias(f"{c}_below") for c in _TOTALS])
    finished, small = [], []
    while True:
        weights = parts.groupBy("top").agg(F.max("weight").alias("heaviest"))
        large = stored(weights.where(F.col("heaviest") > local_rows).select("top"), "trie-large")
        if large.isEmpty():
            small.append(parts)
            break
        small.append(parts.join(beside(large, 50), "top", "left_anti").select(*parts.columns))
        done, parts = _split(parts.join(beside(large, 50), "top", "left_semi").select(*parts.columns), paths)
        finished.append(done)
    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)
    tasks = nodes.count() // local_rows + 1
    dealt = rest.withColumn("task", F.pmod(F.xxhash64("top"), F.lit(4 * tasks)))
    found = dealt.groupBy("task").applyInArrow(_finish, "node binary, " + ", ".join(f"{c}_below long" for c in _TOTALS))
    for done in finished:
        found = found.unionByName(done)
    return found.select("node", *[F.col(f"{c}_below").alias(c) for c in _TOTALS])


def _end_digests(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node where conversations end: the digest of their ids, ascending and joined by commas.

    Ids come in short sorted runs, so that a task digests any number of them as they pass.
    """
    last = paths.where("depth = length").select("conv_id", "node")
    silent = conversations.join(last, "conv_id", "left_anti").select("conv_id", F.lit(_ROOT).alias("node"))
    runs = last.unionByName(silent).groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Every shared prefix of the conversations in ``turns`` with its members, children and subtree totals.

    ``conversations`` lists the ids of all conversations, for those without a turn.
    """
    paths = stored(turn_paths(turns), "trie-paths")
    ids = paths.select("conv_id") if conversations is None else conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))
    ids = stored(ids.distinct(), "trie-conversations")
    nodes = stored(_nodes(paths, ids), "trie-nodes")
    totals = subtree_totals(nodes, paths, local_rows)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*_TOTALS).join(totals, "node").join(_end_digests(paths, ids), "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256")))

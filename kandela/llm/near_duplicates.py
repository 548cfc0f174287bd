"""Find documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

The join searches groups of similar documents instead of single ones.

1. Documents with the same set of shingles are one member from here on.
2. Each member joins the group of its leader: among the documents that hold its
   shingles, one whose shingles are the most common.  Among near copies that is
   the text they all stem from, or the closest to it.  Members similar enough to
   a leader are linked with it, so thousands of near copies are connected
   without being paired.
3. The token-group matrix says which group holds which shingle.  A member can
   only be similar to one in a group if the group's union of shingles covers four
   fifths of its own.  Rare shingles come first, so a member asks only for as
   many as could all be missing, and passages that many documents quote do not
   bring them together.
4. Only the groups that pass this bound are opened, in blocks, and only for
   members that are not connected yet; the exact similarity decides.  Connected
   documents get the least id they reach.

Step 2 and the choice of members for step 3 read sketches: the ``SKETCH``
smallest shingle hashes.  Two similar documents share at least four fifths of
the smallest hashes of their union on average; that they share fewer than
``SHARED`` of 64 has a probability below 1e-15, that of a hash collision.

Words are white-space separated, with A-Z lower-cased.  A text of fewer than five
words has one shingle, the whole sequence.  Null and blank texts have none and
are linked with nothing.

Links hold between texts, so rows that share an id are each compared by their own
text.  Where groups are reported by id, an id joins the groups of all its texts.
Rows without an id belong to the group of their text, too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.components import components
from kandela.llm.frames import beside, documents, map_columns, stored
from kandela.llm.words import lower_ascii, mix, spaced_words, split_words, text_chunks, window_hashes, word_hashes

SHINGLE = 5
SKETCH = 64
SHARED = 20
#: Of its rare shingles, a member looks up as many as could all be missing from a similar one and this many less one.
PROBES = 6
#: Members compared at once.
BLOCK = 2_000
#: Similarity in hundredths.
LEAST = 80


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets = []
    for _, data, offsets in text_chunks(column):
        words = split_words(lower_ascii(data), offsets, spaced_words())
        hashes = word_hashes(words)
        for first, last in zip(words.first[:-1], words.first[1:]):
            size = min(SHINGLE, last - first)
            sets.append(np.unique(mix(window_hashes(hashes[first:last], size) + np.uint64(size))) if size else np.zeros(0, np.uint64))
    return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))


def _keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Id and text hash of each row, which tell it from rows with another id or text, beside ``columns``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), *columns)


def _rows_of(keys: DataFrame, row_id: Column, text_key: Column) -> Column:
    """Whether a row is one that ``keys`` (``of_id``, ``of_text``) names."""
    return row_id.eqNullSafe(keys["of_id"]) & (text_key == keys["of_text"])


def _outline(docs: DataFrame) -> DataFrame:
    """Per row: a hash of the text, the number of shingles, a hash of the whole set, and the sketch."""

    def outline(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(2))
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys), _lists([s[:SKETCH] for s in sets])],
                                          ["doc_id", "text_key", "n_shingles", "set_key", "sketch"])

    return map_columns(_keyed(docs, "text"), "doc_id long, text_key long, n_shingles long, set_key binary, sketch array<long>", outline)


def _whole_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """All shingles of each member, read from the row that stands for it."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), _lists(shingle_sets(batch.column(1)))], ["member", "shingles"])

    rows = _keyed(docs, "text")
    rows = rows.join(members, _rows_of(members, rows["doc_id"], rows["text_key"])).select("member", "text")
    return map_columns(rows, "member long, shingles array<long>", read).dropDuplicates(["member"])


def _needed(n: Column, most: int | None = None) -> Column:
    """How many of ``n`` shingles a similar document must share."""
    needed = F.ceil(n * LEAST / 100)
    return F.least(needed, F.lit(most)) if most else needed


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""
    left = sets.select(F.col("member").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("member").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("common") >= LEAST * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _across_components(sets: DataFrame, groups: DataFrame, linked: DataFrame) -> DataFrame:
    """Links between members not yet connected, opening only the groups that the token-group matrix does not rule out."""
    members = (sets.join(groups, "member", "left").join(linked, "member", "left")
               .select("member", F.coalesce("component", "member").alias("own"), F.coalesce("group", "member").alias("group"),
                       F.size("shingles").alias("n"), "shingles"))
    tokens = members.select("member", "own", "group", "n", F.explode("shingles").alias("token"))
    spread = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.min("own").alias("low"), F.max("own").alias("high"))
    # Shingles that no other component holds are missing for certain; only the rest is listed.
    held = stored(tokens.join(spread.where("low < high").select("token", "members"), "token").groupBy("member", "own", "group", "n")
                  .agg(F.array_sort(F.collect_list(F.struct("members", "token"))).alias("held"))
                  .where(F.size("held") >= _needed(F.col("n"))), "duplicates-held")
    matrix = held.select(F.col("group").alias("into"), F.explode("held.token").alias("token")).distinct()

    # Inside a group, the members of its largest component wait for the others to ask.
    largest = (held.groupBy("group", "own").count().groupBy(F.col("group").alias("into"))
               .agg(F.max_by("own", F.struct("count", "own")).alias("largest")))
    needed = _needed(F.col("n"))
    probes = F.slice("held.token", F.lit(1), (F.size("held") - needed + PROBES).cast("int"))
    asked = held.select("member", "own", "group", F.least(needed, F.lit(PROBES)).alias("least"), F.explode(probes).alias("token"))
    found = (asked.join(matrix, "token").groupBy("member", "own", "group", "into", "least").count().where("count >= least")
             .join(largest, "into").where("group != into or own != largest").select("member", "into"))
    return _open_groups(held.select("member", "own", "group", "n", F.col("held.token").alias("tokens")), stored(found, "duplicates-found"))


def _open_groups(held: DataFrame, found: DataFrame) -> DataFrame:
    """For each member and group found for it, a similar one there of every other component that has any.

    A group's members and the members that ask for it meet in blocks of about
    ``BLOCK`` by ``BLOCK``, so no task has to hold a whole large group.
    """
    inside = held.groupBy(F.col("group").alias("into")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("inner"))
    asking = found.groupBy("into").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("outer"))
    blocks = inside.join(asking, "into")
    place = lambda parts: F.pmod(F.xxhash64("member"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    members = (held.withColumnRenamed("group", "into").join(blocks, "into")
               .select("into", "member", "own", "n", "tokens", place("inner").alias("i"), every("outer").alias("j")))
    sought = held.select("member", F.col("own").alias("from"), F.col("n").alias("size"), F.col("tokens").alias("sought"))
    queries = (found.join(sought, "member").join(blocks, "into")
               .select(F.col("into").alias("g"), F.col("member").alias("query"), "from", "size", "sought", every("inner").alias("k"), place("outer").alias("l")))
    return members.groupBy("into", "i", "j").cogroup(queries.groupBy("g", "k", "l")).applyInArrow(_similar_members, "a long, b long")


def _similar_members(members: pa.Table, queries: pa.Table) -> pa.Table:
    """For each query one similar member of every other component that has any."""
    found: list[tuple[int, int]] = []
    if members.num_rows and queries.num_rows:
        lists = members["tokens"].combine_chunks()
        tokens, sizes = lists.flatten().to_numpy(), members["n"].to_numpy()
        order = np.argsort(tokens, kind="stable")
        of = np.repeat(np.arange(len(sizes)), lists.value_lengths().to_numpy())[order]
        tokens, ids, components_of = tokens[order], members["member"].to_numpy(), members["own"].to_numpy()
        asking = (queries[c].to_pylist() for c in ("query", "from", "size"))
        for query, own, n, sought in zip(*asking, queries["sought"].combine_chunks()):
            sought = sought.values.to_numpy()
            low, high = np.searchsorted(tokens, sought), np.searchsorted(tokens, sought, "right")
            rows = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            common = np.bincount(of[rows], minlength=len(sizes))
            similar = np.flatnonzero((100 * common >= LEAST * (n + sizes - common)) & (components_of != own))
            _, first = np.unique(components_of[similar], return_index=True)
            found.extend((query, member) for member in ids[similar[first]].tolist())
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _similar_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The outline of every row, the members with the first row of each, and links that connect similar members."""
    outline = stored(_outline(docs), "duplicates-outline")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    same = outline.where("n_shingles > 0").groupBy("set_key").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    same = stored(same.withColumn("member", F.monotonically_increasing_id()), "duplicates-sets")
    tokens = same.select("member", "n_shingles", F.explode("sketch").alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = stored(tokens.join(held, "token"), "duplicates-shared")
    enough = F.col("count") >= _needed(F.col("n_shingles"), SHARED)
    wanted = stored(shared.groupBy("member", "n_shingles").agg(F.count(F.lit(1)).alias("count"), F.sum(F.log("held")).alias("typical"))
                    .where(enough).select("member", "typical"), "duplicates-wanted")
    one = beside(wanted, 60)
    rows = same.join(one, "member").select("member", F.col("first.doc_id").alias("of_id"), F.col("first.text_key").alias("of_text"))
    sets = stored(_whole_sets(docs, beside(stored(rows, "duplicates-rows"), 80)), "duplicates-shingles")

    candidates = shared.join(one, "member")
    leaders = candidates.groupBy("token").agg(F.max_by("member", F.struct("typical", -F.col("member"))).alias("leader"))
    near = stored(candidates.join(leaders, "token").where("member != leader").groupBy("member", "n_shingles", "leader").count()
                  .where(enough), "duplicates-near")
    groups = near.groupBy("member").agg(F.max_by("leader", F.struct("count", "leader")).alias("group"))
    links = stored(_confirmed(near.select(F.col("leader").alias("a"), F.col("member").alias("b")), sets), "duplicates-links")
    linked = components(links, "a", "b").withColumnRenamed("node", "member")
    more = stored(_across_components(sets, groups, linked), "duplicates-links")
    return outline.drop("sketch"), same.select("set_key", "member", "first"), links.unionAll(more)


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``set_key``, ``member`` and the ``least`` row of the group that ``links`` put it in."""
    reached = components(links, "a", "b")
    placed = members.join(reached, F.col("member") == F.col("node"), "left").withColumn("group", F.coalesce("component", "member"))
    least = placed.groupBy("group").agg(F.min("first").alias("least"))
    return placed.select("set_key", "member", "group").join(least, "group").select("set_key", "member", "least")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that links reach."""
    outline, members, links = _similar_texts(docs)
    held = outline.where("doc_id is not null").join(members.select("set_key", "member"), "set_key").select("doc_id", "member")
    several = held.groupBy("doc_id").agg(F.min("member").alias("a"), F.max("member").alias("last")).where("a < last").select("doc_id", "a")
    of_one_id = held.join(beside(stored(several, "duplicates-ids"), 50), "doc_id").select("a", F.col("member").alias("b"))
    groups = _grouped(members, links.unionAll(of_one_id)).select("set_key", F.col("least.doc_id").alias("least_id"))
    result = outline.join(groups, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the least id.

    Rows without an id come last.  Of rows that agree in id and text one stays.
    Null and blank texts belong to no group and all stay.
    """
    outline, members, links = _similar_texts(docs)
    groups = _grouped(members, links).select("set_key", "least")
    rows = outline.groupBy("doc_id", "text_key", "set_key").count().join(groups, "set_key")
    chosen = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key"))
    rows = stored(rows.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), "count", chosen.alias("chosen"))
                  .where("count > 1 or not chosen"), "duplicates-dropped")
    others, repeated = (beside(rows.where(which).select("of_id", "of_text"), 60) for which in ("not chosen", "chosen"))

    def matching(kept: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return kept.join(keys, _rows_of(keys, kept["doc_id"], kept["text_key"]), how)

    # Packed, so that no column of the documents can clash with the keys.
    kept = matching(_keyed(docs, F.struct(*docs.columns).alias("document")), others, "left_anti")
    if not repeated.isEmpty():
        once = matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = matching(kept, repeated, "left_anti").unionAll(once)
    return kept.select("document.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates(documents(spark, tables_dir))

"""Remove passages that an earlier document already holds.

A passage is a window of ``window`` consecutive words, white-space separated and
unchanged.  A word goes if a window that covers it also starts in a document
with a smaller id.  Windows are judged on the texts as they came.

Every window has a Rabin-Karp hash.  Most windows occur once, and counting them
all would move several times the corpus, so anchors come first: a window's
anchor is the least hash of the runs of ``anchor`` words inside it.  Equal
windows have equal anchors, so a window can only repeat if its anchor occurs in
two documents.  The windows with such anchors are counted in Spark, and the
repeated ones merge into maximal intervals of words to remove.

Documents whose whole word sequence is that of an earlier document are resolved
by one aggregate beforehand, so a large group of copies adds one member to the
later steps.

Null texts have no words.  Texts shorter than a window stay whole.  Rows with an
equal id remove no words from one another, and each loses only its own repeated
ones.  Rows without an id neither remove nor lose words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import beside, documents, map_columns, stored
from kandela.llm.words import Words, sliding_min, spaced_words, split_words, text_chunks, window_hashes, word_hashes

ANCHOR_WORDS = 12
#: Ids may repeat with another text, so a hash of the text tells rows apart as well.
ROW = ["doc_id", "text_key"]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def _window_anchors(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of the window at each start."""
    return sliding_min(window_hashes(hashes, anchor), window - anchor + 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), _signed(values))


def _outline(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Per row: its number of words, a hash of all its words, and its distinct anchors."""

    def outline(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, wholes, anchors = [], [], []
        for _, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets, spaced_words())
            hashes = word_hashes(words)
            for first, last in zip(words.first[:-1], words.first[1:]):
                own = hashes[first:last]
                counts.append(len(own))
                wholes.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                anchors.append(np.unique(_window_anchors(own, window, anchor)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(wholes, pa.binary()),
             _lists(np.concatenate(anchors), [len(a) for a in anchors])], [*ROW, "n_words", "whole", "anchors"])

    return map_columns(docs, "doc_id long, text_key long, n_words long, whole binary, anchors array<long>", outline)


def _windows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """The hashes and starts of the windows whose anchor is among the row's ``shared`` ones."""

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        shared = batch.column(3)
        rows, hashes_out, starts_out = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets, spaced_words())
            hashes = word_hashes(words)
            for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:]), row):
                own = hashes[first:last]
                wanted = np.sort(shared[i].values.to_numpy().view(np.uint64))
                starts = np.flatnonzero(np.isin(_window_anchors(own, window, anchor), wanted))
                rows.append(np.full(len(starts), i))
                hashes_out.append(window_hashes(own, window)[starts])
                starts_out.append(starts)
        own = [batch.column(c).take(pa.array(np.concatenate(rows))) for c in (0, 2)]
        return pa.RecordBatch.from_arrays(
            [*own, _signed(np.concatenate(hashes_out)), pa.array(np.concatenate(starts_out).astype(np.int32))], [*ROW, "hash", "start"])

    return map_columns(docs.select("doc_id", "text", "text_key", "shared"), "doc_id long, text_key long, hash long, start int", windows)


def repeated_windows(docs: DataFrame, window: int = 50, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Per row with words to remove: ``whole_text`` if all go, else the ``starts`` of repeated windows."""
    docs = _rows(docs)
    outline = stored(_outline(docs, window, anchor).where("doc_id is not null and n_words >= %d" % window), "passages-outline")
    firsts = stored(outline.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last"), "passages-copies")
    outline = outline.join(beside(firsts, 80), "whole", "left")
    copies = outline.where("doc_id > first").select(*ROW, F.lit(True).alias("whole_text"), F.lit(None).cast("array<int>").alias("starts"))

    anchors = stored(outline.where("first is null or doc_id = first").select(*ROW, F.explode("anchors").alias("at")), "passages-anchors")
    held = anchors.groupBy("at").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("at")
    shared = stored(anchors.join(held, "at").groupBy(*ROW).agg(F.collect_set("at").alias("shared")), "passages-shared")

    found = stored(_windows(docs.join(beside(shared, 500), ROW), window, anchor), "passages-windows")
    earliest = found.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash", "low")
    parts = found.join(earliest, "hash").where("doc_id > low").groupBy(*ROW).agg(F.collect_set("start").alias("starts"))
    return stored(parts.select(*ROW, F.lit(False).alias("whole_text"), "starts").unionByName(copies.distinct()), "passages-repeated")


def removal_intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal half-open intervals of words that windows at ``starts`` cover."""
    if not len(starts):
        return []
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) > window)
    begins = starts[np.concatenate([[0], breaks + 1])]
    ends = starts[np.concatenate([breaks, [len(starts) - 1]])] + window
    return list(zip(begins.tolist(), ends.tolist()))


def _kept(words: Words, text: int, intervals: list[tuple[int, int]]) -> bytes:
    at, stop = int(words.first[text]), int(words.first[text + 1])
    kept = []
    for begin, end in [*((at + b, at + e) for b, e in intervals), (stop, stop)]:
        kept.extend(words.data[s:e].tobytes() for s, e in zip(words.starts[at:begin].tolist(), words.ends[at:begin].tolist()))
        at = end
    return b" ".join(kept)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its remaining words joined by one space."""
    repeated = repeated_windows(docs, window)
    rows = _rows(docs).join(beside(repeated, 500), ROW, "left")

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole, starts = batch.column(2).to_pylist(), batch.column(3)
        counts, removed, kept = [], [], []
        for row, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets, spaced_words())
            for text, count in enumerate(words.counts().tolist()):
                at = starts[row + text]
                intervals = [(0, count)] if whole[row + text] else removal_intervals(at.values.to_numpy(), window) if at.is_valid else []
                counts.append(count)
                removed.append(sum(e - b for b, e in intervals))
                kept.append(_kept(words, text, intervals).decode())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["doc_id", "n_words", "n_removed", "kept"])

    return map_columns(rows.select("doc_id", "text", "whole_text", "starts"), "doc_id long, n_words long, n_removed long, kept string", remove)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and a digest of what is left."""
    kept = without_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

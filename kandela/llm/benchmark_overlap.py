"""Find benchmark passages in documents with Wu-Manber search over words.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased.  The patterns are all windows of ``window`` consecutive
words of the benchmark's items; a shorter item is one pattern as a whole.

Patterns of one length are searched together.  A table of shifts, addressed by
the hash of a block of two words, tells how far the search may advance without
missing a pattern.  Where the shift is zero the block may end a pattern; the
patterns that end in it are then compared word by word.  Many stretches of text
advance side by side, so each step of the search is one vectorised operation.

The patterns reach the executors in groups of at most ``group_words`` item
words; more groups mean more passes over the documents, whose findings are then
joined by document.

Null texts have no words, and items without words have no patterns.  An item
without an id still marks the words it covers but is not listed.  Repeated rows
each get their result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import documents, map_columns
from kandela.llm.words import Words, alphanumeric_words, lower_ascii, mix, split_words, text_chunks, word_hashes

_SHIFT_BITS = 18
_STRETCH = 512
GROUP_WORDS = 2_000_000


def _phrase(words: Words, start: int, length: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[start:start + length], words.ends[start:start + length]))


def _words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(lower_ascii(data), offsets, alphanumeric_words())


def _blocks(hashes: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the blocks of one or two words that end at ``ends``."""
    last = hashes[ends]
    return mix(last) if width == 1 else mix(last ^ (hashes[ends - 1] << np.uint64(1)))


class PatternSet:
    """Patterns of ``length`` words: shift table, sorted suffix hashes and the items of each phrase."""

    def __init__(self, length: int) -> None:
        self.length, self.width = length, min(2, length)
        self.shifts = np.full(1 << _SHIFT_BITS, length - self.width + 1, np.uint16)
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self._suffixes: list[np.ndarray] = []
        self.suffixes = np.zeros(0, np.uint64)

    def add(self, words: Words, hashes: np.ndarray, starts: range, item: str | None) -> None:
        at = np.arange(starts.start, starts.stop)
        for skip in range(self.length - self.width + 1):
            blocks = _blocks(hashes, at + self.length - 1 - skip, self.width)
            np.minimum.at(self.shifts, self._slots(blocks), np.uint16(skip))
            if skip == 0:
                self._suffixes.append(blocks)
        for start in starts:
            self.items[_phrase(words, start, self.length)] |= {item} if item is not None else set()

    def finish(self) -> PatternSet:
        self.suffixes = np.unique(np.concatenate(self._suffixes))
        self._suffixes = []
        return self

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def find(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        begins, stops = [], []
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= self.length:
                begins.append(np.arange(first + self.length - 1, last, _STRETCH))
                stops.append(np.minimum(begins[-1] + _STRETCH, last))
        if not begins:
            return
        at, stop = np.concatenate(begins), np.concatenate(stops)
        while len(at):
            blocks = _blocks(hashes, at, self.width)
            shift = self.shifts[self._slots(blocks)].astype(np.int64)
            for i in np.flatnonzero(shift == 0):
                bucket = np.searchsorted(self.suffixes, blocks[i])
                if bucket < len(self.suffixes) and self.suffixes[bucket] == blocks[i]:
                    start = int(at[i]) - self.length + 1
                    items = self.items.get(_phrase(words, start, self.length))
                    if items is not None:
                        yield start, items
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]


def pattern_sets(items: Iterable[tuple[str | None, str | None]], window: int) -> list[PatternSet]:
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        words = _words_of(data, np.array([0, len(data)]))
        count = len(words.starts)
        if count:
            length = min(window, count)
            sets.setdefault(length, PatternSet(length)).add(words, word_hashes(words), range(count - length + 1), item)
    return [s.finish() for s in sets.values()]


def _groups(items: DataFrame, group_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    group, words = [], 0
    for row in items.toLocalIterator():
        group.append((row["item_id"], row["text"]))
        words += len(row["text"] or "") // 5 + 1
        if words >= group_words:
            yield group
            group, words = [], 0
    if group:
        yield group


def _search(docs: DataFrame, sets: list[PatternSet]) -> DataFrame:
    patterns = docs.sparkSession.sparkContext.broadcast(sets)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, hits, items = [], [], []
        for _, data, offsets in text_chunks(batch.column(batch.schema.get_field_index("text"))):
            words = _words_of(data, offsets)
            hashes = word_hashes(words)
            found: dict[int, tuple[set[int], set[str]]] = defaultdict(lambda: (set(), set()))
            for patterns_of_length in patterns.value:
                for start, names in patterns_of_length.find(words, hashes):
                    text = int(np.searchsorted(words.first, start, "right")) - 1
                    begin = start - int(words.first[text])
                    found[text][0].update(range(begin, begin + patterns_of_length.length))
                    found[text][1].update(names)
            counts.extend(words.counts().tolist())
            hits.extend(sorted(found[i][0]) if i in found else [] for i in range(len(offsets) - 1))
            items.extend(sorted(found[i][1]) if i in found else [] for i in range(len(offsets) - 1))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
             pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_key", "n_words", "hits", "items"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, f"doc_id {id_type}, text_key long, n_words long, hits array<int>, items array<string>", search)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each document its number of words, the places of words hit, and the ids of the items found."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passes = [_search(docs, pattern_sets(group, window)) for group in _groups(items, group_words)] or [_search(docs, [])]
    found = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.unionAll(other)
        found = (found.groupBy("doc_id", "text_key", "n_words")
                 .agg((F.count(F.lit(1)) / len(passes)).cast("int").alias("rows"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
                 .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))))
    return found.select("doc_id", "text_key", "n_words", "hits", "items")


def without_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage occurs."""
    for group in _groups(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), GROUP_WORDS):
        docs = docs.where(~_contains(docs.sparkSession, pattern_sets(group, window))(F.col("text")))
    return docs


def _contains(spark: SparkSession, sets: list[PatternSet]):
    """A column function: whether any of the patterns occurs in a text."""
    patterns = spark.sparkContext.broadcast(sets)

    @F.arrow_udf("boolean")
    def contains(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), dtype=bool)
        for row, data, offsets in text_chunks(texts):
            words = _words_of(data, offsets)
            hashes = word_hashes(words)
            for patterns_of_length in patterns.value:
                for start, _ in patterns_of_length.find(words, hashes):
                    found[row + int(np.searchsorted(words.first, start, "right")) - 1] = True
        return pa.array(found)

    return contains


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words covered by benchmark passages, and the items they come from."""
    found = find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))

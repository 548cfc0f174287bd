"""Fixed phrases of each language: words that occur together far more often than apart.

Lower-cased texts are cut into pieces at punctuation and line ends; a phrase
never crosses a piece.  Texts are taken in shards of a few megabytes of one
language.  Each shard gets an FM-index over word ids, forward and backward, with
suffixes sorted by as many words as a phrase can have.  Starting from single
words, the words before a phrase's interval in the forward index extend it to the
left, those in the backward index to the right, and both intervals move along.
That enumerates every phrase up to the depth with its count.

Counts of all shards are summed in Spark.  A shard sends its phrases in blocks
dealt by their first two words, so no task holds more than a block of each shard.
A phrase is at most as frequent as its parts.  So pairs are counted first, and
each further pass over the texts adds one word and leaves out phrases with a part
that is too rare overall.  A bitmap of fixed size tells the frequent parts; if it
fills up, it spares less work and loses no phrase.

Words are told apart by 64-bit hashes.  Null texts have no words; a null
language counts as ``und``.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.llm.frames import beside, documents, map_columns, stored
from kandela.llm.words import Words, lower_ascii, mix, split_words, text_chunks, word_hashes

PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
SHARD_BYTES = 4 << 20
#: Bytes of text for each block of phrases that one task sums.
BLOCK_BYTES = 8 << 20
#: Bits of the map of frequent phrases that every task gets.
FILTER_BITS = 1 << 27
UNKNOWN = "und"


class WordIndex:
    """FM-index of a text of word ids whose intervals hold for phrases of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.width = int(text.max()) + 1
        key = text
        for ahead in range(1, depth):
            if ahead > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * self.width + np.roll(text, -ahead)
        self.before = np.roll(text, 1)[np.argsort(key, kind="stable")]
        self.step = np.empty(len(text), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))


@dataclass
class Phrases:
    """Phrases of one length: word ids by place, counts, and where their intervals start in both indexes."""

    words: list[np.ndarray]
    counts: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


def _extend(index: WordIndex, starts: np.ndarray, others: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each phrase with each word next to it: phrase, word, count and both interval starts."""
    begins = np.cumsum(counts) - counts
    rows = np.repeat(starts - begins, counts) + np.arange(counts.sum())
    key = np.repeat(np.arange(len(counts)), counts) * index.width + index.before[rows]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    phrase, word = np.divmod(key[first], index.width)
    found = phrase, word, np.diff(first, append=len(key)), index.step[rows[order[first]]], others[phrase] + first - begins[phrase]
    return tuple(column[word > 0] for column in found)


def phrase_key(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the word hashes of each phrase."""
    key = words[0].view(np.uint64)
    for word in words[1:]:
        key = mix(key) + word.view(np.uint64)
    return mix(key)


def _frequent(phrases: Phrases, depth: int, hashes: np.ndarray, bits: np.ndarray) -> Phrases:
    """The phrases that can occur often enough: they, or at full depth their parts, are in the map."""
    size = len(phrases.words)
    kept = np.ones(len(phrases.counts), dtype=bool)
    for part in [phrases.words] if size < depth else [phrases.words[:-1], phrases.words[1:]]:
        at = phrase_key([hashes[w - 1] for w in part]) % np.uint64(FILTER_BITS)
        kept &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return Phrases([w[kept] for w in phrases.words], phrases.counts[kept], phrases.forward[kept], phrases.backward[kept])


def shard_phrases(text: np.ndarray, depth: int, hashes: np.ndarray | None = None, bits: np.ndarray | None = None) -> Iterator[Phrases]:
    """All phrases of 1 to ``depth`` words, by length.  Id 0 ends every piece of ``text``.

    With ``bits``, a map of frequent phrases by the word ``hashes``, rare ones are left out.
    """
    counts = np.bincount(text)
    starts = np.cumsum(counts) - counts
    found = Phrases([np.arange(1, len(counts))], counts[1:], starts[1:], starts[1:])
    yield found
    if depth == 1:
        return
    forward, backward = WordIndex(text, depth - 1), WordIndex(text[::-1], depth - 1)
    for size in range(2, depth + 1):
        if size % 2 == 0:
            phrase, word, counts, here, there = _extend(forward, found.forward, found.backward, found.counts)
            found = Phrases([word, *(w[phrase] for w in found.words)], counts, here, there)
        else:
            phrase, word, counts, here, there = _extend(backward, found.backward, found.forward, found.counts)
            found = Phrases([*(w[phrase] for w in found.words), word], counts, there, here)
        if bits is not None:
            found = _frequent(found, depth, hashes, bits)
        if not len(found.counts):
            return
        yield found


def _inside_pieces() -> tuple[np.ndarray, np.ndarray]:
    ends = np.zeros(256, dtype=bool)
    ends[list(PIECE_ENDS)] = True
    inside = ~ends
    inside[[0x20, 0x09]] = False
    return ends, inside


def _word_texts(words: Words, at: np.ndarray) -> list[str]:
    return [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())]


def _shard_blocks(column: pa.Array, depth: int, blocks: int, bits: np.ndarray | None) -> Iterator[list[dict]]:
    """The phrases of each shard of ``column`` and length, in blocks that hold words by place.

    With ``bits`` only those of ``depth`` words.
    """
    ends, inside = _inside_pieces()
    for _, data, offsets in text_chunks(column, SHARD_BYTES):
        data = lower_ascii(data)
        words = split_words(data, offsets, inside)
        if not len(words.starts):
            continue
        hashes, sample, ids = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        piece = np.cumsum(ends[data], dtype=np.int32)[words.starts] + words.texts()
        at = np.arange(1, len(ids) + 1) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
        text = np.zeros(at[-1] + 2, np.int64)
        text[at] = ids + 1
        for found in shard_phrases(text, depth, hashes, bits):
            if bits is not None and len(found.words) < depth:
                continue
            named = [hashes[w - 1] for w in found.words]
            block = (phrase_key(named[:2]) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            bounds = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
            yield [{"size": len(named), "block": int(block[rows[0]]), "words": np.concatenate([w[rows] for w in named]).view(np.int64),
                    "counts": found.counts[rows], "texts": _word_texts(words, sample[rows]) if len(named) == 1 else None}
                   for rows in np.split(order, bounds[1:-1])]


_BLOCKS = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("block", pa.int64()), ("words", pa.list_(pa.int64())),
                     ("counts", pa.list_(pa.int64())), ("texts", pa.list_(pa.string()))])
_BLOCKS_DDL = "lang string, size int, block long, words array<long>, counts array<long>, texts array<string>"
_COUNTS_DDL = "lang string, size int, words array<long>, text string, count long"


def _sum_block(least: int):
    """Sum one block's phrases over its shards and keep those that occur ``least`` times; size 0 holds all words."""

    def add(block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        rows = [words.values.to_numpy().reshape(size, -1) for words in block["words"]]
        words = np.concatenate(rows, axis=1)
        counts = np.concatenate([c.values.to_numpy() for c in block["counts"]])
        key = phrase_key(list(words))
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        sums = np.add.reduceat(counts[order], first)
        kept = np.flatnonzero(sums >= least)
        at = order[first[kept]]
        flat, offsets = words[:, at].T.ravel(), np.arange(len(at) + 1) * size
        texts = pa.nulls(len(at), pa.string())
        if size == 1:
            texts = pa.concat_arrays([t.values for t in block["texts"]]).take(pa.array(at))
        lang = block["lang"][0]
        found = pa.table({
            "lang": pa.array([lang.as_py()] * len(at), pa.string()), "size": pa.array(np.full(len(at), size), pa.int32()),
            "words": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64())), "text": texts,
            "count": pa.array(sums[kept], pa.int64())})
        if size > 1:
            return found
        total = pa.table({"lang": [lang.as_py()], "size": pa.array([0], pa.int32()), "words": pa.array([[]], pa.list_(pa.int64())),
                          "text": pa.nulls(1, pa.string()), "count": pa.array([counts.sum()], pa.int64())})
        return pa.concat_tables([found, total])

    return add


def _count(texts: DataFrame, depth: int, least: int, blocks: int, bits: np.ndarray | None = None) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique():
                rows = batch.column(1).filter(pc.equal(langs, lang))
                for found in _shard_blocks(rows, depth, blocks, bits):
                    yield pa.RecordBatch.from_pylist([{"lang": lang.as_py(), **block} for block in found], _BLOCKS)

    return texts.mapInArrow(count, _BLOCKS_DDL).groupBy("lang", "size", "block").applyInArrow(_sum_block(least), _COUNTS_DDL)


def _frequent_bits(counts: DataFrame) -> np.ndarray:
    """The map of the phrases in ``counts``; its size does not depend on them."""

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        size = batch.column(0)[0].as_py()
        at = phrase_key(list(batch.column(1).flatten().to_numpy().reshape(-1, size).T)) % np.uint64(FILTER_BITS)
        return pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["at", "bits"])

    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    for size in [r["size"] for r in counts.where("size > 1").select("size").distinct().collect()]:
        found = map_columns(counts.where(F.col("size") == size).select("size", "words"), "at long, bits long", places)
        found = found.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, depth: int = 3, least: int = 10) -> DataFrame:
    """Per language every phrase of up to ``depth`` words that occurs ``least`` times.

    ``words`` are word hashes; single words also have their ``text``.  Rows of
    size 0 add up to all word occurrences of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    counts = stored(_count(texts, min(depth, 2), least, blocks), "phrases-counts")
    for size in range(3, depth + 1):
        counts = counts.unionByName(stored(_count(texts, size, least, blocks, _frequent_bits(counts)), "phrases-counts"))
    return counts


def _cut(counts: DataFrame, part: str, count: str) -> DataFrame:
    return counts.select("lang", F.col("words").alias(part), F.col("count").alias(count))


def _ratio(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, exact beyond 64 bits."""
    wide = [c.cast("decimal(18,0)") for c in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def collocations(docs: DataFrame, depth: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase's score is that of its weakest cut into two parts: in millionths, its
    squared count over the product of the parts' counts.  A phrase gives way to
    a longer one that contains it and has at least ``covered`` percent of its count.
    """
    counts = phrase_counts(docs, depth, least)
    total = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    counts = counts.where("size > 0")
    phrases = counts.where("size > 1").select("lang", "size", "words", F.col("count").alias("a"))

    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.col("words").alias("long"), F.explode(
        F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> slice(words, i, m))))")).alias("words"))
    inner = inner.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    own = phrases.join(inner, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")

    cuts = own.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns(
        {"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size - k)")})
    cuts = cuts.join(_cut(counts, "left", "l"), ["lang", "left"]).join(_cut(counts, "right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", _ratio(F.col("a"), F.col("l"), F.col("r")))
    weakest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    texts = beside(stored(counts.where("size = 1").select("lang", F.col("words")[0].alias("word"), "text"), "phrases-words"), 100)
    named = weakest.select("lang", "words", F.posexplode("words").alias("at", "word")).join(texts, ["lang", "word"])
    named = named.groupBy("lang", "words").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "text")))["text"], " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.join(named, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words of each language."""
    return collocations(documents(spark, tables_dir))

"""Classify document quality from overlapping heuristics, without labels.

Heuristic labellers look at one trait each, such as signs after every word,
capitals, or repeated phrases, and vote good, bad or not at all.  Spark counts
how often each combination of votes occurs over all documents.  From these
counts expectation-maximisation estimates how reliable every labeller is, and
each combination gets the probability that such a document is good.

These probabilities are the labels of a linear scorer over hashed word shapes
and pairs of shapes, which also judges documents on which few labellers vote.
It is fitted to a sample of at most ``sample_rows`` documents picked by a hash.

Null and blank texts have no words to judge: they score 0 and are rejected.
Equal texts score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import documents, hash_sample, map_columns, stored
from kandela.llm.words import (
    Words, mix, repeated, spaced_words, split_words, sums_by_text, text_chunks, whole_windows, window_hashes, word_hashes,
)

#: Trait, value up to which a labeller votes good, value from which it votes bad, fewest words to vote.
LABELLERS = [
    ("signs", 0.02, 0.15, 5),
    ("capitals", 0.2, 0.6, 5),
    ("repeated_phrases", 0.2, 0.5, 20),
    ("stuttering", 0.05, 0.3, 10),
    ("lone_signs", 0.02, 0.2, 5),
    ("repeated_lines", 0.2, 0.5, 20),
    ("long_words", 0.02, 0.2, 20),
]
ABSTAIN, GOOD, BAD = 0, 1, 2
#: Scores from which a document is accepted; below one half, so that texts with little evidence stay.
ACCEPTED = 0.4
#: A labeller is never taken to accuse more than this part of the good documents.
MOST_FALSE = 0.01
BUCKETS = 1 << 13
_LOWER, _UPPER, _DIGIT, _STOP, _SIGN, _BREAK, _OTHER = (1 << i for i in range(7))


def _shape_classes() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[0x61:0x7B] = table[0x80:] = _LOWER
    table[0x41:0x5B] = _UPPER
    table[0x30:0x3A] = _DIGIT
    for signs, kind in ((b".,;:?'\"()-", _STOP), (b"#*$%&|<>", _SIGN), (b"!_=+/\\~^{}[]", _BREAK)):
        table[list(signs)] = kind
    return table


_CLASSES = _shape_classes()


def _shapes(words: Words) -> np.ndarray:
    """Kinds of characters in each word, and those it begins and ends with, as one number."""
    classes = _CLASSES[words.data]
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    # White space between two words belongs to no class.
    classes[~spaced_words()[words.data]] = 0
    kinds = np.bitwise_or.reduceat(classes, words.starts).astype(np.uint64)
    short = (words.ends - words.starts <= 2).astype(np.uint64)
    first, last = classes[words.starts].astype(np.uint64), classes[words.ends - 1].astype(np.uint64)
    return kinds | first << np.uint64(8) | last << np.uint64(16) | short << np.uint64(24)


def traits(words: Words, lines: Words, hashes: np.ndarray, shapes: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Shares of each text's words that show a trait, and which words stutter or repeat a phrase."""
    texts, counts = words.texts(), np.maximum(words.counts(), 1)
    at = whole_windows(words, 3)
    phrases = at[repeated(mix(window_hashes(hashes, 3)[at] ^ mix(texts[at].astype(np.uint64))))]
    in_phrase = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        in_phrase[phrases + k] = True
    stutter = np.zeros(len(hashes), dtype=bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    line_texts = lines.texts()
    again = repeated(mix(word_hashes(lines) ^ mix(line_texts.astype(np.uint64))))
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    kinds, last = shapes & np.uint64(0xFF), shapes >> np.uint64(16) & np.uint64(0xFF)
    share = lambda flags: sums_by_text(flags, words.first) / counts
    found = {
        "signs": share(last == _SIGN),
        "capitals": share((kinds & np.uint64(_UPPER) > 0) & (kinds & np.uint64(_LOWER) == 0)),
        "repeated_phrases": share(in_phrase),
        "stuttering": share(stutter),
        "lone_signs": share(kinds & np.uint64(_LOWER | _UPPER | _DIGIT) == 0),
        "repeated_lines": np.bincount(line_texts, line_words * again, len(counts)) / counts,
        "long_words": share(words.ends - words.starts > 40),
    }
    return found, stutter.astype(np.uint64) + 2 * in_phrase.astype(np.uint64)


def _votes(found: dict[str, np.ndarray], counts: np.ndarray) -> np.ndarray:
    """The labellers' votes as one number in base three."""
    votes = np.zeros(len(counts), np.int64)
    for trait, good, bad, least in LABELLERS:
        vote = np.where(found[trait] <= good, GOOD, np.where(found[trait] >= bad, BAD, ABSTAIN))
        votes = votes * 3 + np.where(counts >= least, vote, ABSTAIN)
    return votes


def profile(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Votes of each text, and two feature buckets for each word."""
    words = split_words(data, offsets, spaced_words())
    not_newline = np.ones(256, dtype=bool)
    not_newline[0x0A] = False
    hashes, shapes = word_hashes(words), _shapes(words)
    found, repeats = traits(words, split_words(data, offsets, not_newline), hashes, shapes)
    single = mix(shapes | repeats << np.uint64(32))
    before = np.zeros_like(shapes)
    before[1:] = shapes[:-1]
    before[words.first[:-1][words.counts() > 0]] = 0
    pair = mix(mix(before + np.uint64(1)) ^ shapes)
    return _votes(found, words.counts()), (single % BUCKETS).astype(np.int64), (pair % BUCKETS).astype(np.int64), words


def estimate_labels(patterns: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability of being good for each combination of votes, by expectation-maximisation.

    Given a document's true class the labellers vote independently; one that
    does not vote says nothing.  A bad document seldom shows every bad trait, so
    the start takes a labeller to find three in ten bad documents and to accuse
    one in a hundred good ones.
    """
    if not patterns:
        return {}
    keys = list(patterns)
    counts = np.array([patterns[k] for k in keys], float)
    votes = np.array([[k // 3 ** j % 3 for j in reversed(range(len(LABELLERS)))] for k in keys])
    says_good, says_bad = (votes == GOOD).astype(float), (votes == BAD).astype(float)
    start = np.array([0.01, 0.3])
    accuses = np.tile(start, (len(LABELLERS), 1))
    prior = np.array([0.8, 0.2])
    for _ in range(rounds):
        logs = np.log(prior) + says_bad @ np.log(accuses) + says_good @ np.log(1 - accuses)
        belief = np.exp(logs - logs.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        weight = belief * counts[:, None]
        prior = (weight.sum(0) + 1) / (counts.sum() + 2)
        accuses = (says_bad.T @ weight + 2 * start) / ((says_bad + says_good).T @ weight + 2)
        accuses[:, 0] = np.minimum(accuses[:, 0], MOST_FALSE)
    return dict(zip(keys, belief[:, 0].tolist()))


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        _, single, pair, words = profile(data, offsets)
        total = sums_by_text(self.weights[single] + self.weights[pair], words.first)
        counts = words.counts()
        return np.where(counts > 0, 1 / (1 + np.exp(-np.clip(total / np.maximum(counts, 1) + self.offset, -30, 30))), 0.0)


def _fit_scorer(buckets: np.ndarray, shares: np.ndarray, rows: np.ndarray, good: np.ndarray, steps: int = 400) -> QualityModel:
    """Logistic regression on shares of hashed features, with both classes weighing the same."""
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    gradient_scale = np.sqrt(np.bincount(buckets, shares ** 2 * weight[rows], BUCKETS)) + 1e-3
    w, offset, moved, moved_offset = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[buckets] * shares, len(good)) + offset, -30, 30)))
        error = good / max(good.sum(), 1e-9) * (1 - p) - (1 - good) / max((1 - good).sum(), 1e-9) * p
        moved = 0.9 * moved + np.bincount(buckets, shares * error[rows], BUCKETS) / gradient_scale - 1e-4 * w
        moved_offset = 0.9 * moved_offset + error.sum()
        w, offset = w + 0.5 * moved, offset + 0.1 * moved_offset
    return QualityModel(w, offset)


def fit(docs: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Labels from the votes on all texts; the scorer learns from about ``sample_rows`` different texts."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes, buckets, shares, sizes = [], [], [], []
        for _, data, offsets in text_chunks(batch.column(0)):
            own, single, pair, words = profile(data, offsets)
            votes.append(np.where(words.counts() > 0, own, -1))
            texts = words.texts()
            found, count = np.unique(np.concatenate([texts, texts]) * BUCKETS + np.concatenate([single, pair]), return_counts=True)
            buckets.append((found % BUCKETS).astype(np.int32))
            shares.append((count / words.counts()[found // BUCKETS]).astype(np.float32))
            sizes.append(np.bincount(found // BUCKETS, minlength=len(offsets) - 1))
        at = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(votes)), batch.column(1), pa.ListArray.from_arrays(at, pa.array(np.concatenate(buckets))),
             pa.ListArray.from_arrays(at, pa.array(np.concatenate(shares)))], ["votes", "pick", "buckets", "shares"])

    rows = docs.select("text", F.xxhash64("text").alias("pick"))
    described = stored(map_columns(rows, "votes long, pick long, buckets array<int>, shares array<float>", describe).where("votes >= 0"), "quality-profiles")
    labels = estimate_labels({r["votes"]: r["count"] for r in described.groupBy("votes").count().collect()})
    sample = hash_sample(described, sample_rows, "pick").orderBy("pick").toArrow()
    if not sample.num_rows:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    good = np.array([labels[v] for v in sample["votes"].to_pylist()])
    buckets, shares = sample["buckets"].combine_chunks(), sample["shares"].combine_chunks()
    rows_of = np.repeat(np.arange(len(good)), buckets.value_lengths().to_numpy())
    return _fit_scorer(buckets.flatten().to_numpy(), shares.flatten().to_numpy().astype(float), rows_of, good)


def scorer(spark: SparkSession, model: QualityModel):
    """A column function: the probability that a text is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(data, offsets) for _, data, offsets in text_chunks(texts))]))

    return quality


def good_documents(docs: DataFrame, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``."""
    return docs.where(scorer(docs.sparkSession, fit(docs))(F.col("text")) >= least)


def weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = documents(spark, tables_dir)
    quality = scorer(spark, fit(docs))
    return docs.select("doc_id", quality(F.col("text")).alias("score")).withColumn("accepted", F.col("score") >= ACCEPTED)

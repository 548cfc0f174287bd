"""Reject documents by simple text rules and by the perplexity of a language model.

The model predicts each byte of the UTF-8 text from the three before it, with
interpolated modified Kneser-Ney smoothing.  Spark counts the four-byte runs of
every document by language, so a model grows with what its language's texts
hold.  A language with less than ``least_share`` of all bytes shares one model
with the other small ones, which bounds the number of models.

Frequent junk would teach the models to expect it.  So the first models learn
from the half of each language's documents whose single bytes are most usual, and
the final ones from every document that these do not find far off.  Each step
reads all documents.

The perplexity is that of the whole text, so a senseless part counts in full.
Stretches in another language are no junk: a model of all languages reads them
where it fits better.

Each language gets its own band of perplexity from the quartiles of its
documents.  Text above the band is unlike the language; text below it is
unusually predictable, such as one phrase over and over.  The band is wider for
short texts, whose perplexity varies more.

The rules reject documents under 50 words and those in which over half of the
words lie in three-word phrases that the text repeats.  Null texts have no
words.  A null language counts as one more small language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import documents, map_columns, stored
from kandela.llm.words import CHUNK_BYTES, mix, repeated, spaced_words, split_words, sums_by_text, text_chunks, whole_windows, window_hashes, word_hashes

#: Bytes that one run holds.
RUN = 4
#: Bytes that are read by one model.
STRETCH = 100
#: From about this many bytes on, texts differ by more than chance.
SETTLED = 3_000
#: How many times as far as the quartiles the band reaches.
REACH = 5.0
SMALL_LANGUAGES = "\u0000small"
ALL_LANGUAGES = "\u0000all"
#: Texts are read in pieces whose arrays fit a processor's cache.
PIECE_BYTES = 1 << 18


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes inside one text as numbers, and the bounds of each text's runs."""
    if len(data) < RUN:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    codes = np.zeros(len(data) - RUN + 1, np.uint32)
    for k in range(RUN):
        codes = codes << np.uint32(8) | data[k:k + len(codes)]
    inside = np.ones(len(codes), dtype=bool)
    for k in range(1, RUN):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(codes))]] = False
    bounds = np.zeros(len(offsets), np.int64)
    np.cumsum(np.maximum(np.diff(offsets) - RUN + 1, 0), out=bounds[1:])
    return codes[inside], bounds


def count_sequences(docs: DataFrame, counted: Callable[[list[str | None], np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """How often each language uses each run of four bytes: ``lang``, ``code``, ``n``.

    ``counted`` tells from the languages and runs of some texts which of them count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            waiting: dict[str | None, list[np.ndarray]] = {}
            for row, data, offsets in text_chunks(batch.column(1), PIECE_BYTES):
                codes, bounds = _sequences(data, offsets)
                own = langs[row:row + len(offsets) - 1]
                chosen = counted(own, codes, bounds) if counted else np.ones(len(own), dtype=bool)
                for i in np.flatnonzero(chosen):
                    waiting.setdefault(own[i], []).append(codes[bounds[i]:bounds[i + 1]])
                for lang in [x for x, texts in waiting.items() if sum(map(len, texts)) > CHUNK_BYTES]:
                    held.setdefault(lang, []).append(np.unique(np.concatenate(waiting.pop(lang)), return_counts=True))
            for lang, texts in waiting.items():
                held.setdefault(lang, []).append(np.unique(np.concatenate(texts), return_counts=True))
            for lang, parts in held.items():
                if len(parts) > 8:
                    held[lang] = [_merged(parts)]
        for lang, parts in held.items():
            codes, n = _merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "code", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    n = np.zeros(len(codes), np.int64)
    np.add.at(n, at, np.concatenate([n for _, n in parts]))
    return codes, n


class RunTable:
    """A number for each known run, found by hashing; the most frequent runs are found first."""

    def __init__(self, runs: np.ndarray, values: np.ndarray, n: np.ndarray) -> None:
        bits = max(4, (2 * len(runs)).bit_length())
        self.shift = np.uint32(32 - bits)
        self.runs = np.zeros(1 << bits, np.uint32)
        self.values = np.full(1 << bits, np.nan, np.float32)
        order = np.argsort(-n, kind="stable")
        runs, values = runs[order].astype(np.uint32), values[order]
        at = self._first_place(runs)
        while len(runs):
            places, first = np.unique(at, return_index=True)
            first = first[np.isnan(self.values[places])]
            self.runs[at[first]], self.values[at[first]] = runs[first], values[first]
            left = np.ones(len(runs), dtype=bool)
            left[first] = False
            runs, values, at = runs[left], values[left], (at[left] + 1) % len(self.runs)

    def _first_place(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint32(0x9E3779B1)) >> self.shift).astype(np.int64)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The runs' numbers, NaN for unknown ones."""
        at = self._first_place(runs)
        found = self.values[at]
        other = np.flatnonzero(self.runs[at] != runs)
        at = at[other]
        while len(other):
            taken = ~np.isnan(found[other])
            other, at = other[taken], (at[taken] + 1) % len(self.runs)
            found[other] = self.values[at]
            wrong = self.runs[at] != runs[other]
            other, at = other[wrong], at[wrong]
        return found


@dataclass
class KneserNey:
    """Log probabilities of the seen runs of one to four bytes, and what their histories leave to unseen ones."""

    seen: list[RunTable]
    left_over: list[RunTable]

    def log_probabilities(self, codes: np.ndarray, length: int = RUN) -> np.ndarray:
        if length == 0:
            return np.full(len(codes), -np.log(256), np.float32)
        logs = self.seen[length - 1].find(codes)
        unseen = np.flatnonzero(np.isnan(logs))
        if len(unseen):
            runs = codes[unseen]
            shorter = self.log_probabilities(runs & np.uint32(256 ** (length - 1) - 1), length - 1)
            logs[unseen] = np.nan_to_num(self.left_over[length - 1].find(runs >> np.uint32(8))) + shorter
        return logs


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of one, two, and three or more, from how many counts are that low."""
    c1, c2, c3, c4 = (max(int((n == k).sum()), 1) for k in (1, 2, 3, 4))
    y = c1 / (c1 + 2 * c2)
    return np.clip([0, 1 - 2 * y * c2 / c1, 2 - 3 * y * c3 / c2, 3 - 4 * y * c4 / c3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.85])


def smooth(codes: np.ndarray, n: np.ndarray) -> KneserNey:
    """Interpolated modified Kneser-Ney over runs of one to four bytes."""
    levels = [(codes.astype(np.uint32), n)]
    for length in range(RUN - 1, 0, -1):
        # A shorter run counts once for each byte that comes before it.
        levels.append(np.unique(levels[-1][0] & np.uint32(256 ** length - 1), return_counts=True))
    model = KneserNey([], [])
    shorter_runs, shorter = np.zeros(1, np.uint32), np.full(1, 1 / 256)
    for length, (runs, count) in enumerate(reversed(levels), 1):
        histories, history = np.unique(runs >> np.uint32(8), return_inverse=True)
        discount = _discounts(count)[np.minimum(count, 3)]
        total = np.bincount(history, count)
        left_over = np.bincount(history, discount) / total
        ending = np.searchsorted(shorter_runs, runs & np.uint32(256 ** (length - 1) - 1))
        seen = (count - discount) / total[history] + left_over[history] * shorter[ending]
        model.seen.append(RunTable(runs, np.log(seen), count))
        model.left_over.append(RunTable(histories, np.log(left_over), total))
        shorter_runs, shorter = runs, seen
    return model


@dataclass
class ByteFrequencies:
    """Log probabilities of a run's last byte alone, so that junk cannot teach which sign follows which."""

    logs: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self.logs[codes & np.uint32(255)]


Models = dict[str, KneserNey] | dict[str, ByteFrequencies]


def frequencies(codes: np.ndarray, n: np.ndarray) -> ByteFrequencies:
    found = np.bincount(codes & 255, n, 256) + 1
    return ByteFrequencies(np.log(found / found.sum()).astype(np.float32))


def _model_name(lang: str | None, models: Models) -> str:
    return lang if lang in models else SMALL_LANGUAGES


def _models(counts: DataFrame, names: list[str], learn: Callable[[np.ndarray, np.ndarray], Any] = smooth) -> dict[str, Any]:
    """A model for each named language, one for the other languages, and one for all."""
    model = F.when(F.col("lang").isin(names), F.col("lang")).otherwise(F.lit(SMALL_LANGUAGES))
    merged = counts.select(F.explode(F.array(model, F.lit(ALL_LANGUAGES))).alias("model"), "code", "n").groupBy("model", "code").agg(F.sum("n").alias("n"))
    rows = merged.toArrow()
    of, codes, n = (rows[c].to_numpy() for c in ("model", "code", "n"))
    models = {}
    for name in [*names, SMALL_LANGUAGES, ALL_LANGUAGES]:
        own = np.flatnonzero(of == name)
        if len(own):
            own = own[np.argsort(codes[own])]
            models[name] = learn(codes[own], n[own])
    return models


def _own_logs(models: Models, names: list[str], codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probabilities of all runs, each by the model of its text, and NaN where that is missing."""
    logs = np.full(len(codes), np.nan, np.float32)
    for name in set(names) & set(models):
        of = np.flatnonzero(np.repeat([n == name for n in names], lengths))
        logs[of] = models[name].log_probabilities(codes[of])
    return logs


def _own_surprises(models: Models, names: list[str], codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log perplexity per byte of whole texts by their own model, NaN for texts without a run of four bytes."""
    found = np.full(len(names), np.nan)
    lengths = np.diff(bounds)
    filled = np.flatnonzero(lengths)
    if len(filled):
        found[filled] = -np.add.reduceat(_own_logs(models, names, codes, lengths), bounds[filled], dtype=np.float64) / lengths[filled]
    return found


def _surprises(models: dict[str, KneserNey], names: list[str], codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log perplexity per byte of whole texts, each stretch read by the model that fits it better.

    NaN for texts without a run of four bytes or without a model.
    """
    found = np.full(len(names), np.nan)
    lengths = np.diff(bounds)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return found
    stretches = np.maximum(lengths[filled] // STRETCH, 1)
    first = np.cumsum(stretches) - stretches
    within = np.arange(stretches.sum()) - np.repeat(first, stretches)
    edges = np.repeat(bounds[filled], stretches) + within * np.repeat(lengths[filled], stretches) // np.repeat(stretches, stretches)
    read = [np.add.reduceat(logs, edges, dtype=np.float64)
            for logs in (_own_logs(models, names, codes, lengths), models[ALL_LANGUAGES].log_probabilities(codes))]
    found[filled] = -np.add.reduceat(np.maximum(*read), first) / lengths[filled]
    return found


def _distance(surprise: Any, median: Any, length: Any) -> Any:
    """How far a text lies from the median, in units of how much texts of that length vary."""
    return (surprise - median) / (1 / length + 1 / SETTLED) ** 0.5


def _bands(scored: DataFrame, below: float, above: float) -> dict[str, tuple[float, float, float]]:
    """Each model's median log perplexity, and the least and greatest distance from it inside the band."""

    def by_model(value: Column, shares: list[float]) -> dict[str, list[float]]:
        found = scored.groupBy("model").agg(F.percentile_approx(value, shares, 10_000).alias("q"))
        return {r["model"]: r["q"] for r in found.where("q is not null").collect()}

    medians = by_model(F.col("log_perplexity"), [0.5])
    median = F.lit(None).cast("double")
    for name, (found,) in medians.items():
        median = F.when(F.col("model") == name, F.lit(found)).otherwise(median)
    quartiles = by_model(_distance(F.col("log_perplexity"), median, F.col("n_scored")), [0.25, 0.75])
    # The least slack keeps the quartiles' own texts inside, however their distance is rounded.
    return {name: (medians[name][0], below * low - 1e-9, above * high + 1e-9) for name, (low, high) in quartiles.items()}


def _refitted(docs: DataFrame, models: Models, names: list[str], reach: float) -> dict[str, KneserNey]:
    """Models of all documents that lie at most ``reach`` times as far from the median as the quartiles."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        of = [_model_name(lang, shared.value) for lang in batch.column(0).to_pylist()]
        lengths, found = [np.zeros(0, np.int64)], [np.zeros(0)]
        for row, data, offsets in text_chunks(batch.column(1), PIECE_BYTES):
            codes, bounds = _sequences(data, offsets)
            lengths.append(np.diff(bounds))
            found.append(_own_surprises(shared.value, of[row:row + len(offsets) - 1], codes, bounds))
        columns = [pa.array(of, pa.string()), pa.array(np.concatenate(lengths)), pa.array(np.concatenate(found), from_pandas=True)]
        return pa.RecordBatch.from_arrays(columns, ["model", "n_scored", "log_perplexity"])

    scored = map_columns(docs.select("lang", "text"), "model string, n_scored long, log_perplexity double", each)
    bands = _bands(stored(scored.where("log_perplexity is not null"), "perplexity-scored"), reach, reach)

    def inside(langs: list[str | None], codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        of = [_model_name(lang, shared.value) for lang in langs]
        median, low, high = np.array([bands.get(name, (np.nan,) * 3) for name in of]).T
        distance = _distance(_own_surprises(shared.value, of, codes, bounds), median, np.maximum(np.diff(bounds), 1))
        return (low <= distance) & (distance <= high)

    return _models(count_sequences(docs, inside), names)


def fit(docs: DataFrame, least_share: float = 0.01) -> dict[str, KneserNey]:
    """Models of all but outlying texts, by language for those with ``least_share`` of the bytes."""
    counts = stored(count_sequences(docs), "perplexity-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    own = counts.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("lang").isNotNull() & (F.col("n") >= least_share * total))
    names = [r["lang"] for r in own.select("lang").collect()]
    typical = _refitted(docs, _models(counts, names, frequencies), names, 1.0)
    return _refitted(docs, typical, names, REACH)


def _rule_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, their characters, signs, repeated lines, and words in repeated phrases of each text."""
    table = spaced_words()
    words = split_words(data, offsets, table)
    texts = words.texts()
    characters = sums_by_text(table[data] & ((data & 0xC0) != 0x80), offsets)
    signs = np.zeros(256, dtype=bool)
    signs[list(b"#*$%&|<>")] = True
    not_newline = np.ones(256, dtype=bool)
    not_newline[0x0A] = False
    lines = split_words(data, offsets, not_newline)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_texts = lines.texts()[with_word]
    keys = mix(word_hashes(lines)[with_word] ^ mix(line_texts.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[first] = False
    at = whole_windows(words, 3)
    phrases = at[repeated(mix(window_hashes(word_hashes(words), 3)[at] ^ mix(texts[at].astype(np.uint64))))]
    covered = np.zeros(len(texts), dtype=bool)
    for k in range(3):
        covered[phrases + k] = True
    return [words.counts(), characters, sums_by_text(signs[data], offsets),
            np.bincount(line_texts[again], minlength=len(offsets) - 1), sums_by_text(covered, words.first)]


_RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """Rule counts and log perplexity per byte of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [_model_name(lang, shared.value) for lang in batch.column(1).to_pylist()]
            counts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in _RULE_COLUMNS]
            surprise, lengths = [np.zeros(0)], [np.zeros(0, np.int64)]
            for row, data, offsets in text_chunks(batch.column(2), PIECE_BYTES):
                for column, found in zip(counts, _rule_counts(data, offsets)):
                    column.append(found)
                codes, bounds = _sequences(data, offsets)
                surprise.append(_surprises(shared.value, names[row:row + len(offsets) - 1], codes, bounds))
                lengths.append(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), *(pa.array(np.concatenate(c).astype(np.int64)) for c in counts),
                 pa.array(np.concatenate(lengths)), pa.array(np.concatenate(surprise), from_pandas=True)],
                ["doc_id", "model", *_RULE_COLUMNS, "n_scored", "log_perplexity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in _RULE_COLUMNS)
    return docs.select("doc_id", "lang", "text").mapInArrow(each, f"doc_id {id_type}, model string, {columns}, n_scored long, log_perplexity double")


def judge(measured: DataFrame, below: float = REACH, above: float = REACH) -> DataFrame:
    """Add ``base_failed`` and ``kept``: within the rules and the language's perplexity band.

    What counts is the distance from the language's median, in units of how much
    texts of that length vary.  The band reaches ``below`` times as far as the
    lower quartile and ``above`` times as far as the upper one.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    inside = F.lit(False)
    for name, (median, low, high) in _bands(measured.where("not base_failed"), below, above).items():
        distance = _distance(F.col("log_perplexity"), F.lit(median), F.greatest("n_scored", F.lit(1)))
        inside = F.when(F.col("model") == name, distance.between(low, high)).otherwise(inside)
    return measured.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def perplexity_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether the rules and its perplexity keep it."""
    docs = documents(spark, tables_dir)
    measured = stored(measure(docs, fit(docs)), "perplexity-measured")
    return judge(measured).select("doc_id", *_RULE_COLUMNS, "base_failed", "kept", "log_perplexity")

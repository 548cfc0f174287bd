"""Score texts for toxic language with a string-kernel support vector machine.

Two words are alike if they share subsequences of three characters, and each
shared one counts less the wider it is spread: the gap-weighted subsequence
kernel.  An insult therefore stays recognisable with letters put in between,
left out or replaced by digits, and in inflected forms.  A word's edges count as
characters.  White space between single letters is skipped, so letters set apart
are read as a word.  Words of more than ``PIECE`` characters, as in text without
spaces, are read in overlapping pieces, each scored like a word.

The support vector machine works on Nystroem features: a word's kernel with a
set of landmark words.  Because the kernel's subsequences span at most five
characters, the landmarks and the machine fold into one weight per subsequence,
and a whole batch of texts is scored by table look-ups.

Labels belong to texts, not to words.  Training starts from the subsequences
that are frequent in toxic texts and picks the most suspicious sentence parts of
each labelled text; it fits the machine to them and picks again.  A text's score
is that of its most toxic word, mapped to a probability.

Null and empty texts score as a text without suspicious words.  If the labels
hold only one class, every text scores that class's share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import documents, hash_sample, map_columns, stored
from kandela.llm.words import WHITE_SPACE, text_chunks

_EDGE, _DROPPED = 0, 255
_SPREADS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_DECAY = 0.7
_SIZE = 1 << 15
PIECE = 16
_STEP = 4
#: Digits and signs written for letters.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def _letter_codes() -> np.ndarray:
    """Bytes as 26 letters, 5 groups of characters beyond ASCII, edges, and bytes to skip."""
    table = np.full(256, _DROPPED, np.uint8)
    for letter in range(26):
        table[[0x41 + letter, 0x61 + letter]] = letter + 1
    for sign, letter in _LOOKALIKES.items():
        table[ord(sign)] = table[ord(letter)]
    table[0x80:0xC0] = 27 + np.arange(64) % 5
    table[list(WHITE_SPACE)] = _EDGE
    return table


_CODES = _letter_codes()


def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes with one edge between words, and where each text begins and ends among them."""
    codes = np.insert(_CODES[data], offsets, _EDGE)
    bounds = offsets + np.arange(len(offsets))
    keep = codes != _DROPPED
    kept = np.flatnonzero(keep)
    edges = codes[kept] == _EDGE
    text_edge = np.zeros(len(codes), dtype=bool)
    text_edge[bounds] = True
    double = edges & np.concatenate([[False], edges[:-1]]) & ~text_edge[kept]
    kept = kept[~double]
    edges, ends = codes[kept] == _EDGE, text_edge[kept]
    spaced = np.zeros(len(kept), dtype=bool)
    spaced[2:-2] = edges[:-4] & ~edges[1:-3] & edges[2:-2] & ~ends[2:-2] & ~edges[3:-1] & edges[4:]
    kept = kept[~spaced]
    return codes[kept], np.searchsorted(kept, bounds)


def subsequences(codes: np.ndarray):
    """For each spread: the subsequence that starts at each character, whether it lies in one word, and its value."""
    edges = np.flatnonzero(codes == _EDGE)
    room = np.zeros(len(codes), np.int64)
    following = np.searchsorted(edges, np.arange(len(codes)), "right")
    inside = following < len(edges)
    room[inside] = edges[following[inside]] - np.flatnonzero(inside)
    wide = codes.astype(np.int32)
    for a, b in _SPREADS:
        n = len(codes) - b
        if n > 0:
            yield (wide[:n] << 10) | (wide[a:a + n] << 5) | wide[b:b + n], room[:n] >= b, _DECAY ** (b + 1)


def _norms() -> np.ndarray:
    """Length of a word's feature vector by its number of characters and edges."""
    lengths = np.arange(PIECE + 6)
    return np.sqrt(np.maximum(sum(np.maximum(lengths - b, 0) * _DECAY ** (2 * b + 2) for _, b in _SPREADS), 1e-3))


_NORMS = _norms()


def word_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word or piece of a long word begins and ends, and its normalised kernel score."""
    value = np.zeros(len(codes), np.float32)
    for index, inside, decay in subsequences(codes):
        value[:len(index)] += np.where(inside, weights[index], 0) * np.float32(decay)
    edges = np.flatnonzero(codes == _EDGE)
    if not len(edges):
        return edges, edges, value[:0]
    lengths = np.diff(edges, append=len(codes))
    pieces = 1 + np.maximum(0, -(-(lengths - PIECE) // _STEP))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(edges, pieces) + number * _STEP
    ends = np.minimum(begins + PIECE, np.repeat(edges + lengths, pieces))
    sums = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
    return begins, ends, ((sums[ends] - sums[begins]) / _NORMS[ends - begins + 1]).astype(np.float32)


def _text_scores(begins: np.ndarray, ends: np.ndarray, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The greatest word score of each text."""
    return np.maximum.reduceat(scores, np.searchsorted(begins, bounds[:-1])) if len(bounds) > 1 else scores[:0]


@dataclass
class ToxicityModel:
    """A weight for each subsequence, and the map from a text's greatest score to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -30, 30)))


def _subsequence_odds(labelled: DataFrame) -> np.ndarray:
    """Log odds of toxic against other texts for holding each subsequence."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        held = np.zeros((2, _SIZE), np.int64)
        texts = np.zeros(2, np.int64)
        for row, data, offsets in text_chunks(batch.column(0)):
            codes, bounds = encode(data, offsets)
            text = np.repeat(np.arange(len(offsets)), np.diff(bounds, append=len(codes)))
            pairs = np.unique(np.concatenate([np.zeros(0, np.int64)] + [
                text[:len(index)][inside] * _SIZE + index[inside] for index, inside, _ in subsequences(codes)]))
            label = toxic[row + np.minimum(pairs // _SIZE, len(offsets) - 2)]
            for side in (0, 1):
                held[side] += np.bincount(pairs[label == side] % _SIZE, minlength=_SIZE)
                texts[side] += int((toxic[row:row + len(offsets) - 1] == side).sum())
        found = np.flatnonzero(held.any(axis=0))
        columns = [np.append(found, -1), np.append(held[1][found], texts[1]), np.append(held[0][found], texts[0])]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["at", "toxic", "other"])

    counts = map_columns(labelled.select("text", "toxic"), "at long, toxic long, other long", count)
    rows = counts.groupBy("at").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas().set_index("at")
    texts = rows.loc[-1]
    rows = rows.drop(index=-1)
    share = lambda side: (rows[side].to_numpy() + 0.5) / (texts[side] + 1)
    weights = np.zeros(_SIZE, np.float32)
    weights[rows.index.to_numpy()] = np.log(share("toxic") / share("other"))
    return weights


def _suspects(labelled: DataFrame, weights: np.ndarray, most: int = 2):
    """The words of each labelled text that score highest, and one that a hash picks."""

    def pick(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        words, labels, ranks, scored = [], [], [], []
        for row, data, offsets in text_chunks(batch.column(0)):
            codes, bounds = encode(data, offsets)
            begins, ends, scores = word_scores(codes, weights)
            first = np.searchsorted(begins, bounds)
            for i in range(len(offsets) - 1):
                own = scores[first[i]:first[i + 1]]
                best = np.argsort(-own, kind="stable")[:most]
                for rank, at in enumerate([*best, (len(own) * 7919 + 13) % max(len(own), 1)]):
                    words.append(codes[begins[first[i] + at]:ends[first[i] + at] + 1].tobytes())
                    labels.append(int(toxic[row + i]))
                    ranks.append(rank)
                    scored.append(float(own[at]))
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(labels, pa.int32()), pa.array(ranks, pa.int32()), pa.array(scored, pa.float64())],
                                          ["word", "toxic", "rank", "score"])

    return map_columns(labelled.select("text", "toxic"), "word binary, toxic int, rank int, score double", pick).toPandas()


def _features(words: list[bytes]) -> np.ndarray:
    """Each word's normalised vector of subsequences."""
    out = np.zeros((len(words), _SIZE), np.float32)
    for i, word in enumerate(words):
        codes = np.frombuffer(word, np.uint8)
        for index, inside, decay in subsequences(codes):
            np.add.at(out[i], index[inside], decay)
        out[i] /= _NORMS[min(len(codes), len(_NORMS) - 1)]
    return out


def fit_words(words: list[bytes], toxic: np.ndarray, landmarks: int, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Fit a linear machine with squared hinge loss on Nystroem features; returns weights of subsequences."""
    order = np.random.default_rng(7).permutation(len(words))
    half = landmarks // 2
    chosen = np.concatenate([order[toxic[order] == 1][:half], order[toxic[order] == 0][:half]])
    marks = _features([words[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([_features(words[i:i + 512]) @ marks.T for i in range(0, len(words), 512)]) @ root
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(toxic == 1, 1.0, -1.0)
    weight = np.where(toxic == 1, 0.5 / max((toxic == 1).sum(), 1), 0.5 / max((toxic == 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x).max() + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (-2 * x.T @ (weight * y * slack) + penalty * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return marks.T @ (root @ w[:-1])


def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the score."""
    centre, scale = scores.mean(), scores.std() + 1e-6
    x = np.stack([(scores - centre) / scale, np.ones(len(scores))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) + 1e-3 * w)
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def fit(labelled: DataFrame, sample_rows: int = 20_000, landmarks: int = 256, rounds: int = 2) -> ToxicityModel:
    """Fit on about ``sample_rows`` different rows of ``text`` and ``toxic`` (0 or 1), picked by a hash of the text."""
    rows = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = stored(hash_sample(rows, sample_rows, "text", "toxic"), "toxicity-sample").repartition(16)
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        share = min(max(float(sum(k * n for k, n in classes.items())) / max(sum(classes.values()), 1), 0.01), 0.99)
        return ToxicityModel(np.zeros(_SIZE, np.float32), 0.0, float(np.log(share / (1 - share))))
    weights = _subsequence_odds(sample)
    for _ in range(rounds):
        found = _suspects(sample, weights)
        # Toxic texts vouch for their most suspicious word only; the others for all that were picked.
        found = found[(found["toxic"] == 0) | (found["rank"] == 0)].drop_duplicates(["word", "toxic"])
        clean = set(found.loc[found["toxic"] == 0, "word"])
        found = found[(found["toxic"] == 0) | ~found["word"].isin(clean)]
        if found["toxic"].nunique() == 2:
            weights = fit_words(found["word"].tolist(), found["toxic"].to_numpy(), landmarks).astype(np.float32)
    best = _suspects(sample, weights, 1)
    best = best[best["rank"] == 0]
    return ToxicityModel(weights, *_calibrate(best["score"].to_numpy(), best["toxic"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` between 0 and 1 for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [np.zeros(0)]
        for _, data, offsets in text_chunks(batch.column(1)):
            codes, bounds = encode(data, offsets)
            scores.append(_text_scores(*word_scores(codes, shared.value.weights), bounds))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.probabilities(np.concatenate(scores)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs.select("doc_id", "text"), f"doc_id {id_type}, score double", each)


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Words of Arrow text columns as NumPy arrays.

The operators here work on whole Arrow batches: one pass over the UTF-8 bytes
finds every word, and vectorised rolling hashes name words and word windows.
Nulls read as empty texts.  Word and window hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_HASH_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
LETTERS_AND_DIGITS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def spaced_words() -> np.ndarray:
    """Byte table of words that white space ends."""
    table = np.ones(256, dtype=bool)
    table[list(WHITE_SPACE)] = False
    return table


def alphanumeric_words() -> np.ndarray:
    """Byte table of words made of ASCII letters and digits and everything beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[list(LETTERS_AND_DIGITS)] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return data + (((data >= 0x41) & (data <= 0x5A)).view(np.uint8) << 5)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts of about ``limit`` bytes: first row, bytes and text offsets.

    A longer text makes a run of its own; no text is cut.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


@dataclass
class Words:
    """Words of several texts: byte spans, and ``first[i]:first[i + 1]`` as those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts, ends = inside & ~before, before & ~inside
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges] = before[edges]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _HASH_BLOCK + (1 << 12))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)])) for b in (_BASE, _BASE_INVERSE)
            )
        return self.up, self.down


_powers = _Powers()


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        base = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.starts, base + _HASH_BLOCK)))
        piece = words.data[base:words.ends[j - 1]]
        up, down = _powers.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * up[:len(piece)], out=sums[1:])
        s, e = words.starts[i:j] - base, words.ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``size`` consecutive items, one for each start.

    A run's hash is the sum of its items times falling powers of the base.
    Runs of doubling length are combined, so the cost is logarithmic in ``size``.
    """
    total = len(hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    run, width, done, out = hashes, 1, 0, np.zeros(total, np.uint64)
    while done < size:
        shift = np.uint64(pow(int(_BASE), width, 1 << 64))
        if size & width:
            out = out * shift + run[done:done + total]
            done += width
        if done < size:
            run = run[:-width] * shift + run[width:]
            width *= 2
    return mix(out)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of each run of ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    run, width = values, 1
    while width * 2 <= size:
        run = np.minimum(run[:-width], run[width:])
        width *= 2
    rest = size - width
    return np.minimum(run[:len(run) - rest], run[rest:]) if rest else run


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that lie inside one text."""
    if len(words.starts) < size:
        return np.zeros(0, np.int64)
    last = words.first[1:][words.texts()]
    at = np.arange(len(words.starts) - size + 1)
    return at[at + size <= last[:len(at)]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])

"""Words and word windows of Arrow text columns, hashed with numpy.

A word is a run of bytes other than the space and ``\\t \\n \\v \\f \\r``. Hashes
are 64 bits wide: a polynomial over per-byte random numbers, taken from prefix
sums so that no Python loop runs over words, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII bytes other than letters and digits: what is left are bare words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_byte_values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=_U)
_lower_values = _byte_values.copy()
_lower_values[ord("A"):ord("Z") + 1] = _byte_values[ord("a"):ord("z") + 1]
_powers = {b: np.ones(1, _U) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, _U)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """Words of some texts; text ``t`` holds words ``first[t] .. first[t + 1] - 1``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset) \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of ``column`` at most;
    a longer single text stays whole."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                between: np.ndarray = WHITE_SPACE) -> Words:
    """The column's words, with A-Z hashed like a-z if ``lower``; ``between``
    marks the bytes that separate words."""
    data, offsets = text_bytes(column)
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=word[1:-1])
    begins, stops = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = word[1:-1][inner]
    inner = offsets[1:-1][offsets[1:-1] > 0] - 1
    stops[inner] = word[1:-1][inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_lower_values if lower else _byte_values)[data]
    return Words(sequence_hashes(values, starts, ends), np.searchsorted(starts, offsets),
                 starts, ends, data)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then starts[1], ..."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``length`` words inside one text, and
    the number of such runs in each text."""
    counts = np.maximum(words.counts - length + 1, 0)
    at = ranges(words.first[:-1], counts)
    return sequence_hashes(words.hashes, at, at + length), at, counts


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, one text after another,
    and their number. A shorter text is one shingle; a text without words has none."""
    hashes, _, counts = windows(words, length)
    short = np.flatnonzero((counts == 0) & (words.counts > 0))
    whole = sequence_hashes(words.hashes, words.first[short], words.first[short + 1])
    at = np.cumsum(counts) - counts
    sets = [np.unique(hashes[a:a + n]) for a, n in zip(at, counts)]
    for t, h in zip(short, whole):
        sets[t] = np.array([h], _U)
    return (np.concatenate(sets) if sets else hashes), np.array([len(s) for s in sets], np.int64)

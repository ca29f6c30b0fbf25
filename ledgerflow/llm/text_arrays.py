"""Texts of an Arrow column as numpy arrays: word hashes, shingles and byte statistics.

Words are hashed for a whole slice of the column at once.  The hash of a word is a
polynomial over its bytes, modulo 2^64, taken from running sums; the same sums give
the hash of any prefix.  ASCII letters are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20)
_BASE = int(_random.integers(1 << 62, 1 << 63)) | 1
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLDED]
_PLACE = _random.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about SLICE_BYTES each; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


@dataclass
class Words:
    """The words of some texts: hashes in order, and the row boundaries among them."""

    hashes: np.ndarray
    rows: np.ndarray
    prefixes: list[np.ndarray]

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.rows[row]:self.rows[row + 1]]


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
          prefixes: tuple[int, ...] = ()) -> Words:
    """Hash the words of the rows that offsets delimit in data.

    prefixes asks for the hashes of each word's first so many bytes as well; a
    shorter word gives its own hash.
    """
    data, bounds = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power = np.full(len(data) + 1, _BASE, np.uint64)
    inverse = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    power[:1], inverse[:1] = 1, 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[:-1], out=sums[1:])
    hashed = lambda stop: mixed((sums[stop] - sums[begins]) * inverse[begins])
    return Words(hashed(ends), np.searchsorted(begins, bounds),
                 [hashed(np.minimum(begins + n, ends)) for n in prefixes])


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long arrays, depending on their order."""
    total = parts[0] * _PLACE[0]
    for part, place in zip(parts[1:], _PLACE[1:]):
        total = total + part * place
    return mixed(total + np.uint64(len(parts)))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The distinct five-word shingles of a word sequence, sorted.

    A shorter sequence is one shingle as a whole; without words there is none.
    """
    n = min(SHINGLE_WORDS, len(hashes))
    if n == 0:
        return hashes
    return np.unique(combined([hashes[i:len(hashes) - n + 1 + i] for i in range(n)]))

"""Words of whole texts as 64-bit hashes, computed for many documents at once.

The texts of an Arrow batch lie end to end in one byte buffer.  A word is a
maximal run of bytes that are not separators; its hash is a polynomial over its
bytes, taken from prefix sums, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1 << 63)
STEPS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Separators of words: the space and \\x09-\\x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

#: Separators where words are ASCII letters, digits and all non-ASCII characters.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Texts(NamedTuple):
    """Neighbouring documents of a batch: bytes, and where each document starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Document i has the words offsets[i] to offsets[i + 1].
    offsets: np.ndarray


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in chunks of whole documents; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: Powers kept for the next chunk; a longer text has its own, so that its tables don't stay in memory.
KEPT_POWERS = 2 * CHUNK_BYTES


def _computed_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, n), [[BASE], [INVERSE]], np.uint64)
    steps[:, :1] = 1
    np.multiply.accumulate(steps, axis=1, out=steps)
    return steps[0], steps[1]


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _computed_powers(KEPT_POWERS)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n, at least."""
    if n <= KEPT_POWERS:
        return _kept_powers()
    return _computed_powers(n)


def prefix_sums(data: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Prefix sums of the polynomial over ``data``; ``range_hashes`` reads hashes from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range, the same wherever equal bytes stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def find_words(texts: Texts, separators: np.ndarray, fold_case: bool = True) -> Words:
    """All words of a chunk; ``fold_case`` lower-cases the letters A-Z first."""
    data, offsets = texts.data, texts.offsets
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = prefix_sums(data, CODES[LOWER] if fold_case else CODES)
    return Words(range_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of words i to i + n - 1 for every i; the last n - 1 are missing.

    Windows may span two documents: the caller picks those that lie inside one.
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += words[k:k + count] * STEPS[k]
    return mixed(total)


def long_texts(column: pa.Array) -> list[str]:
    """The texts of a column as Python strings; null counts as empty."""
    return column.fill_null("").to_pylist()

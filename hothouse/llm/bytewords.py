"""Splits whole batches of UTF-8 texts into words and hashes them, with numpy over the raw bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Bytes of words: all but white space, or letters, digits and everything beyond ASCII.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of consecutive rows. Row i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as asked for so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                x = np.full(size, base, np.uint64)
                x[0] = 1
                setattr(self, name, np.cumprod(x, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of the texts, in runs of rows of about ``most`` bytes; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield whole[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Words are the longest runs of bytes that ``inside`` allows; A-Z count as a-z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none)
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = word[1:] != word[:-1]
    edge[0] = edge[-1] = True
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    full = word[cuts[:-1]]
    starts, ends = cuts[:-1][full], cuts[1:][full]
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[LOWER][data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(np.searchsorted(starts, offsets), hashes, starts, ends)


def word_chunks(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    for data, offsets in chunks(texts):
        yield split(data, offsets, inside)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words; a row of fewer words, but not none, has all its words as one."""
    counts = np.diff(words.bounds)
    total = np.zeros(0, np.uint64)
    at = np.zeros(0, np.int64)
    if len(words.hashes) >= n:
        size = len(words.hashes) - n + 1
        total = np.zeros(size, np.uint64)
        for i in range(n):
            total = mix(total + words.hashes[i: i + size])
        rows = words.rows()
        same = rows[:size] == rows[n - 1:]
        total, at = total[same], rows[:size][same]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            more = counts[short] > i
            own[more] = mix(own[more] + words.hashes[words.bounds[short[more]] + i])
        at, total = np.concatenate([at, short]), np.concatenate([total, mix(own + counts[short].astype(np.uint64))])
    return at, total

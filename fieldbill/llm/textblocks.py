"""Whole texts of an Arrow batch as flat byte arrays, with word positions and hashes.

Executor-side helpers: operators that need every word of every text work on
blocks of whole documents, a few megabytes at a time, with numpy instead of a
Python loop over words.  White space is the six ASCII characters 9-13 and 32.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as texts have needed them."""

    def __init__(self, base: int = 0xD1342543DE82EF95):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = tuple(np.ones(1, dtype=np.uint64) for _ in self._bases)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        size = len(self._tables[0])
        if size < n:
            while size < n:
                size *= 2
            self._tables = tuple(self._grown(base, size) for base in self._bases)
        return self._tables

    @staticmethod
    def _grown(base: int, size: int) -> np.ndarray:
        table = np.ones(size, dtype=np.uint64)
        have = 1
        while have < size:
            table[have : 2 * have] = table[:have] * np.uint64(pow(base, have, 1 << 64))
            have *= 2
        return table


POWERS = Powers()


@dataclass
class Block:
    """Some whole documents: their rows in the batch, bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks of about ``block_bytes``; a longer text has a block of its own, a null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, where, buffer = texts.buffers()
    where = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(where, where[first] + block_bytes, side="right")) - 1)
        yield Block(first, data[where[first] : where[last]], where[first : last + 1] - where[first])
        first = last


@dataclass
class Words:
    """Words of a block in order: first byte, byte after the last, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def find_words(block: Block, is_word: np.ndarray = ~SPACE) -> Words:
    """Maximal runs of word bytes; they end where their document ends."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = is_word[block.data]
    begins = inside[1:] & ~inside[:-1]
    stops = ~inside[1:] & inside[:-1]
    cuts = block.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased; it depends on the word alone."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = POWERS.upto(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[LOWER[block.data]] * powers[: len(block.data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts])


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` consecutive items, one for every start that has them all."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out += hashes[i : i + n] * np.uint64((_ODD * (2 * i + 3)) & _MASK | 1)
    return mix(out)

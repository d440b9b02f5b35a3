"""Words and hashes of many texts at once, as numpy arrays over UTF-8 bytes.

Arrow hands a batch of texts to a task as one byte buffer with offsets. The
helpers here find words, hash them and count things for all texts of a block
together, so no per-word Python runs. A word is a longest run of characters
other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of texts; NULL counts as empty.

    A block holds whole texts, about ``max_bytes`` together; a longer text has a
    block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def _extend_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        base = np.full(size, _MULTIPLIER, dtype=np.uint64)
        inverse = np.full(size, pow(_MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(inverse)


class SpanHasher:
    """Hashes of any spans of one block, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        _extend_powers(n + 1)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers[:n], out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal bytes give equal hashes, wherever the span lies."""
        return mix((self.prefix[ends] - self.prefix[starts]) * _inverses[starts])


@dataclass
class Words:
    """Words of a block in text order. ``first[i]`` is the index of text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of a block; texts are separate even without white space between them."""
    space = IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    finishes = ~space
    finishes[:-1] &= space[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = ~space[edges]
    finishes[edges - 1] = ~space[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[i : i + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    out = np.zeros(len(keys), dtype=bool)
    if len(keys) < 2:
        return out
    # A table of counts by the leading bits rules most single keys out before the sort.
    bits = max(8, int(len(keys)).bit_length() + 2)
    slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    order = maybe[np.argsort(keys[maybe], kind="stable")]
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i."""
    prefix = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=prefix[1:])
    return prefix[bounds[1:]] - prefix[bounds[:-1]]

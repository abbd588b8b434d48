"""Texts of an Arrow batch as flat byte arrays, and hashes of their words.

Tasks work on blocks of a few megabytes of text at once: one array of bytes,
the offsets of its documents, the bounds of its words. Hashes are 64-bit sums
over random byte codes and depend on nothing but the bytes, so every executor
computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

# Space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def before(flags: np.ndarray) -> np.ndarray:
    """Running totals with a leading 0, to count flags in [a, b) as t[b] - t[a]."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [start, end)."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(data) + 1)[starts])


class Texts:
    """A block of documents: ``data`` bytes, and [``starts``, ``ends``) of each document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = ASCII_LOWER[data] if lower else data
        self.starts, self.ends = offsets[:-1], offsets[1:]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and for each document (plus one) its first word's number."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~WHITE_SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.starts] = cut[self.ends] = True
        first = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
        last = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
        return first, last, np.searchsorted(first, np.append(self.starts, len(self.data)))


def text_blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Split a string column into blocks of about ``size`` bytes: (first row, end row, texts).

    A null text counts as empty; one very long text makes a block of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        b = min(b, len(column))
        yield a, b, Texts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower)
        a = b


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from the hashes of both."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right * np.uint64(0xA0761D6478BD642F) + np.uint64(1))


def word_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words (runs may cross documents; mask those)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1]
    for k in range(1, n):
        out = combine(out, hashes[k : len(hashes) - n + 1 + k])
    return out


def owner(bounds: np.ndarray, n: int) -> np.ndarray:
    """Number of the document that each of ``n`` words belongs to, given first-word bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]

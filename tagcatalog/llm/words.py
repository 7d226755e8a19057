"""Words, word hashes and shingles of a whole Arrow column of texts at once, with numpy over its bytes.

A word is a maximal run of characters other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z. Hashes are
polynomials modulo 2**64 over the bytes, mixed at the end, so that all words of a slice come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE, _SEED = 0x9E3779B97F4A7C15 | 5, 20260
_BYTE = np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """All words of some texts, in order. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``most`` bytes of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (with the end of the last)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    size = max(1 << max(n - 1, 1).bit_length(), 2 * SLICE_BYTES)
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """``h`` such that ``span_hash(h, a, b)`` is the hash of bytes ``a`` to ``b``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((h[end] - h[start]) * _power(len(h))[1][start])


def words(texts: pa.Array, between: np.ndarray = SPACES) -> Words:
    """Words are runs of bytes that are not ``between`` words."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(data, row, start, end, span_hash(running_hash(data), start, end), first)


def shingle_hashes(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where those of each text begin.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n, count = len(w.hash), np.diff(w.first)
    total, same = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(width):
        same = np.zeros(n, bool)
        same[: n - k] = w.row[k:] == w.row[: n - k] if k else True
        factor = np.uint64(pow(_BASE, 3 * k + 7, 2**64))
        total[: n - k] += np.where(same[: n - k], w.hash[k:] * factor, np.uint64(0))
    short = w.first[:-1][(count > 0) & (count < width)]
    same[short] = True
    keep = np.flatnonzero(same)
    return mix(total[keep]), np.searchsorted(keep, w.first)

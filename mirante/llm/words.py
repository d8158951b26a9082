"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a longest run of characters other than space and the control characters tab to carriage
return. Those separators are single bytes in UTF-8, so words are found on bytes without decoding.
Texts are handled whole, in blocks of about ``BLOCK_BYTES``, which bounds the memory of a task; only
a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers.append(np.cumprod(p, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of a block of texts; word ``i`` is ``data[start[i]:end[i]]``."""

    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text starts in data, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # the first word of each text, and the number of words
    hash: np.ndarray  # 64-bit hash of each word

    @property
    def text(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count over each word."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.end] - total[self.start]

    def chars(self) -> np.ndarray:
        """Code points of each word."""
        return self.sums((self.data & 0xC0) != 0x80)


def find_words(column: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """The words of a block; null texts have none. ``lower`` folds A-Z before hashing; ``separator`` says for each of the
    256 bytes whether it parts words (ASCII characters only)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    gap = separator[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    powers, inverse = _powers_of_base(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=running[1:])
    hashes = mix((running[end] - running[start]) * inverse[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows holding about ``BLOCK_BYTES`` of the text column each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words that lies within one text."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = h * np.uint64(_BASE) + words.hash[k:k + count]
    inside = np.ones(count + n, bool)
    for k in range(1, n):  # a run may not cross the first word of a later text
        at = words.first[1:] - k
        inside[at[at >= 0]] = False
    first = np.flatnonzero(inside[:count])
    return first, mix(h[first])


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word runs as sorted hashes.

    A text of fewer words has its whole word sequence as the only one; a text without words has none.
    """
    first, h = windows(words, n)
    bounds = np.searchsorted(first, words.first)
    for i in range(len(words.first) - 1):
        a, b = words.first[i], words.first[i + 1]
        if b - a >= n:
            yield np.unique(h[bounds[i]:bounds[i + 1]])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for x in words.hash[a:b]:
                whole = whole * np.uint64(_BASE) + x
            yield mix(whole + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)

"""Vectorised hashing of words and byte spans over whole batches of texts.

A batch of texts is one byte array plus the offset of each text in it.  Hashes
of arbitrary spans come from a running sum of ``value(byte) * BASE**position``
(modulo 2**64), so the hash of any span costs two look-ups, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
SLICE_BYTES, SLICE_ROWS = 2 << 20, 1024
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    one = np.ones(1, dtype=np.uint64)
    return tuple(np.concatenate([one, np.multiply.accumulate(np.full(size, b, dtype=np.uint64))])
                 for b in (BASE, inverse))


class SpanHasher:
    """Hashes of any span ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES, 1 << max(len(data), 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` bytes, by start position."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one array, and the ``n + 1`` offsets of its texts (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of whole rows of about ``limit`` text bytes at most, with their bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(at + 1, to), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, to - at), data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
            at = to


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of every text, and the ``n + 1`` positions of the texts in that word list."""
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = separator[data]
    inner = offsets[1:-1]
    starts = ~blank[1:-1] & blank[:-2]
    ends = ~blank[1:-1] & blank[2:]
    cut = inner[(inner > 0) & (inner < len(data))]
    starts[cut] = ~blank[1:-1][cut]
    ends[cut - 1] = ~blank[1:-1][cut - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per white-space-separated word (A-Z lower-cased), and the word offsets of the texts."""
    first, last, words = word_spans(data, offsets)
    return SpanHasher(LOWER[data]).spans(first, last), words


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of ``width``-word shingles of each text.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    hashes, words = word_hashes(data, offsets)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        runs += hashes[j: j + n] * weights[j]
    runs = mix(runs)
    out = []
    for a, b in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a: b - width + 1]))
        elif b > a:
            out.append(mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out

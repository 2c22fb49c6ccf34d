"""Whole texts as byte arrays, for the per-batch work of the text operators.

Spark hands a task its rows as Arrow record batches. These helpers view the text
column of a batch as one flat array of UTF-8 bytes plus the offsets where each
document starts, so splitting and hashing are array operations instead of loops
over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; document i is ``bytes[offsets[i]:offsets[i + 1]]``,
    and a NULL text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut each batch into runs of whole documents of about ``limit`` bytes of text, so
    memory does not follow the length of the texts. A longer document comes alone."""
    for batch in batches:
        data, offsets = flat_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def segments(data: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the bytes at ``cuts`` and at every document start.

    Returns the segments' boundaries and, per document, the index of its first segment
    (one more entry closes the last document).
    """
    marked = np.zeros(len(data) + 1, dtype=bool)
    marked[cuts] = True
    marked[offsets] = True
    bounds = np.flatnonzero(marked)
    return bounds, np.searchsorted(bounds, offsets)


def distinct_segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(index into the distinct segments per segment, the distinct segments as text)."""
    count = len(bounds) - 1
    if count < 1:
        return np.zeros(0, np.int64), pa.array([], pa.string())
    texts = pa.Array.from_buffers(pa.large_string(), count, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = texts.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for each (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, runs of bytes other than ASCII white space: (starts, ends, first word of each
    document; one more entry closes the last document). Words never cross documents."""
    inside = ~_SPACES[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    cut = before.copy()
    cut[offsets] = False
    starts = np.flatnonzero(inside & ~cut[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(before & ~after)
    return starts, ends, np.searchsorted(starts, offsets)


def word_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes of all :func:`words`, on end."""
    return data[~_SPACES[data]]


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# A fixed random value per byte, so that short strings spread over all 64 bits.
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK = 4096


def _power_tables(factor: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short tables whose products ``high[i // 4096] * low[i % 4096]`` are the powers of ``factor``."""
    low = np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, factor)))
    return np.cumprod(np.append(np.uint64(1), np.full(size // _BLOCK, low[-1:] * factor))), low


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one running sum.

    Equal bytes give equal hashes wherever they stand, in any array.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        high, low = _power_tables(_BASE, len(data))
        self._inverse = _power_tables(_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * np.outer(high, low).ravel()[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = self._inverse
        return mixed((self._sums[ends] - self._sums[starts]) * (high[starts // _BLOCK] * low[starts % _BLOCK]))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def per_document(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each document's first entry and the next document's."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.float64 if flags.dtype.kind == "f" else np.int64)])
    return sums[first[1:]] - sums[first[:-1]]

"""Whole texts as one byte array: words, hashes and per-text sums in NumPy.

A batch of texts becomes one ``uint8`` array plus the offsets at which each
text starts.  Words are runs of bytes other than space and tab to carriage
return.  Hashes are 64-bit; a segment's hash depends on its bytes alone, so it
is the same in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of text that one step handles at once; bounds the temporary arrays.
STEP_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Masks for the first 0 to 8 bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_array(column) -> pa.Array:
    """A text column as one Arrow array without nulls (null text is empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    return column.fill_null("") if column.null_count else column


def as_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the ``len + 1`` offsets between them."""
    array = text_array(column)
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES):
    """Slices of a batch with at most ``limit`` bytes of text, one text at least."""
    _, offsets = as_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    return _LOWER[data]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or per item) between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each segment ``data[start:end]``; segments are ordered and disjoint."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    within = np.arange(total, dtype=np.int64) - np.repeat(first, lengths)
    if total == len(data):
        source = data
    else:
        source = data[within + np.repeat(starts, lengths)]
    value = CODE[source] * powers(int(lengths.max()))[within]
    sums = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    if total:
        sums[full] = np.add.reduceat(value, first[full])
    return mix(sums + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = 64) -> np.ndarray:
    """Hash of each word, eight bytes at a time; words over ``longest`` bytes take ``segment_hashes``."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64)
    large = np.flatnonzero(left > longest)
    out[large] = segment_hashes(data, starts[large], ends[large])
    live = np.flatnonzero(left <= longest) if len(large) else np.arange(len(left))
    at, left = starts[live], left[live]
    while len(live):
        out[live] = mix(out[live] * BASE + (eights[at] & _FIRST[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE):
    """Start and end of every word, and the ``len + 1`` word offsets of the texts.

    ``space`` says for each byte value whether it separates words.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    cut = offsets[(offsets > 0) & (offsets < n)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cut] = inside[cut]
    closes[:-1] &= ~inside[1:]
    closes[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items (order matters)."""
    n = len(items) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = items[:n].copy()
    for k in range(1, width):
        out *= BASE
        out += items[k:n + k]
    return mix(out)


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The segments ``data[start:end]``, which may overlap, as a binary column."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[source])])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every item, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

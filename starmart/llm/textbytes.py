"""Vectorised work on the UTF-8 bytes of Arrow string columns.

Texts are handled in chunks of about a megabyte: whole texts only, so one very long text makes a
chunk of its own. Within a chunk all texts lie in one byte array, and words, lines and windows are
index arrays into it. Spans are compared by 64-bit polynomial hashes taken from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 14

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers: dict[int, np.ndarray] = {}


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = CHUNK_BYTES,
           most_rows: int = CHUNK_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of limited text size; every slice holds at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(total, total[start] + most_bytes, side="right")) - 1
            end = min(max(end, start + 1), start + most_rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the ``rows + 1`` offsets of its texts. Null is empty."""
    if texts.null_count:
        texts = pc.if_else(pc.is_valid(texts), texts, pa.scalar("", texts.type))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the ``rows + 1`` offsets of each text's words."""
    inside = ~gap[data]
    begins, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    begins[:-1] = inside
    begins[1:-1] &= ~inside[:-1]
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < length:
        table = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:length]


class Hashes:
    """Hashes of spans of one sequence of 64-bit values; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power(pow(BASE, -1, 2**64), len(self._sums))
        return mixed((self._sums[ends] - self._sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Hashes(BYTE_VALUES[data]).spans(starts, ends)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, given the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Where windows of ``length`` elements start that stay inside one row."""
    at = np.arange(offsets[-1])
    return at[at + length <= np.repeat(offsets[1:], np.diff(offsets))]


def sums_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` elements lie in any of the spans."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(depth[:length]) > 0


def member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def kept_texts(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The texts without the bytes whose ``keep`` is false."""
    sizes = np.concatenate([[0], np.cumsum(sums_between(keep, offsets))]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(data[keep])])


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of batches ordered by their first column, cut so that no value of it is divided."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if not len(columns[0]):
            continue
        last = np.searchsorted(columns[0], columns[0][-1])
        if held and (last or held[-1][0][-1] != columns[0][0]):
            yield [np.concatenate(side) for side in zip(*held, [column[:last] for column in columns])]
            held = []
        elif last:
            yield [column[:last] for column in columns]
        held.append([column[last:] for column in columns])
    if held:
        yield [np.concatenate(side) for side in zip(*held)]


def span_bounds(spans: pa.Array, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end in the chunk of runs of windows: for each text a list of start << 32 | count, or null."""
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    runs = spans.flatten().to_numpy()
    start = offsets[:-1].repeat(sizes) + (runs >> 32)
    return start, start + (runs & 0xFFFFFFFF) + length - 1

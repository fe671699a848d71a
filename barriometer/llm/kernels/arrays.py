"""Utilities and compact encodings for ragged arrays, represented as flat values and row start offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
# Overhead added to each row's size, which limits a chunk to 2^16 rows.
_ROW_BYTES = CHUNK_BYTES >> 16


def chunk_slices(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding at most ``max_bytes`` bytes excluding its first row."""
    starts = np.flatnonzero(
        is_run_start(np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // max_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a column, so that memory usage does not depend on Spark's batch size."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(
                pc.binary_length(batch[column]).to_numpy(), max_bytes
            )
        )


def map_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` chunk by chunk and concatenate the results. It must return one value per text."""
    results = [
        func(texts[rows])
        for rows in chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    ]
    return pa.concat_arrays(results or [func(texts)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, modulo 2^64."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting one entry per distinct key, and a mask selecting all entries with a duplicated key."""
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    distinct_mask = np.empty_like(is_first)
    duplicate_mask = np.empty_like(is_first)
    distinct_mask[order], duplicate_mask[order] = is_first, ~(
        is_first & np.roll(is_first, -1)
    )
    return distinct_mask, duplicate_mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def group_by_bucket(
    buckets: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort values by bucket, the non-empty bucket ids, and their offsets once sorted."""
    order = np.argsort(buckets.astype(np.min_scalar_type(num_buckets)), kind="stable")
    sorted_buckets = buckets[order]
    starts = np.flatnonzero(is_run_start(sorted_buckets))
    return order, sorted_buckets[starts].astype(np.int64), np.append(starts, len(order))


def to_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each row as varints: seven data bits per byte, with the high bit as the continuation flag."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 128
        pending = np.flatnonzero(remaining > 127)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    data[byte_offsets[1:] - 1] &= 127
    return as_binary(data, byte_offsets[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows written by :func:`pack_varints` into signed values and row offsets."""
    data, byte_offsets = to_bytes_and_offsets(column)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(sizes > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values, np.searchsorted(ends, byte_offsets)

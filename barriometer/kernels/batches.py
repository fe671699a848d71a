"""Split Arrow batches by byte size. Spark batches by row count, and kernels use many times their input's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

Rows = pa.Array | pa.RecordBatch | pa.Table

_SLICE_BYTES = 1 << 18


def slices(rows: Rows, max_bytes: int = _SLICE_BYTES) -> Iterator[Rows]:
    """Yield zero-copy slices of at most ``max_bytes``, in row order. An oversized row gets its own slice."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
        return
    midpoint = len(rows) // 2
    yield from slices(rows[:midpoint], max_bytes)
    yield from slices(rows[midpoint:], max_bytes)

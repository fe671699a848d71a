"""Compute connected components of the edges within a single partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` of the edge list (``a``, ``b``) with the minimum node ID in its ``component``."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(column) for column in "ab" for batch in batches]
    )
    nodes = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged_mask = root[src] != root[dst]
        src = root[src[unmerged_mask]]
        dst = root[dst[unmerged_mask]]
    yield pa.record_batch([nodes, nodes.take(root)], ["node", "component"])

"""Exact intersection tests within small groups of line segments, vectorized over an Arrow batch.

Bounding boxes are compared as doubles, which is exact. Predicates that involve multiplication use arbitrary-precision
integers, so touching, crossing and collinear segments are always classified correctly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barriometer.kernels.wkb import owners

_PAIR_BATCH_SIZE = 1 << 15


def self_crossing(geometries: pa.StructArray) -> pa.Array:
    """Return whether each geometry has a closed ring in which two non-adjacent segments touch or cross."""
    shapes = geometries.flatten()[1]
    rings = shapes.flatten().flatten()
    ring_ids = owners(rings)
    x, y = (ordinate.to_numpy() for ordinate in rings.flatten().flatten())
    start = np.flatnonzero(
        (ring_ids[1:] == ring_ids[:-1]) & ((x[1:] != x[:-1]) | (y[1:] != y[:-1]))
    )
    ring_ids = ring_ids[start]
    coords = np.array([x[start], y[start], x[start + 1], y[start + 1]])
    segment_counts = np.bincount(ring_ids)
    has_intersection = np.zeros(len(rings), bool)
    for a, b in _find_ring_bbox_overlaps(ring_ids, coords):
        is_candidate = (
            (b - a > 1)
            & (b - a < segment_counts[ring_ids[a]] - 1)
            & ~has_intersection[ring_ids[a]]
        )
        a, b = a[is_candidate], b[is_candidate]
        segment_a, segment_b = _as_integers(np.array([coords[:, a], coords[:, b]]))[0]
        has_intersection[
            ring_ids[
                a[_straddles(segment_a, segment_b) & _straddles(segment_b, segment_a)]
            ]
        ] = True
    intersecting_ids = owners(shapes)[owners(shapes.flatten())[has_intersection]]
    return pa.array(np.isin(np.arange(len(geometries)), intersecting_ids))


def outline_nodes(
    cells: pa.ListArray, level: pa.Array, cx: pa.Array, cy: pa.Array
) -> pa.ListArray:
    """Return the nodes inside each grid cell: edge start points and intersections between edges.

    Each node has the index of its ``edge`` within the cell, its fractional position ``along`` that edge, its ``x``
    and ``y``, and the edge's weight ``w`` in the union outline from that node onward (0 if not on the outline).
    Where collinear edges overlap, only the first contributes to the outline.
    """
    cell_ids = owners(cells)
    *coords, weight = (field.to_numpy() for field in cells.flatten().flatten())
    coords = np.array(coords)
    int_coords, shift = _as_integers(coords)
    edge, numerator, denominator = _find_split_points(cell_ids, coords, int_coords)
    position = (
        int_coords[:2, edge] * denominator
        + (int_coords[2:, edge] - int_coords[:2, edge]) * numerator
    )

    level, *cell_xy = (column.to_numpy()[cell_ids[edge]] for column in (level, cx, cy))
    in_cell = np.flatnonzero(
        (position // (denominator << (level + shift).astype(object)) == cell_xy).all(
            axis=0
        )
    )
    in_cell = in_cell[np.argsort(edge[in_cell], kind="stable")]
    edge, numerator, denominator, position = (
        edge[in_cell],
        numerator[in_cell],
        denominator[in_cell],
        position[:, in_cell],
    )
    x, y = (position / (denominator << shift)).astype(float)

    other, node = _interval_join(cell_ids, coords[1], coords[3], cell_ids[edge], y)
    crosses, overlaps = _test_ray_crossings(
        int_coords[:, other],
        int_coords[:, edge[node]],
        position[:, node],
        denominator[node],
    )
    left_winding = np.bincount(node, weight[other] * crosses, len(edge))
    right_winding = left_winding - np.bincount(
        node, weight[other] * overlaps, len(edge)
    )
    is_first = np.bincount(node, overlaps & (other < edge[node]), len(edge)) == 0

    fields = {
        "edge": (edge - np.searchsorted(cell_ids, cell_ids[edge])).astype(np.int32),
        "along": (numerator / denominator).astype(float),
        "x": x,
        "y": y,
        "w": is_first * ((left_winding > 0).astype(np.int64) - (right_winding > 0)),
    }
    offsets = np.searchsorted(cell_ids[edge], np.arange(len(cells) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _find_split_points(
    group_ids: np.ndarray, coords: np.ndarray, int_coords: np.ndarray
) -> list[np.ndarray]:
    """Find each edge's start and interior intersections, as edge indices and fractions (numerator, denominator)."""
    a, b = _sweep_bbox_overlaps(group_ids, coords)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    splits = [
        (
            np.arange(len(group_ids)),
            np.zeros(len(group_ids), object),
            np.ones(len(group_ids), object),
        )
    ]

    # Encode points as complex numbers so that they compare in edge order: by y, then by x.
    start, end = coords[1::2] + 1j * coords[0::2]
    for endpoint, ordinates in ((start, int_coords[:2]), (end, int_coords[2:])):
        is_between = (start[a] < endpoint[b]) & (endpoint[b] < end[a])
        edge, point = a[is_between], ordinates[:, b[is_between]]
        is_collinear = _orientation(int_coords[:, edge], *point) == 0
        edge, point = edge[is_collinear], point[:, is_collinear]
        splits.append(
            (
                edge,
                *(
                    abs(target - int_coords[:2, edge]).sum(axis=0)
                    for target in (point, int_coords[2:, edge])
                ),
            )
        )

    no_shared_endpoint = (
        (start[a] != start[b])
        & (start[a] != end[b])
        & (end[a] != start[b])
        & (end[a] != end[b])
    )
    a = a[no_shared_endpoint]
    b = b[no_shared_endpoint]
    start_side = _orientation(int_coords[:, b], *int_coords[:2, a])
    end_side = _orientation(int_coords[:, b], *int_coords[2:, a])
    crosses = (start_side * end_side < 0) & _straddles(
        int_coords[:, b], int_coords[:, a]
    )
    splits.append(
        (a[crosses], abs(start_side[crosses]), abs(start_side - end_side)[crosses])
    )
    return [np.concatenate(column) for column in zip(*splits)]


def _test_ray_crossings(
    other: np.ndarray, edge: np.ndarray, node: np.ndarray, denominator: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return whether an eastward ray crosses ``other``, and whether ``other`` overlaps ``edge`` at the ray's origin.

    The ray starts just past the position ``node / denominator`` on the edge, and just to the left of the edge.
    """
    x, y = node
    x1, y1, x2, y2 = scaled = other * denominator
    orientation = _orientation(scaled, x, y)
    cross_product = (other[2] - other[0]) * (edge[3] - edge[1]) - (
        other[3] - other[1]
    ) * (edge[2] - edge[0])
    side = np.where(orientation != 0, orientation, cross_product)
    spans_y = (y1 <= y) & (y < y2)
    return spans_y & (side >= 0), (side == 0) & (
        spans_y | ((y1 == y2) & (x1 <= x) & (x < x2))
    )


def _orientation(segment: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = segment
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _straddles(segment: np.ndarray, line: np.ndarray) -> np.ndarray:
    return _orientation(line, *segment[:2]) * _orientation(line, *segment[2:]) <= 0


def _find_ring_bbox_overlaps(
    ring_ids: np.ndarray, coords: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of segment pairs ``a < b`` from the same ring whose bounding boxes intersect.

    Consecutive segments are spatially close, so runs of 2, 4, 8, ... segments form a bounding volume hierarchy
    regardless of the boundary's direction. The traversal prunes pairs of runs whose boxes are disjoint. The ring id
    is treated as a third dimension to keep rings separate.
    """
    low, high = (
        np.vstack([ring_ids, bound_fn(coords[:2], coords[2:])])
        for bound_fn in (np.minimum, np.maximum)
    )
    levels = []
    while low.shape[1] > 1:
        levels.append((low, high))
        run_starts = np.arange(0, low.shape[1], 2)
        low = np.minimum.reduceat(low, run_starts, axis=1)
        high = np.maximum.reduceat(high, run_starts, axis=1)
    stack = [(len(levels), np.zeros((2, min(len(levels), 1)), np.int64))]
    while stack:
        level, pairs = stack.pop()
        if not level:
            yield tuple(pairs[:, pairs[0] < pairs[1]])
            continue
        low, high = levels[level - 1]
        pairs = (2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]).reshape(
            2, -1
        )
        a, b = pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < low.shape[1])]
        pairs = pairs[
            :, ((low[:, a] <= high[:, b]) & (low[:, b] <= high[:, a])).all(axis=0)
        ]
        stack += [
            (level - 1, pairs[:, i : i + _PAIR_BATCH_SIZE])
            for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _sweep_bbox_overlaps(
    group_ids: np.ndarray, coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the unique segment pairs in each group whose bounding boxes intersect, using a sweep along y."""
    (min_x, min_y), (max_x, max_y) = np.minimum(coords[:2], coords[2:]), np.maximum(
        coords[:2], coords[2:]
    )
    a, b = _interval_join(group_ids, min_y, max_y, group_ids, min_y)
    mask = (
        ((min_y[a] < min_y[b]) | (a < b))
        & (min_x[a] <= max_x[b])
        & (min_x[b] <= max_x[a])
    )
    return a[mask], b[mask]


def _interval_join(
    group_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    value_group_ids: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs matching each closed interval to the values it contains within the same group."""
    keys = value_group_ids + 1j * values
    order = np.argsort(keys)
    starts = np.searchsorted(keys[order], group_ids + 1j * low, "left")
    counts = np.searchsorted(keys[order], group_ids + 1j * high, "right") - starts
    interval_ids = np.repeat(np.arange(len(group_ids)), counts)
    return (
        interval_ids,
        order[
            np.arange(counts.sum())
            + (starts - np.cumsum(counts) + counts)[interval_ids]
        ],
    )


def _as_integers(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale doubles losslessly to integers, and return the integers and the bit shift applied."""
    mantissa, exponent = np.frexp(values)
    min_exponent = int(exponent.min(initial=0))
    int_mantissa = np.ldexp(mantissa, 53).astype(np.int64).astype(object)
    return int_mantissa << (exponent - min_exponent).astype(object), 53 - min_exponent

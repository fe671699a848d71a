"""Polygon ring kernels: area and length, polygonisation of boundary edges, and simplification."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa

from barriometer.kernels.batches import slices
from barriometer.kernels.wkb import decode, from_arrow, owners, to_arrow

Vertex = tuple[float, float]

# Size of the per-task deduplication cache. Duplicates that arrive after eviction are merged like any other polygon.
_DEDUP_CACHE_ROWS = 10_000


def list_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each distinct row's WKB ``geometry`` into one row per ring, with its ``signed_area`` and ``length``.

    All rings of a polygon share the same ``polygon`` struct: its mean vertex ``x``, ``y`` and its ``perimeter``.
    """
    for batch in _distinct_slices(batches):
        parts = decode(batch["geometry"], ("Polygon", "MultiPolygon")).field("parts")
        rings = parts.flatten().flatten()
        polygon_ids, ring_ids = owners(parts.flatten()), owners(rings)
        if not len(ring_ids):
            continue
        vertices = [axis.to_numpy() for axis in rings.flatten().flatten()]
        # Translate each ring to start at the origin, so the next ring's first vertex closes the current one.
        x, y = (axis - axis[np.searchsorted(ring_ids, ring_ids)] for axis in vertices)
        next_x, next_y = np.roll(x, -1), np.roll(y, -1)
        lengths = np.hypot(next_x - x, next_y - y)
        weights = 1 / np.bincount(polygon_ids[ring_ids])[polygon_ids[ring_ids]]
        terms = (vertices[0] * weights, vertices[1] * weights, lengths)
        stats = [
            np.bincount(polygon_ids[ring_ids], values, polygon_ids[-1] + 1)[polygon_ids]
            for values in terms
        ]
        columns = {
            **{
                key: batch[key].take(owners(parts)[polygon_ids])
                for key in batch.column_names
                if key != "geometry"
            },
            "polygon": pa.StructArray.from_arrays(stats, ["x", "y", "perimeter"]),
            "ring_no": np.arange(len(rings))
            - np.searchsorted(polygon_ids, polygon_ids),
            "ring": rings,
            "signed_area": np.bincount(ring_ids, x * next_y - next_x * y, len(rings))
            / 2,
            "length": np.bincount(ring_ids, lengths, len(rings)),
        }
        yield from pa.table(columns).to_batches()


def link_outlines(outlines: pa.ListArray) -> pa.StructArray:
    """Build a valid (Multi)Polygon from each list of directed edges. Edges must have the interior on their left."""
    edges = np.column_stack(
        [field.to_numpy() for field in outlines.flatten().flatten()]
    )
    ends = np.cumsum(outlines.value_lengths().to_numpy()).tolist()
    shapes = [
        _assign_holes_to_shells(list(_trace_rings(edges[start:end])))
        for start, end in zip([0, *ends], ends)
    ]
    return to_arrow(
        [("Polygon" if len(parts) == 1 else "MultiPolygon", parts) for parts in shapes]
    )


def simplify(geometries: pa.StructArray, tolerance: float) -> pa.StructArray:
    """Simplify each ring, returning the new ``geometry`` and the maximum ``error`` over all dropped vertices."""
    shapes = from_arrow(geometries)
    errors = np.zeros(len(geometries))
    for row_index, shape in enumerate(shapes):
        for part in shape[1] if shape else []:
            for ring_index, packed in enumerate(part):
                ring = np.frombuffer(packed, "<c16")
                keep_mask, error = _douglas_peucker(ring, tolerance)
                part[ring_index], errors[row_index] = ring[keep_mask].tobytes(), max(
                    errors[row_index], error
                )
    return pa.StructArray.from_arrays(
        [to_arrow(shapes), pa.array(errors)], ["geometry", "error"]
    )


def _distinct_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small slices deduplicated against recent rows. Only digests are cached, to avoid copying whole batches."""
    seen = set()
    for batch in batches:
        for chunk in slices(batch):
            if len(seen) >= _DEDUP_CACHE_ROWS:
                seen.clear()
            keys = chunk.drop_columns("geometry").to_pylist()
            is_new = []
            for key, geometry in zip(keys, chunk["geometry"].to_pylist(), strict=True):
                digest = sha256(repr(key).encode() + geometry).digest()
                is_new.append(digest not in seen)
                seen.add(digest)
            yield chunk.filter(pa.array(is_new, pa.bool_()))


def _trace_rings(edges: np.ndarray) -> Iterator[np.ndarray]:
    """Traverse directed edges and yield simple closed rings.

    Taking the leftmost turn separates polygons that touch at a point. Splitting the path at a revisited
    vertex then separates a hole from the ring it touches.
    """
    adjacency: dict[Vertex, list[Vertex]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges.tolist()):
        adjacency[x1, y1].append((x2, y2))
    visited_edges = set()
    for src, dst in [
        (start, end) for start, targets in adjacency.items() for end in targets
    ]:
        path = {src: None}
        while (src, dst) not in visited_edges and dst in adjacency:
            visited_edges.add((src, dst))
            if dst in path:
                reversed_ring = [dst, path.popitem()[0]]
                while reversed_ring[-1] != dst:
                    reversed_ring.append(path.popitem()[0])
                yield np.array(reversed_ring[::-1])
            path[dst] = None
            src, dst = dst, _choose_leftmost_turn(src, dst, adjacency[dst])


def _choose_leftmost_turn(
    previous: Vertex, vertex: Vertex, candidates: list[Vertex]
) -> Vertex:
    if len(candidates) == 1:
        return candidates[0]
    reverse_angle, *candidate_angles = (
        math.atan2(y - vertex[1], x - vertex[0]) for x, y in (previous, *candidates)
    )
    return max(
        zip(
            ((angle - reverse_angle) % math.tau for angle in candidate_angles),
            candidates,
        )
    )[1]


def _assign_holes_to_shells(rings: list[np.ndarray]) -> list[list[bytes]]:
    """Assign each hole (clockwise ring) to the smallest shell (counterclockwise ring) that contains it."""
    areas = [
        np.dot(ring[1:, 0] + ring[:-1, 0] - 2 * ring[0, 0], np.diff(ring[:, 1]))
        for ring in rings
    ]
    polygons = [
        [rings[index]] for index in np.argsort(areas, kind="stable") if areas[index] > 0
    ]
    bboxes = np.array(
        [[shell.min(axis=0), shell.max(axis=0)] for shell, in polygons]
    ).reshape(-1, 2, 2)
    for hole in (ring for ring, area in zip(rings, areas) if area < 0 and polygons):
        longest_edge = np.hypot(*np.diff(hole, axis=0).T).argmax()
        midpoint = hole[longest_edge : longest_edge + 2].mean(axis=0)
        *smaller, largest = np.flatnonzero(
            ((bboxes[:, 0] <= midpoint) & (midpoint <= bboxes[:, 1])).all(axis=1)
        )
        polygons[
            next(
                (i for i in smaller if _ring_contains_point(polygons[i][0], midpoint)),
                largest,
            )
        ].append(hole)
    return [
        [ring.astype("<f8").tobytes() for ring in polygon]
        for polygon in reversed(polygons)
    ]


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    crossing_signs = (y[:-1] <= 0).astype(int) - (y[1:] <= 0)
    return bool(
        np.count_nonzero(crossing_signs * (x[:-1] * y[1:] - x[1:] * y[:-1]) > 0) % 2
    )


def _douglas_peucker(ring: np.ndarray, tolerance: float) -> tuple[np.ndarray, float]:
    """Return a mask keeping at least four vertices (complex numbers) and the maximum error. Splits are vectorised."""
    keep_mask = np.full(len(ring), len(ring) <= 4 or not np.isfinite(ring).all())
    keep_mask[:1] = keep_mask[-1:] = True
    while not keep_mask.all():
        anchors, dropped = np.flatnonzero(keep_mask), np.flatnonzero(~keep_mask)
        segment_ids = np.searchsorted(anchors, dropped)
        chord, offset = (
            ring[indices] - ring[anchors[segment_ids - 1]]
            for indices in (anchors[segment_ids], dropped)
        )
        projection = np.divide(
            offset, chord, out=np.zeros_like(chord), where=chord != 0
        ).real.clip(0, 1)
        distance = abs(offset - projection * chord)
        if distance.max() <= tolerance and len(anchors) >= 4:
            return keep_mask, distance.max()
        order = np.lexsort((-distance, segment_ids))
        farthest = order[np.unique(segment_ids[order], return_index=True)[1]]
        keep_mask[dropped[farthest[distance[farthest] > tolerance]]] = True
        keep_mask[dropped[distance.argmax()]] = True
    return keep_mask, 0.0

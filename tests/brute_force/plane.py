"""Planar geometry using exact rational arithmetic. A polygon is a list of closed rings; a shape is a list of polygons."""

from __future__ import annotations

import math
import struct
from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise

import numpy as np

KINDS = {1: "Point", 3: "Polygon", 4: "MultiPoint", 6: "MultiPolygon"}


def parse_wkb(data, allowed_types):
    """Parse WKB into its geometry type and non-empty members (positions or polygons).

    Return None if the value is malformed or its type is not one of ``allowed_types`` or their Multi variants.
    """

    def read_geometry(offset):
        byte_order = {0: ">", 1: "<"}[data[offset]]
        geom_type = KINDS[struct.unpack_from(byte_order + "I", data, offset + 1)[0]]
        if geom_type == "Point":
            position = struct.unpack_from(byte_order + "2d", data, offset + 5)
            return (
                geom_type,
                [] if any(map(math.isnan, position)) else [position],
                offset + 21,
            )
        count, offset, items = (
            struct.unpack_from(byte_order + "I", data, offset + 5)[0],
            offset + 9,
            [],
        )
        for _ in range(count):
            if geom_type == "Polygon":
                size = struct.unpack_from(byte_order + "I", data, offset)[0]
                items.append(
                    [
                        struct.unpack_from(byte_order + "2d", data, offset + 4 + 16 * n)
                        for n in range(size)
                    ]
                )
                offset += 4 + 16 * size
            else:
                member_type, members, offset = read_geometry(offset)
                items += {geom_type: members}["Multi" + member_type]
        return geom_type, [items] if geom_type == "Polygon" and items else items, offset

    try:
        geom_type, members, end = read_geometry(0)
    except (TypeError, LookupError, struct.error):
        return None
    return (
        (geom_type, members)
        if end == len(data) and geom_type.endswith(allowed_types)
        else None
    )


def parse_points(data):
    return (parse_wkb(data, "Point") or (None, []))[1]


def parse_polygons(data):
    return (parse_wkb(data, "Polygon") or (None, []))[1]


def positions(shape):
    return [position for polygon in shape for ring in polygon for position in ring]


def bounds(points):
    if not points:
        return (None,) * 4
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def extract_segments(shape):
    segments = [
        (*a, *b)
        for polygon in shape
        for ring in polygon
        for a, b in pairwise(ring)
        if a != b
    ]
    return np.array(segments, float).reshape(-1, 4)


def orientation(ax, ay, bx, by, cx, cy):
    ax, ay, bx, by, cx, cy = map(Fraction, (ax, ay, bx, by, cx, cy))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def find_candidate_pairs(first, second):
    """Yield the index pairs of segments whose bounding boxes intersect."""
    low = np.minimum(second[:, :2], second[:, 2:])
    high = np.maximum(second[:, :2], second[:, 2:])
    for i, segment in enumerate(first):
        overlaps = (np.minimum(segment[:2], segment[2:]) <= high) & (
            np.maximum(segment[:2], segment[2:]) >= low
        )
        yield from ((i, j) for j in np.flatnonzero(overlaps.all(axis=1)))


def find_intersecting_pairs(first, second):
    for i, j in find_candidate_pairs(first, second):
        a, b = first[i], second[j]
        if (
            orientation(*a, *b[:2]) * orientation(*a, *b[2:]) <= 0
            and orientation(*b, *a[:2]) * orientation(*b, *a[2:]) <= 0
        ):
            yield i, j


def distance_to_segments(segments, x, y):
    start = segments[:, :2] - (x, y)
    delta = segments[:, 2:] - segments[:, :2]
    projection = (
        -(start * delta).sum(axis=1) / np.maximum((delta * delta).sum(axis=1), 1e-300)
    ).clip(0, 1)
    return float(np.hypot(*(start + projection[:, None] * delta).T).min())


class Region:
    """A union of polygons that supports point-in-polygon tests."""

    def __init__(self, shape):
        self.shape = shape
        self.lines = [extract_segments([polygon]) for polygon in shape]
        self.all_lines = extract_segments(shape)
        self.box = bounds(positions(shape))

    def locate(self, x, y):
        """Classify a point as 'inside', 'border' or 'outside'.

        A point on an edge is inside only if a probe into every sector between its incident edges is inside.
        """
        if not (self.box[0] <= x <= self.box[2] and self.box[1] <= y <= self.box[3]):
            return "outside"
        bbox = np.array([[x, y, x, y]])
        incident_edges = [
            self.all_lines[j]
            for _, j in find_candidate_pairs(bbox, self.all_lines)
            if orientation(*self.all_lines[j], x, y) == 0
        ]
        if not incident_edges:
            return "inside" if self._covers(x, y) else "outside"
        endpoints = {
            (ex, ey) for edge in incident_edges for ex, ey in (edge[:2], edge[2:])
        } - {(x, y)}
        angles = sorted({round(math.atan2(ey - y, ex - x), 12) for ex, ey in endpoints})
        bisectors = [(a + b) / 2 for a, b in pairwise([*angles, angles[0] + math.tau])]
        probes = [
            (
                Fraction(x) + Fraction(math.cos(a)) / 10**30,
                Fraction(y) + Fraction(math.sin(a)) / 10**30,
            )
            for a in bisectors
        ]
        return "inside" if all(self._covers(*probe) for probe in probes) else "border"

    def contains(self, points):
        locations = {self.locate(*point) for point in points}
        return "inside" in locations and "outside" not in locations

    def touches(self, other):
        vertices = [
            (a, polygon[0][0])
            for a, b in ((self, other), (other, self))
            for polygon in b.shape
        ]
        return any(
            region.locate(*vertex) != "outside" for region, vertex in vertices
        ) or any(find_intersecting_pairs(self.all_lines, other.all_lines))

    def _covers(self, x, y):
        for edges in self.lines:
            candidates = edges[
                (edges[:, [1, 3]].min(axis=1) <= float(y))
                & (edges[:, [1, 3]].max(axis=1) >= float(y))
            ].tolist()
            crossing_edges = [
                edge for edge in candidates if (edge[1] <= y) != (edge[3] <= y)
            ]
            if (
                sum(
                    (orientation(*edge, x, y) > 0) == (edge[3] > edge[1])
                    for edge in crossing_edges
                )
                % 2
            ):
                return True
        return False


def decompose_into_slabs(*shapes):
    """Decompose the intersection of all shapes into vertical slabs of the form (west, east, spans).

    Each span is a (low, high) pair of edges, given by their y-coordinates at the west and east sides of the slab.
    """
    tagged_edges = [
        (edge, (s, p))
        for s, shape in enumerate(shapes)
        for p, polygon in enumerate(shape)
        for edge in extract_segments([polygon])
    ]
    edges = np.array([edge for edge, _ in tagged_edges]).reshape(-1, 4)
    x_splits = set(map(Fraction, edges[:, [0, 2]].ravel()))
    if len({polygon_id for _, polygon_id in tagged_edges}) > 1:
        for i, j in find_candidate_pairs(edges, edges):
            if tagged_edges[i][1] < tagged_edges[j][1]:
                start_side = orientation(*edges[j], *edges[i][:2])
                end_side = orientation(*edges[j], *edges[i][2:])
                if start_side * end_side < 0:
                    start = Fraction(edges[i][0])
                    end = Fraction(edges[i][2])
                    x_splits.add(
                        start + (end - start) * start_side / (start_side - end_side)
                    )
    x_splits = sorted(x_splits)
    edges_by_slab = [{} for _ in x_splits[1:]]
    for edge, polygon_id in tagged_edges:
        (x1, y1), (x2, y2) = sorted(
            [tuple(map(Fraction, edge[:2])), tuple(map(Fraction, edge[2:]))]
        )
        for n in range(bisect_left(x_splits, x1), bisect_left(x_splits, x2)):
            y_coords = tuple(
                y1 + (y2 - y1) * (x - x1) / (x2 - x1) for x in x_splits[n : n + 2]
            )
            edges_by_slab[n][y_coords] = edges_by_slab[n].get(y_coords, set()) ^ {
                polygon_id
            }
    slabs = []
    for (west, east), slab_edges in zip(pairwise(x_splits), edges_by_slab):
        active_polygons, limits = set(), []
        for y_coords in sorted(slab_edges):
            active_polygons ^= slab_edges[y_coords]
            if (len({shape for shape, _ in active_polygons}) == len(shapes)) != len(
                limits
            ) % 2:
                limits.append(y_coords)
        slabs.append((west, east, list(zip(limits[::2], limits[1::2]))))
    return slabs


def area(slabs):
    return math.fsum(
        (east - west) * (sum(high) - sum(low)) / 2
        for west, east, spans in slabs
        for low, high in spans
    )


def intersection_area(first, second):
    """Return the intersection area of two shapes. Polygons outside the other's bounding box cannot contribute."""

    def filter_by_bbox(shape, other):
        boxes = np.array([bounds(positions([polygon])) for polygon in shape])
        return [
            shape[n]
            for _, n in find_candidate_pairs(
                np.array([bounds(positions(other))]), boxes
            )
        ]

    return area(
        decompose_into_slabs(
            filter_by_bbox(first, second), filter_by_bbox(second, first)
        )
    )


def centroid(slabs):
    """Compute the centroid using Simpson's rule, which is exact for the quadratics involved."""
    moments = np.zeros(3, object)
    for west, east, spans in slabs:
        for low, high in spans:
            for weight, t in ((1, 0), (4, Fraction(1, 2)), (1, 1)):
                x, bottom, top = (a + (b - a) * t for a, b in ((west, east), low, high))
                moments += np.array([1, x, (bottom + top) / 2], object) * (
                    weight * (east - west) * (top - bottom)
                )
    return float(moments[1] / moments[0]), float(moments[2] / moments[0])


def outline(slabs):
    """Return the boundary segments of a slab decomposition."""
    segments = [
        (west, side[0], east, side[1])
        for west, east, spans in slabs
        for span in spans
        for side in span
    ]
    padded = [(None, slabs[0][0], []), *slabs, (None, None, [])]
    for (_, x, left), (_, _, right) in pairwise(padded):
        ys = sorted(
            [side[1] for span in left for side in span]
            + [side[0] for span in right for side in span]
        )
        segments += [
            (x, low, x, high) for low, high in zip(ys[::2], ys[1::2]) if low < high
        ]
    return np.array(segments, float)


def pieces(slabs):
    """Split a slab decomposition into components with connected interiors, using union-find."""
    parent = {}

    def find(cell):
        while parent.setdefault(cell, cell) != cell:
            parent[cell] = cell = parent[parent[cell]]
        return cell

    for n, ((_, _, left), (_, _, right)) in enumerate(pairwise(slabs)):
        for i, (low, high) in enumerate(left):
            for j, (other_low, other_high) in enumerate(right):
                if max(low[1], other_low[0]) < min(high[1], other_high[0]):
                    parent[find((n + 1, j))] = find((n, i))
    components = {}
    for n, (_, _, spans) in enumerate(slabs):
        for i, span in enumerate(spans):
            if find((n, i)) not in components:
                components[find((n, i))] = [(west, east, []) for west, east, _ in slabs]
            components[find((n, i))][n][2].append(span)
    return list(components.values())


def measures(shape):
    """Return the polygon count, hole count, area and perimeter of the union of a shape's polygons.

    A component's holes are the bounded components of its complement.
    """
    if not shape:
        return 0, 0, None, None
    slabs = decompose_into_slabs(shape)
    components, holes = pieces(slabs), 0
    for component in components:
        complement = []
        for west, east, spans in [(None, None, []), *component, (None, None, [])]:
            limits = [
                (-math.inf,) * 2,
                *(side for span in spans for side in span),
                (math.inf,) * 2,
            ]
            complement.append((west, east, list(zip(limits[::2], limits[1::2]))))
        holes += len(pieces(complement)) - 1
    segments = outline(slabs)
    return (
        len(components),
        holes,
        area(slabs),
        float(np.hypot(*(segments[:, 2:] - segments[:, :2]).T).sum()),
    )


def ring_area(ring):
    return float(abs(sum(orientation(*ring[0], *a, *b) for a, b in pairwise(ring))) / 2)


def planar_area(shape):
    return sum(
        ring_area(polygon[0]) - sum(map(ring_area, polygon[1:])) for polygon in shape
    )

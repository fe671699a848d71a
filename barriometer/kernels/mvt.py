"""Clip polygons to map tiles and encode them according to the Mapbox Vector Tile (MVT) 2.1 specification."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from barriometer.kernels.batches import slices
from barriometer.kernels.wkb import from_arrow

EXTENT = 4096
# Buffer around each tile that keeps strokes along clipped edges out of view.
MARGIN = 64
_MOVE_TO_ONE = 9
_LINE_TO = 2
_CLOSE_PATH = 15
_POLYGON = 3


def draw_polygons(
    polygons: pa.StructArray, zoom: pa.Array, tile_x: pa.Array, tile_y: pa.Array
) -> pa.Array:
    """Encode normalised Web Mercator polygons as MVT geometry commands, or null if not visible in their tile."""
    encoded_geometries = []
    for (_, (rings,)), z, x, y in zip(
        from_arrow(polygons), *(column.to_pylist() for column in (zoom, tile_x, tile_y))
    ):
        commands, cursor = [], np.zeros((1, 2), np.int64)
        for index, packed in enumerate(rings):
            ring = _snap_ring(
                _clip_ring(
                    (np.frombuffer(packed).reshape(-1, 2) * 2**z - (x, y)) * EXTENT
                ),
                index == 0,
            )
            if len(ring):
                deltas = np.diff(ring, axis=0, prepend=cursor).ravel()
                deltas = (deltas << 1) ^ (deltas >> 63)
                cursor = ring[-1:]
                commands += [
                    [_MOVE_TO_ONE],
                    deltas[:2],
                    [_LINE_TO | (len(ring) - 1) << 3],
                    deltas[2:],
                    [_CLOSE_PATH],
                ]
            elif index == 0:
                break
        encoded_geometries.append(
            _encode_varints(np.concatenate(commands)) if commands else None
        )
    return pa.array(encoded_geometries, pa.binary())


def encode_parts(features: pa.ListArray, earlier: pa.Array, name: str) -> pa.Array:
    """Encode each list of features (``drawing`` geometry plus properties) as part of an MVT layer.

    For multi-part layers, ``earlier`` is the number of features in preceding parts. Each part then reserves one slot
    in the layer's value table per feature property, so it can compute its value indices independently.
    """
    keys = [field.name for field in features.type.value_type if field.name != "drawing"]
    header = [
        _encode_varint_field(15, 2),
        _encode_bytes_field(1, name.encode()),
        _encode_varint_field(5, EXTENT),
        *(_encode_bytes_field(3, key.encode()) for key in keys),
    ]
    parts = []
    for rows, feature_offset in zip(features, earlier.to_pylist()):
        values, value_offset, messages = (
            {},
            (feature_offset or 0) * len(keys),
            [] if feature_offset else list(header),
        )
        for row in (row for chunk in slices(rows.values) for row in chunk.to_pylist()):
            tags = b"".join(
                _encode_varint(key_index)
                + _encode_varint(
                    value_offset
                    + values.setdefault(_encode_value(row[key]), len(values))
                )
                for key_index, key in enumerate(keys)
                if row[key] is not None
            )
            messages.append(
                _encode_bytes_field(
                    2,
                    _encode_bytes_field(2, tags)
                    + _encode_varint_field(3, _POLYGON)
                    + _encode_bytes_field(4, row["drawing"]),
                )
            )
        unused_slots = (
            0 if feature_offset is None else len(rows) * len(keys) - len(values)
        )
        parts.append(
            b"".join(
                [
                    *messages,
                    *(_encode_bytes_field(4, value) for value in values),
                    _encode_bytes_field(4, _encode_value(0)) * unused_slots,
                ]
            )
        )
    return pa.array(parts, pa.binary())


def _clip_ring(ring: np.ndarray) -> np.ndarray:
    """Clip a ring to the buffered tile bounds using the Sutherland-Hodgman algorithm."""
    if ring.min() >= -MARGIN and ring.max() <= EXTENT + MARGIN:
        return ring
    for axis in (0, 1):
        for sign, limit in ((1, -MARGIN), (-1, EXTENT + MARGIN)):
            next_vertices = np.roll(ring, -1, axis=0)
            dist = sign * (ring[:, axis] - limit)
            next_dist = sign * (next_vertices[:, axis] - limit)
            crosses = (dist >= 0) != (next_dist >= 0)
            intersections = (
                ring
                + (next_vertices - ring)
                * (dist / np.where(crosses, dist - next_dist, 1))[:, None]
            )
            ring = np.stack([ring, intersections], axis=1)[
                np.column_stack([dist >= 0, crosses])
            ]
    return ring


def _snap_ring(ring: np.ndarray, is_shell: bool) -> np.ndarray:
    """Return the open ring snapped to integer pixels with shell or hole winding order, or empty if its area is zero."""
    pixels = np.rint(np.concatenate([ring, ring[:1]])).astype(np.int64)
    area = pixels[:-1, 0] @ pixels[1:, 1] - pixels[1:, 0] @ pixels[:-1, 1]
    pixels = pixels[:-1][(pixels[:-1] != pixels[1:]).any(axis=1) & (area != 0)]
    return pixels if (area > 0) == is_shell else pixels[::-1]


def _encode_varints(values: np.ndarray) -> bytes:
    groups = values[:, None] >> np.arange(0, 35, 7)
    byte_mask = groups > 0
    byte_mask[:, 0] = True
    return (groups & 127 | (groups > 127) * 128)[byte_mask].astype(np.uint8).tobytes()


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_value(value: str | float | int) -> bytes:
    if isinstance(value, str):
        return _encode_bytes_field(1, value.encode())
    if isinstance(value, float):
        return _encode_varint(3 << 3 | 1) + struct.pack("<d", value)
    return _encode_varint_field(6, (value << 1) ^ (value >> 63))

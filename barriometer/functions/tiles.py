"""Expressions for the Web Mercator (XYZ) tile grid: ``2 ** zoom`` tiles per axis, with a north-west origin."""

from __future__ import annotations


def in_mercator_bounds(lon: str, lat: str) -> str:
    """Check whether a point is within the Web Mercator bounds."""
    return f"({lon} >= -180 AND {lon} < 180 AND abs({lat}) <= 85)"


def normalized_mercator_x(lon: str) -> str:
    """Return SQL for the Web Mercator x coordinate, normalised from 0 (west) to 1 (east)."""
    return f"(({lon} + 180) / 360)"


def normalized_mercator_y(lat: str) -> str:
    """Return SQL for the Web Mercator y coordinate, normalised from 0 (north) to 1 (south)."""
    return f"((1 - atanh(sin(radians({lat}))) / pi()) / 2)"

"""Great-circle distances and map projections. Transverse Mercator uses numerical integration, not a series expansion."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_M = 6371008.8
SEMI_MAJOR_AXIS_M = 6378137.0
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def distances(origin, points):
    """Return the haversine distance in metres from ``origin`` to each of ``points``, all given as (lon, lat)."""
    lon, lat = np.reshape(points, (-1, 2)).T
    lon_term = (
        np.cos(np.radians(origin[1]))
        * np.cos(np.radians(lat))
        * np.sin(np.radians(lon - origin[0]) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.sqrt(
                np.minimum(np.sin(np.radians(lat - origin[1]) / 2) ** 2 + lon_term, 1)
            )
        )
    )


def project(lon, lat, epsg):
    if epsg in (4326, 4258):
        return lon, lat
    if epsg == 3857:
        return float(SEMI_MAJOR_AXIS_M * np.radians(lon)), float(
            SEMI_MAJOR_AXIS_M * np.log(np.tan(np.pi / 4 + np.radians(lat) / 2))
        )
    e, central_meridian, false_northing = _zone(epsg)
    target = _isometric_latitude(np.radians(lat), e) + 1j * np.radians(
        lon - central_meridian
    )
    complex_lat = np.arcsin(np.tanh(target))
    for _ in range(9):
        complex_lat = np.arcsin(
            np.tanh(target + e * np.arctanh(e * np.sin(complex_lat)))
        )
    arc = _meridian_arc(complex_lat, e)
    return float(500_000 + arc.imag), float(false_northing + arc.real)


def unproject(x, y, epsg):
    if epsg in (4326, 4258):
        return float(x), float(y)
    if epsg == 3857:
        return float(np.degrees(x / SEMI_MAJOR_AXIS_M)), float(
            np.degrees(2 * np.arctan(np.exp(y / SEMI_MAJOR_AXIS_M))) - 90
        )
    e, central_meridian, false_northing = _zone(epsg)
    target = complex(y - false_northing, x - 500_000)
    complex_lat = 0j
    for _ in range(9):
        complex_lat += (target - _meridian_arc(complex_lat, e)) / SEMI_MAJOR_AXIS_M
    isometric = _isometric_latitude(complex_lat, e)
    lat = 0.0
    for _ in range(9):
        lat = np.arcsin(np.tanh(isometric.real + e * np.arctanh(e * np.sin(lat))))
    return float(central_meridian + np.degrees(isometric.imag)), float(np.degrees(lat))


def _zone(epsg):
    flattening = 1 / (298.257222101 if epsg < 30000 else 298.257223563)
    return (
        np.sqrt(flattening * (2 - flattening)),
        epsg % 100 * 6 - 183,
        10_000_000 * (epsg > 32700),
    )


def _isometric_latitude(lat_rad, e):
    return np.arctanh(np.sin(lat_rad)) - e * np.arctanh(e * np.sin(lat_rad))


def _meridian_arc(complex_lat, e):
    """Return the meridian arc length from the equator to a complex latitude, multiplied by the UTM scale factor."""
    curvature = (1 - (e * np.sin(complex_lat * (_NODES + 1) / 2)) ** 2) ** -1.5
    return (
        0.9996
        * SEMI_MAJOR_AXIS_M
        * (1 - e * e)
        * complex_lat
        / 2
        * (_WEIGHTS @ curvature)
    )

"""Great-circle distances and spherical grids that handle the poles and the antimeridian.

Distances are compared by their *haversine*, the squared sine of half the central angle, which is monotonic in
distance and cheaper to compute. Functions take and return SQL strings.
"""

from __future__ import annotations

import math

from barriometer.functions.sql import double

EARTH_RADIUS_M = 6371008.8

# Cells are slightly wider than the search radius so that rounding errors cannot exclude a neighbour.
_CELL_MARGIN = 1.0001
_MIN_CELL_SIZE_M = 0.1


def is_valid_lon_lat(lon: str, lat: str) -> str:
    """Check whether longitude and latitude are in range. Null and NaN are invalid."""
    return f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= 90, false)"


def haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the haversine of the central angle between two points given in degrees."""
    lat_term, lon_term = (
        f"sin(radians({b} - {a}) / 2)" for a, b in ((lat1, lat2), (lon1, lon2))
    )
    return f"({lat_term} * {lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * ({lon_term} * {lon_term}))"


def metres_to_haversine(distance: float) -> float:
    """Convert a distance in metres to its haversine."""
    return math.sin(min(distance / EARTH_RADIUS_M, math.pi) / 2) ** 2


def haversine_limit(radius_m: float) -> str:
    """Return SQL for a radius's haversine threshold, padded against rounding errors if it covers the globe."""
    return double(
        metres_to_haversine(radius_m) if metres_to_haversine(radius_m) < 1 else 2
    )


def haversine_to_metres(haversine_value: str) -> str:
    """Convert a haversine to a distance in metres."""
    return f"({double(2 * EARTH_RADIUS_M)} * asin(if({haversine_value} > 1, 1D, sqrt({haversine_value}))))"


def distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the great-circle distance in metres between two points given in degrees."""
    return haversine_to_metres(haversine(lon1, lat1, lon2, lat2))


def half_unit_vector(lon: str, lat: str) -> dict[str, str]:
    """Return Cartesian coordinates on a sphere of radius 1/2, where squared chord length equals the haversine."""
    return {
        "x": f"(cos(radians({lat})) * cos(radians({lon})) / 2)",
        "y": f"(cos(radians({lat})) * sin(radians({lon})) / 2)",
        "z": f"(sin(radians({lat})) / 2)",
    }


def z_order(lon: str, lat: str) -> str:
    """Return a 60-bit Z-order key for spatial locality. Parsing binary as base 4 spaces the bits for interleaving."""
    column, row = (
        f"floor(least(greatest(({v} + 180) / 360, 0D), 1D) * {2**30 - 1})"
        for v in (lon, lat)
    )
    return f"(2 * bigint(conv(bin({row}), 4, 10)) + bigint(conv(bin({column}), 4, 10)))"


def radius_in_degrees(lat: str, radius_m: float) -> tuple[str, str]:
    """Return upper bounds on the longitude and latitude offsets within ``radius_m`` of a point."""
    angle = min(
        max(radius_m, _MIN_CELL_SIZE_M) * _CELL_MARGIN / EARTH_RADIUS_M, math.pi
    )
    lon_delta = (
        f"degrees(asin(least(1D, {double(math.sin(angle))} / cos(radians({lat})))))"
    )
    return (
        f"if(abs(radians({lat})) + {double(angle)} < pi() / 2, {lon_delta}, 180D)",
        double(math.degrees(angle)),
    )


class SphereGrid:
    """Spatial grid in which everything within ``radius_m`` of a point lies in its 3x3 cell neighbourhood."""

    def __init__(self, radius_m: float):
        self._angle = min(
            max(radius_m, _MIN_CELL_SIZE_M) * _CELL_MARGIN / EARTH_RADIUS_M, 2 * math.pi
        )

    def row(self, lat: str) -> str:
        """Return the grid row index for a latitude."""
        return f"floor(radians({lat}) / {double(self._angle)})"

    def columns(self, row: str) -> str:
        """Return the number of cells in a row, sized to cover the search radius at its poleward edge."""
        ratio = f"try_divide({double(math.sin(self._angle))}, cos(_poleward))"
        count = f"if(_poleward + {double(self._angle)} < pi() / 2, floor(2 * pi() / asin({ratio})), 1L)"
        return count.replace(
            "_poleward", f"(greatest(-({row}), {row} + 1) * {double(self._angle)})"
        )

    @staticmethod
    def cell(lon: str, row: str, num_columns: str, offset: int | str) -> str:
        """Return the ID of the cell ``offset`` columns east of a longitude."""
        return f"(shiftleft({row}, 32) + pmod(floor(({lon} + 180) / 360 * {num_columns}) + {offset}, {num_columns}))"

    @staticmethod
    def columns_between(west: str, east: str, num_columns: str) -> str:
        """Return the column offset between two longitudes, capped to avoid a full wraparound."""
        first_column, last_column = (
            f"floor(({lon} + 180) / 360 * {num_columns})" for lon in (west, east)
        )
        return f"least({last_column} - {first_column}, {num_columns} - 1)"

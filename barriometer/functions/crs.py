"""Coordinate reference systems (CRS): supported EPSG codes, column metadata and coordinate transformations.

Transverse Mercator follows Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011).
Axis order is always east, north. ETRS89 and WGS 84 are treated as the same datum; they differ by under a metre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sql import double

WGS84 = 4326
ETRS89 = 4258
WEB_MERCATOR = 3857
GEOGRAPHIC_EPSG_CODES = (WGS84, ETRS89)
ETRS89_UTM = range(25828, 25839)
WGS84_UTM_NORTH = range(32601, 32661)
WGS84_UTM_SOUTH = range(32701, 32761)
SUPPORTED_EPSG_CODES = (
    *GEOGRAPHIC_EPSG_CODES,
    WEB_MERCATOR,
    *ETRS89_UTM,
    *WGS84_UTM_NORTH,
    *WGS84_UTM_SOUTH,
)

SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = {WGS84: 298.257223563, ETRS89: 298.257222101}
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500_000
UTM_SOUTH_FALSE_NORTHING = 10_000_000

# Krüger's series. Row j holds the factors of n^j ... n^5 in the j-th coefficient; n is the third flattening.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (61 / 240, -103 / 140, 15061 / 26880),
    (49561 / 161280, -179 / 168),
    (34729 / 80640,),
)
_PLANE_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105),
    (17 / 480, -37 / 840, -209 / 4480),
    (4397 / 161280, -11 / 504),
    (4583 / 161280,),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (56 / 15, -136 / 35, -1262 / 105),
    (4279 / 630, -332 / 35),
    (4174 / 315,),
)

# Named intermediate steps followed by the output x and y, all as SQL expressions.
Formula = tuple[dict[str, str], str, str]


def require_supported(epsg: int) -> int:
    """Return the EPSG code, raising ValueError if it is not supported."""
    if epsg not in SUPPORTED_EPSG_CODES:
        raise ValueError(f"EPSG:{epsg} is not a supported coordinate system.")
    return epsg


def get_crs(df: DataFrame, column: str = "geometry") -> int:
    """Return the EPSG code from a geometry column's metadata, defaulting to WGS 84."""
    return df.schema[column].metadata.get("epsg", WGS84)


def alias_with_crs(geometry: Column | str, epsg: int, name: str = "geometry") -> Column:
    """Alias a geometry expression and attach its CRS metadata, which expressions do not propagate."""
    column = F.expr(geometry) if isinstance(geometry, str) else geometry
    return column.alias(name, metadata={"epsg": epsg})


def get_geographic_crs(epsg: int) -> int:
    """Return the EPSG code of the underlying geographic CRS."""
    return ETRS89 if epsg == ETRS89 or epsg in ETRS89_UTM else WGS84


def conversion(x: str, y: str, source_epsg: int, target_epsg: int) -> Formula:
    """Build the formula that transforms coordinates from the source CRS to the target CRS."""
    require_supported(source_epsg)
    require_supported(target_epsg)
    if source_epsg == target_epsg:
        return {}, x, y
    inverse_steps, lon, lat = to_degrees(x, y, source_epsg)
    forward_steps, x, y = _from_degrees(lon, lat, target_epsg)
    return inverse_steps | forward_steps, x, y


def to_degrees(x: str, y: str, epsg: int, zone: str | None = None) -> Formula:
    """Build the inverse projection to lon/lat. For UTM, ``zone`` is an optional per-row zone number expression."""
    if epsg in GEOGRAPHIC_EPSG_CODES:
        return {}, x, y
    if epsg == WEB_MERCATOR:
        radius = double(SEMI_MAJOR_AXIS)
        return {}, f"degrees({x} / {radius})", f"degrees(atan(sinh({y} / {radius})))"
    n, radius, meridian, false_northing = _utm_parameters(epsg, zone)
    steps = {
        "_north": f"({y} - {false_northing}) / {radius}",
        "_east": f"({x} - {UTM_FALSE_EASTING}) / {radius}",
        "_xi": "_north - "
        + _series_sql(_PLANE_TO_SPHERE, n, "sin({k} * _north) * cosh({k} * _east)"),
        "_eta": "_east - "
        + _series_sql(_PLANE_TO_SPHERE, n, "cos({k} * _north) * sinh({k} * _east)"),
        "_chi": "asin(sin(_xi) / cosh(_eta))",
    }
    latitude = "_chi + " + _series_sql(_CONFORMAL_TO_GEODETIC, n, "sin({k} * _chi)")
    return (
        steps,
        f"({meridian} + degrees(atan2(sinh(_eta), cos(_xi))))",
        f"degrees({latitude})",
    )


def _from_degrees(lon: str, lat: str, epsg: int) -> Formula:
    if epsg in GEOGRAPHIC_EPSG_CODES:
        return {}, lon, lat
    if epsg == WEB_MERCATOR:
        radius = double(SEMI_MAJOR_AXIS)
        return (
            {},
            f"{radius} * radians({lon})",
            f"{radius} * atanh(sin(radians({lat})))",
        )
    n, radius, meridian, false_northing = _utm_parameters(epsg)
    eccentricity = double(2 * n**0.5 / (1 + n))
    steps = {
        "_sine": f"sin(radians({lat}))",
        "_turn": f"radians({lon} - {meridian})",
        "_tangent": f"sinh(atanh(_sine) - {eccentricity} * atanh({eccentricity} * _sine))",
        "_up": "atan2(_tangent, cos(_turn))",
        "_across": "atanh(sin(_turn) / sqrt(1 + _tangent * _tangent))",
    }
    east = "_across + " + _series_sql(
        _SPHERE_TO_PLANE, n, "cos({k} * _up) * sinh({k} * _across)"
    )
    north = "_up + " + _series_sql(
        _SPHERE_TO_PLANE, n, "sin({k} * _up) * cosh({k} * _across)"
    )
    return (
        steps,
        f"{UTM_FALSE_EASTING} + {radius} * ({east})",
        f"{false_northing} + {radius} * ({north})",
    )


def _utm_parameters(epsg: int, zone: str | None = None) -> tuple[float, str, str, int]:
    """Return the third flattening, scaled rectifying radius, central meridian and false northing of a UTM zone."""
    n = 1 / (2 * INVERSE_FLATTENING[get_geographic_crs(epsg)] - 1)
    radius = UTM_SCALE * SEMI_MAJOR_AXIS / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    false_northing = UTM_SOUTH_FALSE_NORTHING if epsg in WGS84_UTM_SOUTH else 0
    return n, double(radius), f"(6 * ({zone or epsg % 100}) - 183)", false_northing


def _series_sql(
    factor_table: tuple[tuple[float, ...], ...], n: float, term_template: str
) -> str:
    terms = []
    for j, factors in enumerate(factor_table, start=1):
        coefficient = sum(
            factor * n**power for power, factor in enumerate(factors, start=j)
        )
        terms.append(f"{double(coefficient)} * {term_template.format(k=2 * j)}")
    return f"({' + '.join(terms)})"

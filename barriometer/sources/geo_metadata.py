"""Build and parse the ``geo`` metadata in the footer of a GeoParquet 1.1 file."""

from __future__ import annotations

import json

from barriometer.functions import crs

BOX_COLUMN = "bbox"
BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")

# EPSG registry names for each geographic CRS, its datum and its ellipsoid.
_CRS_NAMES = {
    crs.WGS84: ("WGS 84", "World Geodetic System 1984", "WGS 84"),
    crs.ETRS89: ("ETRS89", "European Terrestrial Reference System 1989", "GRS 1980"),
}


def build_footer(epsg: int, has_bbox: bool = False) -> dict[str, str]:
    """Build the footer metadata for a file whose ``geometry`` column holds WKB in the CRS ``epsg``."""
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [],
        "crs": _build_projjson(crs.require_supported(epsg)),
    }
    if has_bbox:
        column_metadata["covering"] = {
            "bbox": {name: [BOX_COLUMN, name] for name in BOX_FIELDS}
        }
    return {
        "geo": json.dumps(
            {
                "version": "1.1.0",
                "primary_column": "geometry",
                "columns": {"geometry": column_metadata},
            }
        )
    }


def parse_footer(geo_json: bytes) -> tuple[str, int]:
    """Return the name and EPSG code of the primary geometry column."""
    metadata = json.loads(geo_json)
    column_name = metadata["primary_column"]
    column_metadata = metadata["columns"][column_name]
    if column_metadata.get("encoding") != "WKB":
        raise ValueError(
            f"The geometry encoding {column_metadata.get('encoding')!r} is not supported."
        )
    if "crs" not in column_metadata:
        return column_name, crs.WGS84
    crs_id = (
        column_metadata["crs"].get("id", {})
        if isinstance(column_metadata["crs"], dict)
        else {}
    )
    if crs_id.get("code") == "CRS84":
        return column_name, crs.WGS84
    if crs_id.get("authority") != "EPSG":
        raise ValueError("The file's coordinate system has no EPSG code.")
    return column_name, int(crs_id["code"])


def _build_projjson(epsg: int) -> dict:
    geographic_epsg = crs.get_geographic_crs(epsg)
    crs_name, datum_name, ellipsoid_name = _CRS_NAMES[geographic_epsg]
    if epsg in crs.GEOGRAPHIC_EPSG_CODES:
        ellipsoid_params = {
            "semi_major_axis": crs.SEMI_MAJOR_AXIS,
            "inverse_flattening": crs.INVERSE_FLATTENING[geographic_epsg],
        }
        axes = _build_axes(
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        )
        return {
            "type": "GeographicCRS",
            **_build_epsg_entry(crs_name, epsg),
            "datum": {
                "type": "GeodeticReferenceFrame",
                "name": datum_name,
                "ellipsoid": {"name": ellipsoid_name, **ellipsoid_params},
            },
            "coordinate_system": {"subtype": "ellipsoidal", "axis": axes},
        }
    conversion = _build_conversion(epsg)
    axes = _build_axes("metre", ("Easting", "E", "east"), ("Northing", "N", "north"))
    return {
        "type": "ProjectedCRS",
        **_build_epsg_entry(f"{crs_name} / {conversion['name']}", epsg),
        "base_crs": _build_projjson(geographic_epsg),
        "conversion": conversion,
        "coordinate_system": {"subtype": "Cartesian", "axis": axes},
    }


def _build_conversion(epsg: int) -> dict:
    is_utm = epsg != crs.WEB_MERCATOR
    is_south = epsg in crs.WGS84_UTM_SOUTH
    parameters = [
        ("Latitude of natural origin", 8801, 0, "degree"),
        (
            "Longitude of natural origin",
            8802,
            6 * (epsg % 100) - 183 if is_utm else 0,
            "degree",
        ),
        *(
            [("Scale factor at natural origin", 8805, crs.UTM_SCALE, "unity")]
            if is_utm
            else []
        ),
        ("False easting", 8806, crs.UTM_FALSE_EASTING if is_utm else 0, "metre"),
        (
            "False northing",
            8807,
            crs.UTM_SOUTH_FALSE_NORTHING if is_south else 0,
            "metre",
        ),
    ]
    return {
        "name": (
            f"UTM zone {epsg % 100}{'S' if is_south else 'N'}"
            if is_utm
            else "Pseudo-Mercator"
        ),
        "method": (
            _build_epsg_entry("Transverse Mercator", 9807)
            if is_utm
            else _build_epsg_entry("Popular Visualisation Pseudo Mercator", 1024)
        ),
        "parameters": [
            {**_build_epsg_entry(name, code), "value": value, "unit": unit}
            for name, code, value, unit in parameters
        ],
    }


def _build_epsg_entry(name: str, code: int) -> dict:
    return {"name": name, "id": {"authority": "EPSG", "code": code}}


def _build_axes(unit: str, *axes: tuple[str, str, str]) -> list[dict]:
    return [
        {"name": name, "abbreviation": abbrev, "direction": direction, "unit": unit}
        for name, abbrev, direction in axes
    ]

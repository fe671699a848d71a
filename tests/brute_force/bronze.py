"""Expected results for the bronze jobs, which process raw downloaded files."""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections import Counter
from functools import cache
from types import SimpleNamespace
from xml.dom import minidom

from tests.brute_force import globe, plane
from tests.brute_force.base import Town, group_by, rate

_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
_CODES = [
    4326,
    4258,
    3857,
    *range(25828, 25839),
    *range(32601, 32661),
    *range(32701, 32761),
]
_RESOURCES = {
    "health": ["hospitales"],
    "schools": ["colegios"],
    "social": ["juventud", "mayores", "general"],
    "housing": ["viviendas"],
}


def column(name):
    return name.lower().replace(" ", "_")


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def nested(value, depth, transform=lambda x, y: (x, y)):
    if (
        not isinstance(value, list)
        or depth == 0
        and (len(value) < 2 or {type(n) for n in value} - {int, float})
    ):
        raise ValueError
    return (
        [nested(item, depth - 1, transform) for item in value]
        if depth
        else transform(*value[:2])
    )


def flatten(value, depth):
    return (
        [value]
        if depth == 0
        else [leaf for item in value for leaf in flatten(item, depth - 1)]
    )


def validate_geometry(geometry):
    if geometry is None:
        return "missing"
    try:
        geometry_type = geometry["type"]
        depth = _DEPTHS[geometry["type"]]
        if geometry["coordinates"] == [] or not flatten(
            coordinates := nested(geometry["coordinates"], depth), depth
        ):
            return "empty"
    except (KeyError, TypeError, ValueError):
        return "malformed"
    if "Point" in geometry_type:
        return "ok"
    rings = flatten(coordinates, depth - 1)
    if min(map(len, rings)) < (2 if "Line" in geometry_type else 4):
        return "too_short"
    if "Line" in geometry_type:
        return "ok"
    if any(ring[0] != ring[-1] for ring in rings):
        return "unclosed"
    for segments in (plane.extract_segments([[ring]]) for ring in rings):
        if any(
            1 < j - i < len(segments) - 1
            for i, j in plane.find_intersecting_pairs(segments, segments)
        ):
            return "self_crossing"
    return "ok"


def _parse_feature(file, number, raw_feature):
    geometry, properties = raw_feature.get("geometry"), raw_feature.get("properties")
    properties = properties if isinstance(properties, dict) else {}
    declared_type = geometry.get("type") if isinstance(geometry, dict) else None
    feature = SimpleNamespace(
        file=file,
        number=number,
        properties=properties,
        columns={column(name): as_text(value) for name, value in properties.items()},
        written=declared_type if isinstance(declared_type, str) else None,
        verdict=validate_geometry(geometry),
        kind=None,
        positions=[],
        shape=[],
    )
    if feature.verdict not in ("missing", "malformed", "empty"):
        reprojected = nested(
            geometry["coordinates"],
            _DEPTHS[declared_type],
            lambda x, y: globe.unproject(x, y, file.epsg),
        )
        feature.kind, feature.positions = declared_type, flatten(
            reprojected, _DEPTHS[declared_type]
        )
        if feature.verdict == "ok" and "Polygon" in declared_type:
            feature.shape = flatten(reprojected, _DEPTHS[declared_type] - 2)
    return feature


def _reject_json_constant(constant):
    raise ValueError(constant)


@cache
def files(tables):
    result = []
    for row in tables.rows("geojson_files"):
        file = SimpleNamespace(
            path=row.file_path,
            fetched_at=row.fetched_at,
            status="skipped",
            epsg=None,
            features=[],
        )
        result.append(file)
        if not (match := re.fullmatch(r"([^/]+)/([^/]+)\.geojson", row.file_path)):
            continue
        (file.folder, file.layer), file.status = match.groups(), "unreadable"
        try:
            document = json.loads(row.file_text, parse_constant=_reject_json_constant)
            raw_features = document["features"]
            if (
                document["type"] != "FeatureCollection"
                or not isinstance(raw_features, list)
                or {type(f) for f in raw_features} - {dict}
            ):
                continue
            file.status = "bad_crs"
            crs_code = (
                "4326"
                if document.get("crs") is None
                else document["crs"]["properties"]["name"].split(":")[-1]
            )
            file.epsg = ({"CRS84": 4326} | {str(epsg): epsg for epsg in _CODES})[
                crs_code
            ]
        except (KeyError, TypeError, ValueError):
            continue
        file.features = [
            _parse_feature(file, number, raw_feature)
            for number, raw_feature in enumerate(raw_features)
        ]
        names = {name for feature in file.features for name in feature.properties}
        file.status = (
            "ok" if len(set(map(column, names))) == len(names) else "name_clash"
        )
    return result


def features(tables, *statuses):
    return [
        feature
        for file in files(tables)
        if file.status in statuses
        for feature in file.features
    ]


def _has_district_code_17(feature):
    return any(
        name.lower() == "coddistrit" and value == "17"
        for name, value in feature.properties.items()
    )


def _format_non_null_names(properties):
    return ",".join(
        sorted(name for name, value in properties.items() if value is not None)
    )


def audit_bronze_files(tables):
    for file in files(tables):
        counts = (
            (len(file.features), sum(map(_has_district_code_17, file.features)))
            if file.epsg
            else (None, None)
        )
        yield file.path, file.status, file.epsg, *counts


def bronze_district_features(tables):
    return [
        (f.file.path, f.number, f.columns.get("nombre"))
        for f in features(tables, "ok", "name_clash")
        if _has_district_code_17(f)
    ]


def profile_bronze_properties(tables):
    entries = [
        (f.file, name, value)
        for f in features(tables, "ok", "name_clash")
        for name, value in f.properties.items()
    ]
    for key, group in group_by(
        entries, lambda entry: (entry[0].layer, column(entry[1]))
    ).items():
        types = Counter(type(value) for *_, value in group)
        counts = (
            types[type(None)],
            types[str],
            types[int] + types[float],
            types[bool],
            types[dict] + types[list],
        )
        yield *key, len({name for _, name, _ in group}), len(
            {file.path for file, *_ in group}
        ), *counts


def validate_bronze_geometries(tables):
    return [
        (f.file.path, f.number, f.written, f.verdict)
        for f in features(tables, "ok", "name_clash")
    ]


def ingest_geojson_layers(tables):
    for f in features(tables, "ok"):
        geometry_summary = f.kind, len(f.positions) or None, *plane.bounds(f.positions)
        yield f.file.folder, f.file.layer, f.number, _format_non_null_names(
            f.columns
        ), f.columns.get("nombre"), *geometry_summary


def ingest_points_flat(tables):
    for f in features(tables, "ok", "name_clash"):
        lon, lat = (
            f.positions[0]
            if f.kind in ("Point", "MultiPoint") and len(f.positions) == 1
            else (None, None)
        )
        yield f.file.folder, f.file.layer, f.number, _format_non_null_names(
            f.properties
        ), lat, lon


def stream_bronze_ingest(tables):
    for layer, layer_files in group_by(
        (f for f in files(tables) if f.status != "skipped"), lambda f: f.layer
    ).items():
        valid_files = [file for file in layer_files if file.status == "ok"]
        rows = [feature for file in valid_files for feature in file.features]
        extent = plane.bounds(
            [position for feature in rows for position in feature.positions]
        )
        counts = (
            len(valid_files),
            len(layer_files) - len(valid_files),
            len(rows),
            sum(f.kind is not None for f in rows),
        )
        yield layer, *counts, *extent, max(
            (file.fetched_at for file in valid_files), default=None
        )


def _read_sheet_cells(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, name):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(name)
            if part in archive.namelist()
            else []
        )

    def get_text(node, name):
        return "".join(
            child.data
            for element in node.getElementsByTagName(name)
            for child in element.childNodes
        )

    relationship_id = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in find_elements("xl/workbook.xml", "sheet")
    }["6"]
    sheet_path = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }[relationship_id]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(
        sheet_path[1:] if sheet_path.startswith("/") else f"xl/{sheet_path}", "c"
    ):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        if value := shared_strings[int(value)] if cell_type == "s" else value:
            col, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            cells[int(row_number), col] = None if cell_type == "e" else value
    return cells


def _parse_number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip())
        else None
    )


def _read_workbooks(tables):
    for row in tables.rows("census_workbooks"):
        try:
            cells = _read_sheet_cells(row.file_bytes or b"")
            yield row.file_path, (
                "ok" if {col for _, col in cells} - set("ABCDE") else "too_narrow"
            ), cells
        except zipfile.BadZipFile:
            yield row.file_path, "unreadable", {}
        except KeyError:
            yield row.file_path, "no_sheet", {}


def audit_census_workbooks(tables):
    return [(path, status) for path, status, _ in _read_workbooks(tables)]


def ingest_census_workbooks(tables):
    for path, status, cells in _read_workbooks(tables):
        for (row_number, col), name in sorted(cells.items()):
            if status == "ok" and col == "A" and row_number >= 5 and name:
                values = [
                    _parse_number(cells.get((row_number, value_col)))
                    for value_col in "BCDE"
                ]
                yield path, row_number, name, *values, _parse_number(
                    (cells.get((row_number, "F")) or "").replace("%", "")
                )


@cache
def _load_towns(tables):
    census_by_path = group_by(ingest_census_workbooks(tables), lambda row: row[0])
    towns = []
    for folder, town_features in group_by(
        features(tables, "ok"), lambda f: f.file.folder
    ).items():
        layers = group_by(town_features, lambda f: f.file.layer)
        parts = [
            SimpleNamespace(
                coddistrit=f.columns.get("coddistrit"),
                nombre=f.columns.get("nombre"),
                codmuni=folder,
                shape=f.shape,
            )
            for f in layers["distritos"]
        ]
        census_rows = [
            SimpleNamespace(distrito=row[2], poblacion_2024=row[4])
            for row in census_by_path[f"{folder}/padron.xlsx"]
        ]
        towns.append((folder, Town(parts, census_rows, tables.aliases), layers))
    return towns


def bronze_to_gold(tables):
    for folder, town, layers in _load_towns(tables):
        for resource, layer_names in _RESOURCES.items():
            geometries = [
                f.positions
                for name in layer_names
                for f in layers[name]
                if f.kind in ("Point", "MultiPoint")
            ]
            counts = Counter(
                code for points in geometries for code in town.containing(points)
            )
            for code, d in town.districts.items():
                yield folder, code, resource, d.name, d.population, counts[code], rate(
                    counts[code], d.population
                )


def green_space_cover(tables):
    for folder, town, layers in _load_towns(tables):
        parks = [
            (f.shape, town.near(plane.bounds(f.positions)))
            for f in layers["zones-verdes"]
            if f.shape
        ]
        for code, district in town.districts.items():
            if not district.shape:
                yield folder, code, 0, None
                continue
            candidate_parks = [shape for shape, codes in parks if code in codes]
            park_count = sum(
                plane.area(plane.decompose_into_slabs(district.shape, park)) > 1e-12
                for park in candidate_parks
            )
            green_area = plane.area(
                plane.decompose_into_slabs(district.shape, sum(candidate_parks, []))
            )
            yield folder, code, park_count, green_area / plane.area(
                plane.decompose_into_slabs(district.shape)
            )

"""Expected results for the district geometry, name matching and facility assignment jobs."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import globe, plane
from tests.brute_force.base import LAYERS, clean, fold, group_by, is_finite, site_of

CATEGORIES = {
    "regimen": ("schools", ["PUBLICO", "PRIVADO", "CONCERTADO"]),
    "tipopromo": ("housing", ["PUBLICA", "PRIVADA"]),
    "uso": ("housing", ["ALQUILER", "VENTA"]),
}


def dissolve_districts(tables):
    for d in tables.districts:
        yield d.code, d.name, d.town, len(d.rows), *plane.measures(
            d.shape
        ), *plane.bounds(plane.positions(d.shape))


def town_outlines(tables):
    for town, rows in group_by(
        (row for d in tables.districts for row in d.rows), lambda row: row.codmuni
    ).items():
        yield town, len({row.coddistrit for row in rows}), *plane.measures(
            [p for row in rows for p in row.shape]
        )


def reproject_districts(tables):
    for row in tables.rows("districts"):
        shape = [
            [[globe.project(*v, 25830) for v in ring] for ring in p]
            for p in plane.parse_polygons(row.geometry)
        ]
        perimeter = sum(
            math.dist(a, b)
            for polygon in shape
            for ring in polygon
            for a, b in pairwise(ring)
        )
        measures = (
            (plane.planar_area(shape) / 10000, perimeter) if shape else (None, None)
        )
        yield row.row_id, row.coddistrit, len(
            plane.positions(shape)
        ), *measures, *plane.bounds(plane.positions(shape))


def district_overlaps(tables):
    for a, b in [
        (a, b) for a, others in tables.neighbours.items() for b in others if a < b
    ]:
        overlap_area = plane.intersection_area(
            tables.map.districts[a].shape, tables.map.districts[b].shape
        )
        if overlap_area > 1e-12:
            yield a, b, overlap_area, overlap_area / tables.area(
                a
            ), overlap_area / tables.area(b)


def district_neighbours(tables):
    districts = tables.map.districts
    return [
        (a, b, districts[a].town == districts[b].town)
        for a, others in tables.neighbours.items()
        for b in others
    ]


def population_grid(tables):
    cells = defaultdict(list)
    for d in (d for d in tables.districts if d.shape and d.population > 0):
        west, south, east, north = (
            math.floor(bound * 128) for bound in tables.map.regions[d.code].box
        )
        for x, y in product(range(west, east + 1), range(south, north + 1)):
            cell_ring = [
                ((x + dx) / 128, (y + dy) / 128)
                for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
            ]
            if (
                overlap_area := plane.intersection_area(d.shape, [[cell_ring]])
            ) > 1e-12:
                cells[x, y].append(d.population * overlap_area / tables.area(d.code))
    return [
        (*cell, len(populations), sum(populations))
        for cell, populations in cells.items()
    ]


def district_population(tables):
    for d in tables.districts:
        yield d.code, d.name, d.town, clean(d.name), len(d.matches), (
            d.matches[0].row_id if d.matches else None
        ), d.population


def district_name_list(tables):
    pairs = {(row.coddistrit, row.nombre) for row in tables.rows("districts")}
    sorted_pairs = sorted(
        pairs, key=lambda pair: [(value is None, value or "") for value in pair]
    )
    return [
        (position, code, name, clean(name))
        for position, (code, name) in enumerate(sorted_pairs, 1)
    ]


def unmatched_names(tables):
    names = {clean(d.name) for d in tables.districts}
    yield from (
        ("district", d.rows[0].row_id, d.town, d.code, clean(d.name))
        for d in tables.districts
        if not d.matches
    )
    yield from (
        ("census", c.row_id, c.codmuni, None, c.match_name)
        for c in tables.map.lines
        if c.match_name not in names
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def suggest_name_aliases(tables):
    rows = [
        (*row, re.sub("[^A-Z]", "", unicodedata.normalize("NFKD", row[4] or "")))
        for row in unmatched_names(tables)
    ]
    by_source = group_by((row for row in rows if row[5]), lambda row: row[0])
    for _, _, town, code, name, match_key in by_source["district"]:
        candidates = [
            (edit_distance(match_key, c[5]), c[1], c[4])
            for c in by_source["census"]
            if c[2] == town
        ]
        if candidates and min(candidates)[0] <= 2:
            yield code, name, *reversed(min(candidates))


def census_consistency(tables):
    for row in tables.rows("census_rows"):
        population = row.poblacion_2024
        hectares = row.superficie_ha
        prev_population = row.poblacion_2023
        if (
            all(map(is_finite, (population, hectares, row.densidad_hab_km2)))
            and hectares > 0
        ):
            if (
                abs(row.densidad_hab_km2 - (density := population / (hectares / 100)))
                > 1
            ):
                yield row.row_id, "density", row.distrito, row.densidad_hab_km2, density
        if (
            all(map(is_finite, (population, prev_population, row.variacion_interanual)))
            and prev_population > 0
        ):
            if (
                abs(
                    row.variacion_interanual
                    - (pct_change := (population / prev_population - 1) * 100)
                )
                > 0.1
            ):
                yield row.row_id, "change", row.distrito, row.variacion_interanual, pct_change


def facilities(tables, layers=LAYERS):
    return [(layer, row) for layer in layers for row in tables.rows(layer)]


def deduplicate_facilities(tables):
    return {
        (layer, row.objectid): row.geometry for layer, row in facilities(tables)
    }.items()


def assign_facilities(tables):
    for layer, row in facilities(tables):
        for code in tables.codes(row.geometry) or [None]:
            name = None if code is None else tables.map.districts[code].name
            yield layer, row.objectid, getattr(row, "coddistrit", None), code, name


def health_centres_with_district(tables):
    for row in tables.rows("health_centres"):
        districts = [
            (d.code, d.name, d.town)
            for d in map(tables.map.districts.get, tables.codes(row.geometry))
        ]
        yield from (
            (row.objectid, row.nombre, row.tipo, row.coddistrit, *d)
            for d in districts or [(None,) * 3]
        )


def _utm_to_lon_lat(row):
    is_valid = (
        row.x is not None
        and row.y is not None
        and -1e6 <= row.x <= 1.5e6
        and 1 <= row.y <= 9e6
    )
    return globe.unproject(row.x, row.y, 25830) if is_valid else None


def assign_projected_points(tables):
    for layer, row in facilities(tables, ["health_centres", "social_centres"]):
        position = _utm_to_lon_lat(row)
        for code in position and tables.map.containing([position]) or [None]:
            yield layer, row.objectid, code, *(position or (None, None))


def coordinate_mismatches(tables):
    for layer, row in facilities(tables, ["health_centres", "social_centres"]):
        lon, lat = (row.geo_point_2d or {"lon": None, "lat": None}).values()
        marker = (
            (lon, lat)
            if None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90
            else None
        )
        for source, position in (("xy", _utm_to_lon_lat(row)), ("marker", marker)):
            if (
                position
                and (site := site_of(row.geometry))
                and (distance := globe.distances(site, position)[0]) > 50
            ):
                yield layer, row.objectid, source, distance


def count_by_category(tables):
    counts = Counter(
        (attribute, code, fold(value, attribute == "regimen"))
        for attribute, (layer, _) in CATEGORIES.items()
        for row in tables.rows(layer)
        if (value := getattr(row, attribute)) is not None
        for code in tables.codes(row.geometry)
    )
    return [(*key, count) for key, count in counts.items()]


def category_spellings(tables):
    for attribute, (layer, expected) in CATEGORIES.items():
        for value, count in Counter(
            getattr(row, attribute) for row in tables.rows(layer)
        ).items():
            category = fold(value, attribute == "regimen")
            yield attribute, value, category, count, category in expected


def district_drilldown(tables):
    for row in tables.rows("health_centres"):
        for code in tables.codes(row.geometry):
            if "masies de" in (name := tables.map.districts[code].name or "").lower():
                yield row.objectid, code, name, row.nombre, row.tipo


def audit_gold_joins(tables):
    num_with_population = sum(
        bool(d.matches) and is_finite(d.matches[0].poblacion_2024)
        for d in tables.districts
    )
    for layer in LAYERS:
        codes = [tables.codes(row.geometry) for row in tables.rows(layer)]
        row_counts = len(codes), sum(map(bool, codes)), sum(map(len, codes))
        yield layer, *row_counts, len(tables.districts), len(
            set().union(*codes)
        ), num_with_population, sum(d.population for d in tables.districts)


def declared_district_mismatches(tables):
    for row in tables.rows("health_centres"):
        codes = tables.codes(row.geometry)
        declared = row.coddistrit
        if declared not in codes:
            reasons = {
                "undeclared": declared is None,
                "unknown_code": declared not in tables.map.districts,
                "unassigned": not codes,
            }
            yield row.objectid, declared, min(codes, default=None), next(
                filter(reasons.get, reasons), "elsewhere"
            )


def unassigned_facilities(tables):
    for key, geometry in deduplicate_facilities(tables):
        if tables.codes(geometry):
            continue
        points = plane.parse_points(geometry)
        if len(points) != 1:
            yield *key, "several_points" if points else "no_geometry", None, None
            continue
        nearby = {
            code: tables.map.regions[code]
            for code in tables.map.near(points[0] * 2, 0.011)
        }
        distances = {
            code: plane.distance_to_segments(region.all_lines, *points[0])
            for code, region in nearby.items()
        }
        min_dist = min(
            (dist for dist in distances.values() if dist <= 0.01), default=None
        )
        code = (
            None
            if min_dist is None
            else min(
                code for code, dist in distances.items() if dist <= min_dist + 1e-12
            )
        )
        on_border = any(
            region.locate(*points[0]) == "border" for region in nearby.values()
        )
        yield *key, "on_border" if on_border else "outside", code, min_dist


def inspect_silver_table(tables):
    for position, row in enumerate(tables.rows("health_centres")[:10], 1):
        geom_type = (plane.parse_wkb(row.geometry, "Point") or [None])[0]
        yield position, row.objectid, row.nombre, row.tipo, row.camas, row.coddistrit, geom_type, ",".join(
            vars(row)
        )


def column_coverage(tables):
    for table in ("districts", "census_rows", *LAYERS):
        for field in pq.read_schema(f"{tables.folder}/{table}.parquet"):
            values = [getattr(row, field.name) for row in tables.rows(table)]
            non_missing = [
                v
                for v in values
                if v is not None and not (isinstance(v, float) and math.isnan(v))
            ]
            distinct_count = (
                len(set(non_missing))
                if field.type in (pa.string(), pa.int64())
                else None
            )
            yield table, field.name, len(values), len(non_missing), distinct_count


def decode_geometries(tables):
    for row in tables.rows("districts"):
        geom_type, shape = plane.parse_wkb(row.geometry, "Polygon") or (None, [])
        counts = (
            (len(shape), sum(map(len, shape)), len(plane.positions(shape)))
            if geom_type
            else (None,) * 3
        )
        yield "districts", row.row_id, geom_type, *counts, *plane.bounds(
            plane.positions(shape)
        )
    for layer, row in facilities(tables):
        geom_type, points = plane.parse_wkb(row.geometry, "Point") or (None, [])
        yield layer, row.objectid, geom_type, *(
            (len(points), 0, len(points)) if geom_type else (None,) * 3
        ), *plane.bounds(points)


def colocated_facilities(tables):
    for site, group in group_by(
        deduplicate_facilities(tables), lambda item: site_of(item[1])
    ).items():
        if site and len(group) > 1:
            yield *site, *(
                sum(key[0] == layer for key, _ in group) for layer in LAYERS
            ), len(group)


def facilities_in_window(tables):
    for layer, row in facilities(tables):
        in_bbox = [
            (x, y)
            for x, y in plane.parse_points(row.geometry)
            if -2.69 <= x <= -2.55 and 40.21 <= y <= 40.30
        ]
        yield from ((layer, row.objectid, *position) for position in in_bbox[:1])


def export_feature_collections(tables, page_size=5000):
    for code, homes in tables.by_district(tables.homes).items():
        for start in range(0, len(homes), page_size):
            page = homes[start : start + page_size]
            yield code, start // page_size + 1, len(page), page[0].objectid, page[
                -1
            ].objectid, sum(h.uso is None for h in page)


def map_tile_counts(tables):
    tiles = defaultdict(list)
    for layer, row in facilities(tables):
        if (site := site_of(row.geometry)) and site[0] < 180 and abs(site[1]) <= 85:
            x = (site[0] + 180) / 360
            y = (1 - math.asinh(math.tan(math.radians(site[1]))) / math.pi) / 2
            for zoom in range(17):
                tiles[layer, zoom, int(x * 2**zoom), int(y * 2**zoom)].append(site)
    return [
        (*tile, len(sites), *(sum(axis) / len(sites) for axis in zip(*sites)))
        for tile, sites in tiles.items()
    ]

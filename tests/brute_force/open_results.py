"""Checks for jobs that have more than one valid result. Each takes the input tables and the job's output rows."""

from __future__ import annotations

import json
import math
import struct
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, median

import numpy as np
from pytest import approx

from tests.brute_force import bronze, globe, plane
from tests.brute_force.base import LAYERS, fold, group_by, site_of
from tests.brute_force.distances import home_distances
from tests.brute_force.indicators import (
    find_connected_components,
    gold_health_centres,
    get_rates_by_layer,
)


def export_map_layer(tables, rows):
    gold = {
        code: (name, count, population, rate)
        for code, name, population, count, rate in gold_health_centres(tables)
    }
    assert sorted(row[0] for row in rows) == sorted(gold)
    labels = ["Distrito:", "Hospitales:", "Población 2024:", "Hospitales por 10k hab.:"]
    for code, geojson, *values, area in rows:
        feature = json.loads(geojson)
        geometry = feature.pop("geometry")
        assert feature == {
            "type": "Feature",
            "id": code,
            "properties": dict(zip(labels, gold[code])),
        }
        assert tuple(values) == gold[code]
        if not tables.map.districts[code].shape:
            assert geometry is None and area is None
            continue
        shape = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }[geometry["type"]]
        assert all(ring[0] == ring[-1] for polygon in shape for ring in polygon)
        assert [area, plane.planar_area(shape)] == approx(
            [tables.area(code)] * 2, rel=1e-9, abs=0
        )


def _count_douglas_peucker_vertices(ring, tolerance):
    distances = [
        plane.distance_to_segments(np.array([[*ring[0], *ring[-1]]]), *vertex)
        for vertex in ring[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return 2
    split = int(np.argmax(distances)) + 1
    return (
        _count_douglas_peucker_vertices(ring[: split + 1], tolerance)
        + _count_douglas_peucker_vertices(ring[split:], tolerance)
        - 1
    )


def simplify_district_borders(tables, rows):
    source_rows = {row.row_id: row for row in tables.rows("districts")}
    vertex_budget = 0
    assert sorted(row[0] for row in rows) == sorted(source_rows)
    for row_id, code, rings, before, after, error, geometry in rows:
        (old_type, old), (new_type, new) = (
            plane.parse_wkb(g, "Polygon") or (None, [])
            for g in (source_rows[row_id].geometry, geometry)
        )
        assert (code, new_type, list(map(len, new))) == (
            source_rows[row_id].coddistrit,
            old_type,
            list(map(len, old)),
        )
        assert (rings, before, after) == (
            sum(map(len, old)),
            len(plane.positions(old)),
            len(plane.positions(new)),
        )
        deviations = [0.0]
        for ring, simplified in zip(sum(old, []), sum(new, [])):
            assert len(simplified) >= 4 and (simplified[0], simplified[-1]) == (
                ring[0],
                ring[-1],
            )
            retained_indices = [0]
            for vertex in simplified[1:-1]:
                retained_indices.append(ring.index(vertex, retained_indices[-1] + 1))
            for a, b in pairwise([*retained_indices, len(ring) - 1]):
                deviations += [
                    plane.distance_to_segments(
                        np.array([[*ring[a], *ring[b]]]), *dropped
                    )
                    for dropped in ring[a + 1 : b]
                ]
            vertex_budget += max(_count_douglas_peucker_vertices(ring, 0.0001), 4)
        assert error == approx(max(deviations), abs=1e-12) and error <= 0.0001
    assert sum(row[4] for row in rows) <= 1.02 * vertex_budget


def approx_district_counts(tables, rows):
    points = [
        members[0]
        for row in tables.rows("housing")
        if len(members := plane.parse_points(row.geometry)) == 1
    ]
    boundaries = {
        code: plane.outline(tables.cover(code)) for code in tables.map.regions
    }
    min_counts = defaultdict(int)
    max_counts = defaultdict(int)
    for point, occurrences in group_by(points, tuple).items():
        for code in tables.map.near(point * 2, 0.0003):
            near_boundary = (
                plane.distance_to_segments(boundaries[code], *point) <= 0.0002
            )
            is_inside = tables.map.regions[code].contains([point])
            min_counts[code] += len(occurrences) * (is_inside and not near_boundary)
            max_counts[code] += len(occurrences) * (is_inside or near_boundary)
    assert sorted(code for code, _ in rows) == sorted(tables.map.districts)
    assert all(
        min_counts[code] <= estimate <= max_counts[code] for code, estimate in rows
    )


def _group_homes_by_town(tables, homes, all_homes):
    groups = defaultdict(list, {("all", None): all_homes})
    for home in homes:
        for town in {
            tables.map.districts[code].town for code in tables.codes(home.geometry)
        }:
            groups["town", town].append(home)
    return groups


def approx_distinct_sites(tables, rows):
    assigned_homes = [
        row for row in tables.rows("housing") if tables.codes(row.geometry)
    ]
    groups = _group_homes_by_town(tables, assigned_homes, assigned_homes)
    assert len(rows) == len(groups)
    for level, town, count, *estimates in rows:
        homes = groups.pop((level, town))
        exact = len({plane.parse_points(h.geometry)[0] for h in homes}), len(
            {h.promotor_id for h in homes} - {None}
        )
        assert count == len(homes) and estimates == approx(exact, rel=0.05, abs=2)


def approx_distance_quantiles(tables, rows):
    distance_by_home = home_distances(tables)
    homes = [home for home in tables.homes if home.objectid in distance_by_home]
    groups = _group_homes_by_town(tables, homes, homes)
    assert len(rows) == len(groups)
    for level, town, count, *estimates in rows:
        distances = np.array(
            [distance_by_home[home.objectid] for home in groups.pop((level, town))]
        )
        assert count == len(distances)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            if not count:
                assert estimate is None
                continue
            assert abs(distances - estimate).min() < 1e-6
            assert (distances <= estimate + 1e-6).mean() >= quantile - 0.005 and (
                distances < estimate - 1e-6
            ).mean() <= quantile + 0.005


def sample_map_points(tables, rows):
    homes_by_district = tables.by_district(tables.homes)
    samples = group_by(sorted(rows), lambda row: row[0])
    assert samples.keys() == homes_by_district.keys()
    first_half_bias = 0.0
    for code, homes in homes_by_district.items():
        ids = [home.objectid for home in homes]
        size = min(len(homes), 50)
        _, slots, sampled_ids, weights = zip(*samples[code])
        assert slots == tuple(range(1, size + 1)) and list(sampled_ids) == sorted(
            set(sampled_ids) & set(ids)
        )
        assert weights == approx([len(ids) / size] * size)
        first_half_bias += len(set(sampled_ids) & set(ids[: len(ids) // 2])) - size * (
            len(ids) // 2
        ) / len(ids)
    assert abs(first_half_bias) <= 2.5 * math.sqrt(len(rows))


def expected_facility_counts(tables, rows):
    """Check that the Poisson fit is optimal: log-linear in the predictors, with residuals orthogonal to them."""
    inputs = {(row.layer, row.code): row for row in tables.inhabited if row.shape}
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, row.facilities) for key, row in inputs.items()
    )
    for layer, group in group_by(rows, lambda row: row[0]).items():
        counts, expected, ratios = (
            np.array([row[n] for row in group], float) for n in (2, 3, 4)
        )
        if not counts.any():
            assert np.isnan(expected).all() and np.isnan(ratios).all()
            continue
        design = np.log(
            [
                [math.e, inputs[layer, row[1]].population, tables.area(row[1])]
                for row in group
            ]
        )
        assert design @ np.linalg.lstsq(design, np.log(expected))[0] == approx(
            np.log(expected), abs=1e-8
        )
        assert design.T @ expected == approx(design.T @ counts, rel=1e-9)
        assert ratios == approx(counts / expected)


def district_profiles(tables, rows):
    rates = get_rates_by_layer(tables)
    assert sorted(row[0] for row in rows) == sorted(rates["schools"])
    if not rows:
        return
    logs = np.log1p([[rates[layer][row[0]] for layer in LAYERS] for row in rows])
    points = (logs - logs.mean(axis=0)) / np.where(
        np.ptp(logs, axis=0) > 0, logs.std(axis=0), np.inf
    )
    assert np.array([row[1:5] for row in rows]) == approx(points, abs=1e-9)
    labels = np.array([row[5] for row in rows])
    distinct_points = np.unique(points, axis=0)
    k = min(5, len(distinct_points))
    assert set(labels) == set(range(k))

    def get_centroid_distances(clusters):
        return np.linalg.norm(
            points[:, None]
            - [points[clusters == n].mean(axis=0) for n in np.unique(clusters)],
            axis=2,
        )

    assigned_distances = get_centroid_distances(labels)[np.arange(len(rows)), labels]
    assert [row[6] for row in rows] == approx(assigned_distances, abs=1e-9)
    assert (
        assigned_distances <= get_centroid_distances(labels).min(axis=1) + 1e-12
    ).mean() >= 0.99
    for seed in range(20):
        clusters = np.linalg.norm(
            points[:, None]
            - np.random.default_rng(seed).choice(distinct_points, k, False),
            axis=2,
        ).argmin(axis=1)
        for _ in range(100):
            clusters = get_centroid_distances(clusters).argmin(axis=1)
        assert (assigned_distances**2).sum() <= 1.15 * (
            get_centroid_distances(clusters).min(axis=1) ** 2
        ).sum() + 1e-12


def impute_school_regime(tables, rows):
    regimes = ("PUBLICO", "PRIVADO", "CONCERTADO")
    normalised_labels = {
        row.objectid: fold(row.regimen, True) for row in tables.rows("schools")
    }
    assert sorted(row[:2] for row in rows) == [
        (school, label if label in regimes else None)
        for school, label in normalised_labels.items()
    ]
    labelled = [row for row in rows if row[1]]
    for _, observed, predicted, confidence, regime in rows:
        assert regime == (observed or predicted)
        if len(labelled) > bool(observed):
            assert predicted in regimes and 1 / 3 - 1e-9 <= confidence <= 1
        else:
            assert predicted is None and confidence is None
    if len(labelled) >= 1000:
        accuracy = fmean(row[1] == row[2] for row in labelled)
        assert accuracy >= 0.15 + max(
            fmean(row[1] == regime for row in labelled) for regime in regimes
        )
        assert fmean(row[3] for row in labelled) == approx(accuracy, abs=0.05)


def balanced_service_regions(tables, rows):
    centres = tables.by_district(tables.rows("health_centres"))
    expected = [
        (d.code, max(d.population, 0), len(centres[d.code])) for d in tables.districts
    ]
    assert sorted((row[0], *row[3:5]) for row in rows) == sorted(expected)
    regions = group_by(rows, lambda row: row[1])
    assert {row[0] for row in regions.pop(None, [])} == {
        d.code for d in tables.districts if not d.shape
    }
    constraint_results = set()
    for region, members in regions.items():
        core = {row[0] for row in members if not row[2]}
        population = sum(row[3] for row in members)
        count = sum(row[4] for row in members)
        assert region == min(core) and {row[5:] for row in members} == {
            (len(members), population, count)
        }
        assert (
            len(list(find_connected_components(core, tables.neighbours.__getitem__)))
            == 1
        )
        islands = {row[0] for row in members} - core
        assert all(tables.neighbours[code] <= islands for code in islands)
        centroids = np.array([plane.centroid(tables.cover(code)) for code in core])
        assert (
            centroids.var(axis=0).sum() <= 0.6 * sum(map(tables.area, core))
            or len(regions) == 1
        )
        constraint_results.add(
            count > 0 and 0.6 * 150_000 <= population <= 1.75 * 150_000
        )
    assert constraint_results <= {True}


def _decode_varints(data):
    number = shift = 0
    for byte in data:
        number = number | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield number
            number = shift = 0


def _parse_protobuf_message(data):
    fields, stream = defaultdict(list), iter(data)
    for key in _decode_varints(stream):
        value = 8 if key & 7 == 1 else next(_decode_varints(stream))
        fields[key >> 3].append(
            value if key & 7 == 0 else bytes(next(stream) for _ in range(value))
        )
    return fields


def _decode_zigzag(number):
    return (number >> 1) ^ -(number & 1)


def decode_vector_tile(data):
    """Yield the layer name, properties and closed rings of each feature in a vector tile."""
    decoders = {
        1: bytes.decode,
        3: lambda raw: struct.unpack("<d", raw)[0],
        6: _decode_zigzag,
    }
    for layer in map(_parse_protobuf_message, _parse_protobuf_message(data)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [
            decoders[field](raw)
            for value in layer[4]
            for field, (raw,) in _parse_protobuf_message(value).items()
        ]
        for feature in map(_parse_protobuf_message, layer[2]):
            assert feature[3] == [3]
            tags, commands, rings, x, y = (
                list(_decode_varints(feature[2][0])),
                _decode_varints(feature[4][0]),
                [],
                0,
                0,
            )
            for command in commands:
                rings += [[]] * (command & 7 == 1)
                for _ in range((command >> 3) * (command & 7 != 7)):
                    x = x + _decode_zigzag(next(commands))
                    y = y + _decode_zigzag(next(commands))
                    rings[-1].append((x, y))
            properties = {
                layer[3][key].decode(): values[value]
                for key, value in zip(tags[::2], tags[1::2])
            }
            yield layer[1][0].decode(), properties, [ring + ring[:1] for ring in rings]


def district_vector_tiles(tables, rows):
    """Check that tiles contain the indicators and match the district geometries at the maximum zoom level."""
    expected_properties = defaultdict(dict)
    for row in tables.indicators:
        values = {
            "coddistrit": row.code,
            "nombre": row.name,
            "population": row.population,
        }
        values |= {row.layer: row.facilities, f"{row.layer}_per_10k": row.rate}
        expected_properties[row.code] |= {
            key: value for key, value in values.items() if value is not None
        }
    max_zoom = max((row[0] for row in rows), default=0)
    seen_codes = set()
    for zoom, tile_x, tile_y, _, count, data in rows:
        features, tile_shapes = list(decode_vector_tile(data)), defaultdict(list)
        assert len(features) == count
        for name, properties, rings in features:
            assert name == "districts"
            assert properties == expected_properties[properties["coddistrit"]]
            windings = [
                sum(ax * by - bx * ay for (ax, ay), (bx, by) in pairwise(ring))
                for ring in rings
            ]
            assert (
                windings[0] > 0 > max(windings[1:], default=-1)
                and np.abs(np.concatenate(rings) - 2048).max() <= 2048 + 64
            )
            tile_shapes[properties["coddistrit"]].append(rings)
        if zoom < max_zoom:
            continue
        seen_codes |= tile_shapes.keys()
        for x, y in np.random.default_rng(tile_x + tile_y).uniform(0, 4096, (5, 2)):
            lon = (tile_x + x / 4096) / 2**zoom * 360 - 180
            lat = math.degrees(
                math.atan(math.sinh(math.pi * (1 - 2 * (tile_y + y / 4096) / 2**zoom)))
            )
            rendered_codes = {
                code
                for code, shape in tile_shapes.items()
                if plane.Region(shape).contains([(x, y)])
            }
            for code in rendered_codes ^ set(tables.map.containing([(lon, lat)])):
                assert (
                    plane.distance_to_segments(
                        tables.map.regions[code].all_lines, lon, lat
                    )
                    < 360 / 4096 / 2**zoom
                )
    assert seen_codes == tables.map.regions.keys()


def forecast_facility_needs(tables, rows):
    """Check that forecast needs equal the town's current per-capita facility rate times the projected population."""
    towns = group_by(tables.inhabited, lambda row: (row.layer, row.town))
    expected = {
        (row.layer, row.code, year): row
        for row in tables.inhabited
        for year in range(2025, 2030)
    }
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for (
        layer,
        code,
        year,
        population,
        facilities,
        needed,
        low,
        high,
        shortfall,
        _,
    ) in rows:
        district = expected[layer, code, year]
        town = towns[layer, district.town]
        assert needed == approx(
            population
            * sum(d.facilities for d in town)
            / sum(d.population for d in town)
        )
        assert low <= needed <= high and facilities == district.facilities
        assert shortfall == max(int(needed + 0.5) - facilities, 0)


def backtest_population_forecast(tables, rows):
    """Check that the forecast clearly outperforms a no-change baseline on holdout years."""
    for code, year, projected, actual, error, _ in rows:
        assert error == approx(projected / actual - 1)
        assert year < 2024 or actual == tables.map.districts[code].population
    for group in group_by(rows, lambda row: row[1]).values():
        assert median(abs(row[4]) for row in group) < 0.8 * median(
            abs(row[5]) for row in group
        )


def health_centre_catchments(tables, rows):
    """Check catchment populations against a fine-grained quadrature of every district.

    Population that is nearly equidistant from several sites may be assigned to any of them.
    """
    centres = group_by(tables.rows("health_centres"), lambda row: site_of(row.geometry))
    centres.pop(None, None)
    assert sorted(row[:4] for row in rows) == sorted(
        (group[0].objectid, *site, len(group)) for site, group in centres.items()
    )
    inhabited = [d for d in tables.districts if d.shape and d.population > 0 and rows]
    sites = np.array([row[1:3] for row in rows])
    lower = np.zeros(len(rows))
    upper = np.zeros(len(rows))
    for district in inhabited:
        step = math.sqrt(tables.area(district.code)) / 60
        for lon, lat, area in _generate_quadrature_points(
            tables.cover(district.code), step
        ):
            distances = globe.distances((lon, lat), sites)
            is_candidate = distances <= distances.min() + 111_200 * step
            upper += (
                is_candidate * area / tables.area(district.code) * district.population
            )
            lower += (
                is_candidate
                * area
                / tables.area(district.code)
                * district.population
                * (is_candidate.sum() == 1)
            )
    populations = np.array([row[4] for row in rows])
    assert populations.sum() == approx(
        sum(district.population for district in inhabited), rel=1e-9
    )
    assert (0.999 * lower <= populations).all() and (
        populations <= 1.001 * upper + 1e-3 * populations.sum() / max(len(rows), 1)
    ).all()


def _generate_quadrature_points(slabs, step):
    def get_midpoints(length):
        count = math.ceil(length / step)
        return [((n + 0.5) / count, length / count) for n in range(count)]

    for west, east, spans in slabs:
        for tx, width in get_midpoints(float(east - west)):
            for span in spans:
                low, high = (
                    float(left) + tx * float(right - left) for left, right in span
                )
                lon = float(west) + tx * float(east - west)
                yield from (
                    (lon, low + ty * (high - low), width * height)
                    for ty, height in get_midpoints(high - low)
                )


def gold_district_attributes(tables, rows):
    source_values = defaultdict(list)
    for f in bronze.features(tables, "ok"):
        for name, value in f.properties.items():
            key = f.file.folder, f.columns.get("coddistrit"), bronze.column(name)
            if (
                f.file.layer == "distritos"
                and None not in (key[1], value)
                and key[2] != "coddistrit"
            ):
                source_values[key].append((f.number, (isinstance(value, bool), value)))
    assert sorted(row[:3] for row in rows) == sorted(source_values)
    for *key, text, feature_number, has_conflict in rows:
        first_feature_number, (_, value) = source_values[tuple(key)][0]
        assert (
            feature_number,
            text if isinstance(value, str) else json.loads(text),
        ) == (first_feature_number, value)
        assert has_conflict == any(
            other != source_values[tuple(key)][0][1]
            for _, other in source_values[tuple(key)]
        )
        assert type(value) not in (int, float) or value % 1 or text == str(int(value))


def load_downloaded_towns(tables, rows):
    """Check loaded rows against the source files. IDs are arbitrary but must increase within each table.

    ``layer_schemas`` maps each layer to its target table and columns.
    """
    layer_schemas = {
        "distritos": ("districts", "codmuni coddistrit nombre"),
        "hospitales": ("health_centres", "coddistrit nombre lon lat"),
        "colegios": ("schools", "nombre plazas"),
        "viviendas": ("housing", "uso"),
        **dict.fromkeys(
            ("juventud", "mayores", "general"), ("social_centres", "colectivo lon lat")
        ),
    }
    columns = (
        "codmuni coddistrit nombre colectivo uso plazas distrito people lon lat".split()
    )
    expected = {}
    for f in (
        f for f in bronze.features(tables, "ok") if f.file.layer in layer_schemas
    ):
        (table, table_columns), raw = layer_schemas[f.file.layer], {
            bronze.column(k): v for k, v in f.properties.items()
        }
        values = {
            name: f.columns[name]
            for name, value in raw.items()
            if type(value) in (str, int, float)
        }
        values |= {
            "codmuni": f.file.folder,
            "colectivo": f.file.layer,
            "lon": None,
            "lat": None,
        }
        values |= (
            raw["geo_point_2d"] if isinstance(raw.get("geo_point_2d"), dict) else {}
        )
        values["plazas"] = raw["plazas"] if type(raw.get("plazas")) is int else None
        values["coddistrit"] = (
            f"{f.file.folder}/{values['coddistrit']}"
            if "coddistrit" in values
            else None
        )
        is_usable = (
            f.verdict == "ok"
            and ("Polygon" if table == "districts" else "Point") in f.kind
        )
        attributes = [
            values.get(name) if name in table_columns.split() else None
            for name in columns
        ]
        expected[f.file.path, f.number] = (
            table,
            *attributes,
            *plane.bounds(f.positions * is_usable)[:2],
        )
    for path, row_number, name, _, population, *_ in bronze.ingest_census_workbooks(
        tables
    ):
        if path.split("/")[1:] == ["padron.xlsx"]:
            values = {
                "codmuni": path.split("/")[0],
                "distrito": name,
                "people": population,
            }
            expected[path, row_number] = (
                "census_rows",
                *map(values.get, columns),
                None,
                None,
            )
    assert sorted(row[1:3] for row in rows) == sorted(expected)
    for row in rows:
        *exact, west, south = expected[row[1:3]]
        assert [row[0], *row[4:]] == [
            *exact,
            west and approx(west, abs=1e-7),
            south and approx(south, abs=1e-7),
        ]
    for group in group_by(sorted(row[:4] for row in rows), lambda row: row[0]).values():
        assert all(previous[3] < current[3] for previous, current in pairwise(group))

"""Small edge-case datasets for all ten tables. All names, numbers and corrupt files are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.globe import project
from tests.builders import (
    box,
    build_feature_collection,
    feature,
    multipoint,
    multipolygon,
    point,
    polygon,
    build_workbook,
)

_ARROW_TYPES = {
    "": pa.string(),
    "int": pa.int64(),
    "real": pa.float64(),
    "bytes": pa.binary(),
    "time": pa.timestamp("us", "UTC"),
    "marker": pa.struct([("lon", pa.float64()), ("lat", pa.float64())]),
}
_POSITION_COLUMNS = "x:real y:real geo_point_2d:marker geometry:bytes"
_HOME_COLUMNS = "promotor_id:int tipopromo uso direccion geometry:bytes"
_TABLE_COLUMNS = {
    "geojson_files": "file_path fetched_at:time file_text",
    "census_workbooks": "file_path fetched_at:time file_bytes:bytes",
    "districts": "row_id:int coddistrit nombre codmuni geometry:bytes",
    "census_rows": "row_id:int codmuni distrito superficie_ha:real poblacion_2024:real densidad_hab_km2:real "
    "poblacion_2023:real variacion_interanual:real",
    "name_aliases": "census_name district_name",
    "health_centres": f"objectid:int nombre financiaci tipo camas:int coddistrit {_POSITION_COLUMNS}",
    "schools": "objectid:int nombre regimen nivel plazas:int geometry:bytes",
    "social_centres": f"objectid:int colectivo equipamien geo_shape {_POSITION_COLUMNS}",
    "housing": f"objectid:int {_HOME_COLUMNS}",
    "housing_changes": f"change_id:int objectid:int op changed_at:time received_at:time {_HOME_COLUMNS}",
}
_BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def write_tables(output_dir, rows_by_table):
    """Write all ten tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in _TABLE_COLUMNS.items():
        schema = pa.schema(
            [
                (column.partition(":")[0], _ARROW_TYPES[column.partition(":")[2]])
                for column in columns.split()
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        random.Random(name).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows():
    rng = random.Random(7)
    homes = [(n, *_random_home(rng)) for n in range(1, 700)]
    homes += [
        (n, 1, "Pública", "Venta", None, point(*at(9, 1))) for n in range(700, 1100)
    ]
    homes += [
        (n, 2, None, None, None, point(*at(18 + rng.random(), 9 + 4 * rng.random())))
        for n in range(1100, 1220)
    ]
    return {
        "geojson_files": [
            (path, _BASE_TIMESTAMP + timedelta(n % 9), text)
            for n, (path, text) in enumerate(_make_layer_files().items())
        ],
        "census_workbooks": [
            (path, _BASE_TIMESTAMP, content)
            for path, content in _make_workbooks().items()
        ],
        "districts": [(3 * n, *row) for n, row in enumerate(_pieces())],
        "census_rows": [(2 * n, *row) for n, row in enumerate(_census())],
        "name_aliases": [
            ("ANELL VELL", "ANELL"),
            ("ANELL", "ELSEWHERE"),
            ("MOLÍ", "MOLI"),
            ("UNUSED", "NOWHERE"),
        ],
        "health_centres": list(_generate_health_centres(rng)),
        "schools": list(_generate_schools(rng)),
        "social_centres": list(_generate_social_centres(rng)),
        "housing": homes + homes[::40],
        "housing_changes": _changes(rng),
    }


def at(x, y):
    """Convert grid coordinates to (lon, lat). The 1/1024-degree step keeps borders and shared edges exactly representable."""
    return -2.6953125 + x / 1024, 40.203125 + y / 1024


def _shape(*rings, order="<"):
    return polygon(
        *([at(*position) for position in ring] for ring in rings), order=order
    )


def _pieces():
    wavy_ring = [
        (
            36 + (3 + math.sin(n / 3) / 9) * math.cos(n * math.tau / 400),
            4 + 3 * math.sin(n * math.tau / 400),
        )
        for n in range(400)
    ]
    return [
        ("1", None, "A", _shape(box(0, 0, 4, 8))),
        ("1", " Masies de Dalt ", "A", _shape(box(4, 0, 8, 3)[::-1], order=">")),
        ("1", "Later name", "B", _shape([(4, 3), (8, 3), (8, 3), (8, 8), (4, 8)])),
        ("2", "FORAT", "A", _shape(box(8, 0, 16, 8), box(10, 2, 14, 6))),
        ("02", "Illa", "A", multipolygon(_shape(box(10, 2, 12, 6), order=">"))),
        ("3", "Estel", "A", _shape([(16, 1), (23, 2), (19, 8)])),
        ("3", "Estel", "A", _shape([(16, 6), (20, 0), (23, 7)])),
        ("3", "Estel", "A", _shape([(16, 6), (20, 0), (23, 7)])),
        *(
            ("10", "ANELL", "B", _shape(box(*bounds)))
            for bounds in [(0, 8, 8, 10), (0, 9, 2, 16), (6, 10, 8, 15), (1, 14, 8, 16)]
        ),
        (
            "17",
            "MASIES DE BAIX",
            "B",
            multipolygon(
                _shape(box(8, 8, 12, 12)), _shape(box(12, 12, 16, 16)), order=">"
            ),
        ),
        ("17", None, "B", _shape(box(3, 11, 5, 13))),
        ("017", "Estel", "B", _shape(box(15, 8, 24, 14))),
        (
            "20",
            "Pinça",
            "B",
            _shape([(24, 8), (32, 8), (32, 12), (28, 10), (26, 12), (24, 12)]),
        ),
        (
            "20",
            "Pinça",
            "B",
            _shape([(24, 12), (26, 12), (28, 14), (32, 12), (32, 16), (24, 16)]),
        ),
        ("21", "Dins", "B", _shape([(17, 9), (19, 9), (18, 11)])),
        ("../é", "Ona", "C", _shape(wavy_ring)),
        ("30", "Erm", "C", _shape(box(24, 0, 32, 8))),
        ("31", "Erm petit", "C", _shape(box(32, -3, 35, 0))),
        (
            "vast",
            "Serra",
            "C",
            _shape([(-400, -300), (0, -300), (0, 0), (0, 2), (-400, 90)]),
        ),
        ("40", "No shape", "D", None),
        ("41", None, "D", b"\x01\x03\x00\x00\x00\x05"),
        ("42", "A point", "D", point(*at(1, 1))),
        ("43", "Empty", "D", polygon()),
        (None, "No code", "E", _shape(box(0, 16, 8, 20))),
    ]


def _census():
    return [
        ("A", "Total", 100.0, 9e5, 9e5, 9e5, 0.0),
        ("A", "Nota: 1. Masies de dalt", None, 5.0, None, None, None),
        ("A", "\t1. masies de dalt ", 50.0, 61234.9, 122469.8, 60000.0, 9.0),
        ("B", " 1. Masies de Dalt", 0.0, 7.0, 1.0, 0.0, 1.0),
        ("A", "2. Forat", 40.0, 48000.0, 1.0, 52000.5, math.nan),
        ("A", "3. Illa", 4.0, math.nan, 1.0, 100.0, 1.0),
        ("A", "4. Illa", 4.0, 900.0, 22500.0, 900.0, 0.0),
        ("A", "5. Estel", math.inf, 33000.0, 3.0, None, None),
        ("B", "6. Anell vell", 30.0, 120000.0, 4e5, 20000.0, 500.0),
        ("B", "7. Anell", 30.0, 1.0, None, 1.0, None),
        ("B", "8. Masies de Baix", 30.0, 75000.0, 25e4, 74000.0, 1.35),
        ("B", "9. Pinca", 1.0, 5.0, 500.0, 5.0, 0.0),
        ("B", "9. Pniça", 1.0, 5.0, 500.0, 5.0, 0.0),
        ("B", "10. Dins", 1.0, 1e19, None, -1e19, None),
        ("C", "11. Ona", 1.0, 15000.0, None, 15100.0, None),
        ("C", "12. Erm", 1.0, 800.0, None, 790.0, None),
        ("C", "13. Erm petit", 1.0, -5.5, None, 3.0, None),
        ("C", "14. 1. Sera", None, None, None, None, None),
        ("D", "No shape", None, 2500.0, None, 2400.0, None),
        ("D", " ", None, 1.0, None, None, None),
        ("D", None, 1.0, 1.0, 5.0, None, None),
    ]


def _random_location(rng):
    """Return a random (lon, lat). Half snap to the grid, so they often fall on a border, shared edge or vertex."""
    x, y = rng.uniform(-2, 40), rng.uniform(-1, 18)
    if 23.5 < x < 35.5 and y < 8.5:
        x -= 20
    return at(round(x), round(y)) if rng.random() < 0.5 else at(x, y)


def _random_geometry(rng):
    lon, lat = _random_location(rng)
    base = point(lon, lat)
    shifted = point(lon + 1 / 1024, lat, ">")
    empty = point(math.nan, math.nan)
    valid = [
        base,
        base,
        point(lon, lat, ">"),
        multipoint(base),
        multipoint(base, order=">"),
        multipoint(base, shifted),
    ]
    invalid = [
        None,
        b"",
        base[:-1],
        base + b"\0",
        empty,
        multipoint(),
        multipoint(empty),
        _shape(box(0, 0, 9, 9)),
    ]
    outliers = [
        (0, 0),
        (lat, lon),
        (5e5, 44e5),
        (180, 1),
        (-179.9999, 1),
        (7, 90),
        (math.inf, lat),
        (lon, math.nan),
    ]
    mixed = [
        multipoint(empty, base),
        multipoint(base, base, shifted),
        multipoint(base, b"\x07" + base[1:]),
    ]
    return rng.choice(
        valid
        if rng.random() < 0.85
        else [*invalid, *mixed, *(point(*position) for position in outliers)]
    )


def _random_position_fields(rng):
    lon, lat = _random_location(rng)
    projected_xy = rng.choice(
        [project(lon + 1e-5, lat + 2e-5, 25830)] * 6
        + [(None, 44e5), (0.0, 0.0), (math.nan, 1.0), (-1e6, 9e6)]
    )
    geo_point = rng.choice(
        [
            {"lon": lon, "lat": lat + 1e-3},
            {"lon": lat, "lat": lon},
            {"lon": lon, "lat": None},
            None,
        ]
    )
    return (
        *projected_xy,
        geo_point,
        rng.choice([point(lon, lat), _random_geometry(rng)]),
    )


def _generate_health_centres(rng):
    for n in range(45):
        labels = [
            rng.choice(options)
            for options in (
                ["Público", " publico*", "Privado", None],
                ["Hospital", *["Consultorio"] * 5, None],
            )
        ]
        beds = rng.choice([0, -1, None, 12, 300])
        declared_code = rng.choice(["1", "2", "17", "017", "99", None])
        yield 5 * n - 20, rng.choice(
            [f"Centre {n}", None]
        ), *labels, beds, declared_code, *_random_position_fields(rng)


def _generate_schools(rng):
    regimes = [
        "Público",
        "PÚBLICO ",
        "privado",
        "Concertado",
        "Privado  concertado",
        "Nº 3",
        "123",
        "Maß Ĳ",
        None,
    ]
    for n in range(160):
        name = rng.choice([f"Escola {n}", "Col·legi", "", None])
        level = rng.choice(["Primaria", "Infantil", None])
        yield n, name, rng.choice(regimes), level, rng.choice(
            [0, -4, 90, 800, None]
        ), _random_geometry(rng)


def _generate_social_centres(rng):
    for n in range(90):
        audience = rng.choice(["juventud", "mayores", "general", "general", "Mayores"])
        yield n, audience, rng.choice(
            ["Casal", "CASÀL.", "Llar", "12", None]
        ), None, *_random_position_fields(rng)
    for n in range(30):
        name = rng.choice(["L'Ateneu", "l ateneu"])
        yield 200 - n, "general", name, None, None, None, None, point(
            *at(0.4 * n + n // 20, 5)
        )


def _random_home(rng):
    promoter_type = rng.choice(["Pública", "P R I V A D A", "mixta", None])
    usage = rng.choice(["Alquiler", "venta", "Alquiler / Venta", "", None])
    return (
        rng.choice([None, *range(60)]),
        promoter_type,
        usage,
        rng.choice(['C/ "Nou"\n\\ 3 ✓', None]),
        _random_geometry(rng),
    )


def _changes(rng):
    changes = []
    for n in range(400):
        home_id = rng.choice(
            [
                None,
                5,
                5,
                5,
                *(rng.randrange(680, 720) for _ in range(4)),
                rng.randrange(2000, 2040),
            ]
        )
        op = rng.choice(
            ["insert", "insert", "update", "update", "delete", "UPDATE", None]
        )
        changed_at = _BASE_TIMESTAMP + timedelta(
            days=rng.choice([-9, 0, 31, 60, 366, *rng.sample(range(380), 6)])
        )
        received_at = changed_at + timedelta(hours=rng.choice([-1, 0, 24, 25, 2000]))
        payload = _random_home(rng) if op != "delete" or n % 5 == 0 else (None,) * 5
        changes.append(
            (n, home_id, op, None if n % 37 == 0 else changed_at, received_at, *payload)
        )
    return changes + changes[::9]


def _make_layer_files():
    def make_ring(positions, epsg=4326):
        return [
            list(project(*at(*position), epsg))
            for position in [*positions, positions[0]]
        ]

    def make_position(x, y, epsg=4326):
        return list(project(*at(x, y), epsg))

    self_intersecting_ring = make_ring([(0, 0), (4, 4), (4, 0), (0, 4)])
    districts = [
        feature("Polygon", [make_ring(box(0, 0, 4, 8))], CODDISTRIT="17", NOMBRE=None),
        feature(
            "MultiPolygon",
            [[make_ring(box(4, 0, 8, 8)), make_ring(box(5, 1, 7, 3))]],
            CODDISTRIT=17,
            NOMBRE="Moli",
        ),
        feature(
            "Polygon", [make_ring(box(8, 0, 16, 8))], CODDISTRIT="2", NOMBRE="Port"
        ),
        feature("Polygon", [self_intersecting_ring], CODDISTRIT="3", NOMBRE=3),
        feature("Point", make_position(1, 1), CODDISTRIT="4"),
        feature("Polygon", [make_ring(box(0, 8, 8, 9))], NOMBRE="No code"),
    ]
    districts[0]["properties"] |= {
        "Area": 2,
        "Sheet": "1",
        "Geometry": "",
        "Tags": {"a": 1, "b": [2]},
        "Flag": False,
    }
    districts[1]["properties"] |= {
        "Area": 2.0,
        "Sheet": 1,
        "Tags": {"b": [2], "a": 1},
        "Flag": True,
        "A.b `c`": [1.5],
    }
    districts[2]["properties"] |= {
        "Area": 0.25,
        "num_colegios": 0,
        "folder": {"lon": 1, "lat": None},
        "attr_area": 7,
    }
    parks = [
        feature(
            "Polygon", [make_ring([(1, 1), (11, 2), (6, 7)])], nombre="Across a border"
        ),
        feature("Polygon", [make_ring(box(2, 2, 6, 6)), make_ring(box(3, 3, 4, 4))]),
        feature("Polygon", [make_ring([(16, 0), (16, 0), (18, 0), (16, 8)])]),
        feature("Polygon", [make_ring([(0, 0), (4, 0), (4, 4), (2, 0), (0, 4)])]),
        feature("Polygon", [self_intersecting_ring]),
        feature("Polygon", [make_ring(box(0, 0, 1, 1))[:-1]]),
        feature("Polygon", [make_ring(box(0, 0, 1, 1)), []]),
        feature("Polygon", make_ring(box(0, 0, 1, 1))),
        feature("LineString", self_intersecting_ring),
        feature("LineString", [make_position(0, 0)]),
        feature(
            "MultiLineString", [self_intersecting_ring, self_intersecting_ring[:2]]
        ),
        *(
            feature(geometry_type, [])
            for geometry_type in ("Point", "Polygon", "Circle")
        ),
        *(
            feature(geometry_type, [[]])
            for geometry_type in ("MultiPoint", "Polygon", "MultiPolygon")
        ),
        *(
            feature("Point", position)
            for position in (
                [1],
                ["1", "2"],
                [1, None],
                [True, 2],
                None,
                "[1,2]",
                5,
                [[1, 2]],
            )
        ),
        feature("MultiPoint", [[1, 2], 3]),
        {"type": "Feature", "geometry": "none", "properties": None},
        {"type": "Feature", "geometry": {"type": 7}, "properties": []},
        {},
    ]
    centres = [
        feature(
            "MultiPoint",
            [make_position(4, 4)],
            Coddistrit="17",
            Nombre="Seam",
            Marker={"lon": 1.5},
            Geometry="own",
            **{"Nº. de llits": 3},
        ),
        feature(
            "MultiPoint",
            [make_position(9, 1), make_position(8, 1)],
            Coddistrit=17,
            Tags=["a", 1],
            Open=True,
            **{"Nº. de llits": 2.5},
        ),
        feature("Point", [*make_position(6, 2), 650], Open="yes", lat=1, **{"": 1}),
        feature(),
    ]
    valid_geojson = build_feature_collection(feature("Point", [1, 2]))
    return {
        "t1/distritos.geojson": build_feature_collection(
            *districts, crs="urn:ogc:def:crs:OGC:1.3:CRS84"
        ),
        "t1/zones-verdes.geojson": build_feature_collection(*parks, indent=1),
        "t1/hospitales.geojson": build_feature_collection(*centres, ensure_ascii=False),
        "t1/colegios.geojson": build_feature_collection(
            *(
                feature("Point", make_position(x, 5, 25830), regimen="Público")
                for x in (1, 1, 9, 30)
            ),
            *(
                feature(plazas=value, nombre=value, objectid=value)
                for value in (7, "n/d", "12", 2.5, True, [1])
            ),
            crs="EPSG:25830",
        ),
        "t1/juventud.geojson": build_feature_collection(
            feature("Point", make_position(2, 2, 3857)),
            feature("LineString", self_intersecting_ring),
            crs="EPSG:3857",
        ),
        "t1/mayores.geojson": build_feature_collection(
            feature("Point", make_position(2, 2), **{"data alta": 1}),
            feature("Point", make_position(2, 2), DATA_ALTA=None),
        ),
        "t1/general.geojson": build_feature_collection(
            feature("Point", make_position(10, 2, 32731), nombre="a"), crs="EPSG:32731"
        ),
        "_t 2+%41/distritos.geojson": build_feature_collection(
            feature(
                "Polygon",
                [make_ring(box(0, 0, 9, 9), 32630)],
                coddistrit="17",
                nombre="Port",
            ),
            crs="32630",
        ),
        "_t 2+%41/general.geojson": build_feature_collection(
            feature("Point", make_position(3, 3), NOMBRE="b"), crs="EPSG:4258"
        ),
        "_t 2+%41/.àrees: [de] joc.geojson": valid_geojson,
        "t3/colegios.geojson": build_feature_collection(),
        "t3/distritos.geojson": build_feature_collection(*districts, crs="EPSG:23030"),
        "t3/nameless-crs.geojson": '{"type": "FeatureCollection", "features": [], "crs": {}}',
        "t3/twice.geojson": '{"type":"FeatureCollection","crs":null,"features":[{"properties":{"a":1,"a":"x"}}]}',
        "t3/cut.geojson": valid_geojson[:-9],
        "t3/trailing.geojson": valid_geojson + "}",
        "t3/quotes.geojson": valid_geojson.replace('"', "'"),
        "t3/listed.geojson": f"[{valid_geojson}]",
        "t3/numbers.geojson": build_feature_collection(1, 2),
        "t3/nulls.geojson": build_feature_collection(None),
        "t3/failed.geojson": None,
        "t3/blank.geojson": "",
        "t3/UPPER.GEOJSON": valid_geojson,
        "t3/old/colegios.geojson": valid_geojson,
        "../../outside.geojson": valid_geojson,
        "loose.geojson": valid_geojson,
    }


def _make_workbooks():
    header = {1: ["Title"], 4: ["Name", "Area", "2024", "Density", "2023", "Change"]}
    data_rows = {
        5: ["Total", "1e3", " 12 ", "1,5", "1d", "1.5 %"],
        6: [
            " 1. Molí",
            12.5,
            ("n", "<f>1+1</f><v>20000.7</v>"),
            ("e", "<v>#DIV/0!</v>"),
            "nan",
            0.015,
            "ignored",
        ],
        8: [("inlineStr", "<is><t>2. Port </t></is>"), None, "12.345", "-", "+.5", "%"],
        9: [None, 1, 2, 3, 4, 5],
        10: [("e", "<v>#N/A</v>"), 1],
        11: [77, ("str", "<f>A1</f><v>8</v>")],
        12: ["Nota: <made up> & more"],
    }
    census_workbook = build_workbook(
        {"5": {5: ["Wrong sheet", 1, 2, 3, 4, 5]}, "6": header | data_rows}
    )
    return {
        "t1/padron.xlsx": census_workbook,
        "t1/padron (1).xlsx": census_workbook,
        "_t 2+%41/padron.xlsx": build_workbook({"6": {5: ["Port", 1, 500, 3, 4]}}),
        "_t 2+%41/old/padron.xlsx": census_workbook,
        "t3/padron.xlsx": census_workbook[:300],
        "t3/other.xlsx": build_workbook({"6.1": header | data_rows}),
        "t3/failed.xlsx": None,
    }

"""In-memory input tables and derived data shared by the reference implementations."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import plane

LAYERS = ("health_centres", "schools", "social_centres", "housing")
AUDIENCES = ("juventud", "mayores", "general")


def fold(text, spaces=False):
    if text is None:
        return None
    return re.sub(
        "[^A-Z ]" if spaces else "[^A-Z]",
        "",
        unicodedata.normalize("NFKD", text.upper()),
    ).strip()


def clean(name):
    return None if name is None else name.upper().strip()


def to_long_or_zero(figure):
    return int(figure) if figure is not None and -(2**63) <= figure < 2**63 else 0


def is_finite(figure):
    return figure is not None and math.isfinite(figure)


def rate(count, population):
    return count / (population / 10000) if population and count else 0.0


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(values):
    return next((value for value in values if value is not None), None)


def site_of(geometry):
    points = plane.parse_points(geometry)
    return (
        points[0]
        if len(points) == 1 and abs(points[0][0]) <= 180 and abs(points[0][1]) <= 90
        else None
    )


class Town:
    """Districts built from district parts (rows with a ``shape``) and census rows, both given in file order."""

    def __init__(self, parts, census_rows, aliases):
        self.lines = [
            census_row
            for census_row in census_rows
            if census_row.distrito is not None
            and not re.search("Nota:|Fuente:", census_row.distrito)
        ]
        for census_row in self.lines:
            name = clean(re.sub(r"^\s*\d+\.", "", census_row.distrito))
            census_row.match_name = aliases.get(name, name)
        census_by_name = group_by(self.lines, lambda census_row: census_row.match_name)
        self.districts = {}
        for code, rows in group_by(
            (p for p in parts if p.coddistrit is not None), lambda p: p.coddistrit
        ).items():
            name = first(row.nombre for row in rows)
            matches = census_by_name.get(clean(name), [])
            self.districts[code] = SimpleNamespace(
                code=code,
                rows=rows,
                name=name,
                town=rows[0].codmuni,
                shape=[polygon for row in rows for polygon in row.shape],
                matches=matches,
                population=to_long_or_zero(matches[0].poblacion_2024) if matches else 0,
            )
        self.regions = {
            code: plane.Region(d.shape) for code, d in self.districts.items() if d.shape
        }
        self._codes = np.array(list(self.regions), object)
        self._boxes = np.array(
            [region.box for region in self.regions.values()]
        ).reshape(-1, 4)

    def near(self, bbox, margin=0.0):
        """Return the codes of districts whose bounding box is within ``margin`` of ``bbox``."""
        overlaps = (self._boxes[:, :2] - margin <= bbox[2:]) & (
            self._boxes[:, 2:] + margin >= bbox[:2]
        )
        return self._codes[overlaps.all(axis=1)].tolist()

    def containing(self, points):
        return (
            [
                code
                for code in self.near(points[0] * 2)
                if self.regions[code].contains(points)
            ]
            if points
            else []
        )


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, table):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        return sorted(rows, key=lambda row: next(iter(vars(row).values())))

    @cached_property
    def aliases(self):
        return {row.census_name: row.district_name for row in self.rows("name_aliases")}

    @cached_property
    def map(self):
        parts = [
            SimpleNamespace(**vars(row), shape=plane.parse_polygons(row.geometry))
            for row in self.rows("districts")
        ]
        return Town(
            parts,
            [SimpleNamespace(**vars(row)) for row in self.rows("census_rows")],
            self.aliases,
        )

    @property
    def districts(self):
        return list(self.map.districts.values())

    @cached_property
    def homes(self):
        return list({row.objectid: row for row in self.rows("housing")}.values())

    @cache
    def codes(self, geometry):
        """Return the codes of districts that contain a WKB geometry."""
        return self.map.containing(plane.parse_points(geometry))

    def by_district(self, rows):
        rows_by_district = defaultdict(list)
        for row in rows:
            for code in self.codes(row.geometry):
                rows_by_district[code].append(row)
        return rows_by_district

    @cache
    def cover(self, code):
        return plane.decompose_into_slabs(self.map.districts[code].shape)

    @cache
    def area(self, code):
        return plane.area(self.cover(code))

    @cached_property
    def neighbours(self):
        adjacency = defaultdict(set)
        for code, region in self.map.regions.items():
            for other_code in self.map.near(region.box):
                if code < other_code and region.touches(self.map.regions[other_code]):
                    adjacency[code].add(other_code)
                    adjacency[other_code].add(code)
        return adjacency

    @cached_property
    def indicators(self):
        rows = []
        for layer in LAYERS:
            eligible_rows = [
                row
                for row in self.rows(layer)
                if getattr(row, "colectivo", "general") in AUDIENCES
            ]
            counts = Counter(
                code for row in eligible_rows for code in self.codes(row.geometry)
            )
            for d in self.districts:
                rows.append(
                    SimpleNamespace(
                        **vars(d),
                        layer=layer,
                        facilities=counts[d.code],
                        rate=rate(counts[d.code], d.population),
                    )
                )
        return rows

    @property
    def inhabited(self):
        return [row for row in self.indicators if row.population > 0]

"""Expected gold tables, and the reports that are derived from them."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from statistics import correlation, fmean, pstdev

from tests.brute_force.base import (
    AUDIENCES,
    LAYERS,
    clean,
    fold,
    group_by,
    rate,
    to_long_or_zero,
)
from tests.brute_force.zones import CATEGORIES


def _build_gold_rows(tables, layer):
    rows_by_district = tables.by_district(tables.rows(layer))
    for d in tables.districts:
        rows, counts = rows_by_district[d.code], []
        for attribute, (table, categories) in CATEGORIES.items():
            if table == layer:
                value_counts = Counter(
                    fold(getattr(row, attribute), attribute == "regimen")
                    for row in rows
                )
                counts += [
                    value_counts[category] if set(value_counts) - {None} else None
                    for category in categories
                ]
        yield d.code, d.name, d.population, len(rows), *counts, rate(
            len(rows), d.population
        )


def gold_health_centres(tables):
    return _build_gold_rows(tables, "health_centres")


def gold_schools(tables):
    return _build_gold_rows(tables, "schools")


def gold_housing(tables):
    return _build_gold_rows(tables, "housing")


def gold_social_centres(tables):
    centres_by_district = tables.by_district(tables.rows("social_centres"))
    for d in tables.districts:
        counts = [
            sum(row.colectivo == name for row in centres_by_district[d.code])
            for name in AUDIENCES
        ]
        yield d.code, d.name, d.population, *(
            [*counts, sum(counts)] if any(counts) else [None] * 4
        ), rate(sum(counts), d.population)


def district_indicators(tables):
    return [
        (r.layer, r.code, r.name, r.town, r.population, r.facilities, r.rate)
        for r in tables.indicators
    ]


def _mean_rates_by_name(tables):
    groups = group_by(
        (row for row in tables.indicators if row.name is not None),
        lambda row: (row.layer, row.name),
    )
    return {key: fmean(row.rate for row in rows) for key, rows in groups.items()}


def compare_indicators(tables):
    means = _mean_rates_by_name(tables)
    for name in {name for _, name in means}:
        yield name, *(
            means[layer, name]
            for layer in ("social_centres", "housing", "schools", "health_centres")
        )


def rank_districts(tables):
    for layer, rows in group_by(
        _mean_rates_by_name(tables).items(), lambda item: item[0][0]
    ).items():
        for rank, ((_, name), mean) in enumerate(
            sorted(rows, key=lambda item: (-item[1], item[0])), 1
        ):
            yield layer, name, mean, rank


def rank_public_schools_per_capita(tables):
    rows = []
    for name, group in group_by(
        (row for row in gold_schools(tables) if row[1] is not None), lambda row: row[1]
    ).items():
        public_counts = [row[4] for row in group if row[4] is not None]
        schools = fmean(public_counts) if public_counts else None
        population = fmean(row[2] for row in group)
        rows.append(
            (
                name,
                schools,
                population,
                schools / population * 1000 if public_counts and population else None,
            )
        )
    sorted_rows = sorted(rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[0]))
    return [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]


def _group_by_layer_and_town(rows):
    return group_by(rows, lambda row: (row.layer, row.town)).items()


def choropleth_classes(tables):
    for (layer, town), rows in _group_by_layer_and_town(tables.indicators):
        values_by_district = {
            r.code: {
                "housing": float(r.facilities),
                "social_centres": float(r.facilities) or None,
            }.get(layer, r.rate)
            for r in rows
        }
        non_null_values = [
            value for value in values_by_district.values() if value is not None
        ]
        for code, value in values_by_district.items():
            if value is None:
                yield layer, code, town, *[None] * 5
                continue
            low = min(non_null_values)
            span = max(non_null_values) - min(non_null_values)
            bucket = min(6, 1 + int(6 * (value - low) / span)) if span else 1
            yield layer, code, town, value, (value - low) / (
                span or 1
            ), bucket, low + span * (bucket - 1) / 6, low + span * bucket / 6


def town_rollup(tables):
    overall = [
        ((layer, None), rows)
        for layer, rows in group_by(tables.indicators, lambda row: row.layer).items()
    ]
    for (layer, town), rows in [*_group_by_layer_and_town(tables.indicators), *overall]:
        count = sum(row.facilities for row in rows)
        population = sum(row.population for row in rows)
        yield layer, "all" if town is None else "town", town, len(
            rows
        ), count, population, rate(count, population)


def _get_previous_population(row):
    return to_long_or_zero(row.matches[0].poblacion_2023) if row.matches else 0


def year_on_year_rates(tables):
    for row in tables.indicators:
        prev_population = _get_previous_population(row)
        prev_rate = rate(row.facilities, _get_previous_population(row))
        change = (
            (
                row.rate - prev_rate,
                100 * (row.population - prev_population) / prev_population,
            )
            if min(prev_population, row.population) > 0
            else (None, None)
        )
        yield row.layer, row.code, row.facilities, prev_population, row.population, prev_rate, row.rate, *change


def beds_by_financing(tables):
    centres_by_district = tables.by_district(
        row for row in tables.rows("health_centres") if (row.camas or 0) > 0
    )
    for d in tables.districts:
        beds = sum(row.camas for row in centres_by_district[d.code])
        public_beds = sum(
            row.camas
            for row in centres_by_district[d.code]
            if fold(row.financiaci, True) == "PUBLICO"
        )
        yield d.code, d.population, len(
            centres_by_district[d.code]
        ), beds, public_beds, rate(beds, d.population)


def provision_inequality(tables):
    for key, rows in _group_by_layer_and_town(tables.inhabited):
        count, population = sum(row.facilities for row in rows), sum(
            row.population for row in rows
        )
        shares = [
            (row.population / population, row.facilities / (count or 1)) for row in rows
        ]
        gini = math.fsum(
            abs(p * g - q * f) for (p, f), (q, g) in combinations(shares, 2)
        )
        indexes = (
            (gini, sum(abs(f - p) for p, f in shares) / 2) if count else (None, None)
        )
        yield *key, len(rows), *indexes, math.fsum(p for p, f in shares if not f)


def underserved_districts(tables):
    for key, rows in _group_by_layer_and_town(tables.inhabited):
        count, town_population = sum(row.facilities for row in rows), sum(
            row.population for row in rows
        )
        ranked = sorted(
            (
                r.facilities - count * r.population // town_population,
                -r.population,
                r.code,
                r.facilities,
            )
            for r in rows
        )
        for rank, (surplus, neg_population, code, facilities) in enumerate(
            ranked[:3], 1
        ):
            if surplus < 0:
                yield *key, rank, code, -neg_population, facilities, facilities - surplus, -surplus


def smoothed_rates(tables):
    for _, rows in _group_by_layer_and_town(tables.inhabited):
        exposures = [row.population / 10000 for row in rows]
        mean = sum(row.facilities for row in rows) / sum(exposures)
        variance = max(
            fmean([(row.rate - mean) ** 2 for row in rows], exposures)
            - mean / fmean(exposures),
            0,
        )
        for row, exposure in zip(rows, exposures):
            weight = variance / (variance + mean / exposure) if variance else 0.0
            yield row.layer, row.code, row.rate, mean, weight, weight * row.rate + (
                1 - weight
            ) * mean


def get_rates_by_layer(tables):
    return {
        layer: {row.code: row.rate for row in tables.inhabited if row.layer == layer}
        for layer in LAYERS
    }


def service_index(tables):
    by_layer = get_rates_by_layer(tables)
    for code in by_layer["schools"]:
        ranks = [
            sum(r < rates[code] for r in rates.values()) / max(len(rates) - 1, 1)
            for rates in by_layer.values()
        ]
        yield code, *ranks, fmean(ranks), min(zip(ranks, LAYERS))[1]


def indicator_correlations(tables):
    rates = {
        layer: list(values.values())
        for layer, values in get_rates_by_layer(tables).items()
    }
    for a, b in combinations(sorted(LAYERS), 2):
        has_variance = len(set(rates[a])) > 1 < len(set(rates[b]))
        yield a, b, len(rates[a]), *(
            correlation(rates[a], rates[b], method=m) if has_variance else None
            for m in ("linear", "ranked")
        )


def spatial_autocorrelation(tables):
    for layer, rates in get_rates_by_layer(tables).items():
        mean, stddev = (
            (fmean(rates.values()), pstdev(rates.values())) if rates else (0, 0)
        )
        for code in rates:
            neighbour_rates = [
                rates[neighbour]
                for neighbour in tables.neighbours[code]
                if neighbour in rates
            ]
            z = (rates[code] - mean) / stddev if stddev else None
            lag = (
                (fmean(neighbour_rates) - mean) / stddev
                if stddev and neighbour_rates
                else None
            )
            moran = (
                (None, None) if lag is None else (z * lag, "LH"[z > 0] + "LH"[lag > 0])
            )
            yield layer, code, len(neighbour_rates), z, lag, *moran


def find_connected_components(nodes, get_neighbours):
    """Yield the connected components of ``nodes``, using ``get_neighbours`` to look up adjacent nodes."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            component += discovered
            unvisited -= discovered
        yield component


def service_deserts(tables):
    for layer in LAYERS:
        populations = {
            r.code: r.population
            for r in tables.indicators
            if r.layer == layer and not r.facilities
        }
        for desert in find_connected_components(
            populations, tables.neighbours.__getitem__
        ):
            yield from (
                (
                    layer,
                    code,
                    min(desert),
                    len(desert),
                    sum(map(populations.get, desert)),
                )
                for code in desert
            )


def hops_to_hospital(tables):
    hospitals = (row for row in tables.rows("health_centres") if row.tipo == "Hospital")
    nearest = {code: (0, code) for code in tables.by_district(hospitals)}
    changed = True
    while changed:
        changed = False
        for code, (hops, source) in list(nearest.items()):
            for neighbour in tables.neighbours[code]:
                if (hops + 1, source) < nearest.get(neighbour, (math.inf,)):
                    nearest[neighbour], changed = (hops + 1, source), True
    return [(d.code, *nearest.get(d.code, (None, None))) for d in tables.districts]


def report_from_gold(tables):
    yield from (("bars", *row, None) for row in rank_districts(tables))
    yield from (
        ("public_bars", "schools", row[0], *row[3:], None)
        for row in rank_public_schools_per_capita(tables)
    )
    yield from (
        ("comparison", *key, mean, None, None)
        for key, mean in _mean_rates_by_name(tables).items()
    )
    for layer, rows in group_by(tables.indicators, lambda row: row.layer).items():
        low, high = min(row.rate for row in rows), max(row.rate for row in rows)
        yield from (
            (
                "map",
                layer,
                row.code,
                row.rate,
                None,
                (row.rate - low) / (high - low or 1),
            )
            for row in rows
        )


def census_name_list(tables):
    for row in tables.rows("census_rows"):
        if not re.search("Nota:|Fuente:", row.distrito or ""):
            name = row.distrito and clean(re.sub(r"^\s*\d+\.", "", row.distrito))
            population = (
                None if math.isnan(row.poblacion_2024 or 0) else row.poblacion_2024
            )
            alias_match = name in tables.aliases, tables.aliases.get(name, name)
            yield row.row_id, row.codmuni, row.distrito, name, *alias_match, population

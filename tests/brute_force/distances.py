"""Expected results for the distance jobs, computed from all pairwise distances between sites."""

from __future__ import annotations

from collections import Counter
from functools import cache
from statistics import fmean, median

import numpy as np

from tests.brute_force import plane
from tests.brute_force.base import fold, group_by, site_of
from tests.brute_force.globe import distances
from tests.brute_force.indicators import find_connected_components


def get_rows_with_sites(rows):
    """Return the rows with a single valid point and their (lon, lat) array, preserving the input's ID order."""
    rows = [row for row in rows if site_of(row.geometry)]
    return rows, np.array([site_of(row.geometry) for row in rows]).reshape(-1, 2)


def _make_nearest_search(rows, k):
    rows, sites = get_rows_with_sites(rows)

    @cache
    def find_nearest(site):
        distances_m = distances(site, sites)
        return [
            (rows[i].objectid, distances_m[i])
            for i in np.argsort(distances_m, kind="stable")[:k]
        ]

    return lambda geometry: find_nearest(site) if (site := site_of(geometry)) else []


@cache
def nearest_health_centre(tables):
    find_nearest = _make_nearest_search(tables.rows("health_centres"), 1)
    return [
        (home.objectid, *(find_nearest(home.geometry) or [(None, None)])[0])
        for home in tables.homes
    ]


def nearest_public_schools(tables):
    find_nearest = _make_nearest_search(
        (row for row in tables.rows("schools") if fold(row.regimen, True) == "PUBLICO"),
        3,
    )
    for home in tables.homes:
        yield from (
            (home.objectid, rank, *match)
            for rank, match in enumerate(find_nearest(home.geometry), 1)
            if match[1] <= 3000
        )


def services_within_walk(tables):
    layers = [
        get_rows_with_sites(tables.rows(layer))[1]
        for layer in ("health_centres", "schools", "social_centres")
    ]
    for site, homes in group_by(
        tables.homes, lambda home: site_of(home.geometry)
    ).items():
        counts = site and [
            int((distances(site, sites) <= 500).sum()) for sites in layers
        ]
        yield from (
            (home.objectid, *([*counts, all(counts)] if site else [None] * 4))
            for home in homes
        )


def home_distances(tables):
    return {
        home_id: distance
        for home_id, _, distance in nearest_health_centre(tables)
        if distance is not None
    }


def district_accessibility(tables):
    distance_by_home = home_distances(tables)
    homes_by_district = tables.by_district(tables.homes)
    for d in tables.districts:
        distances_m = [
            distance_by_home[home.objectid]
            for home in homes_by_district[d.code]
            if home.objectid in distance_by_home
        ]
        summary = (
            (
                fmean(distances_m),
                median(distances_m),
                max(distances_m),
                fmean(distance <= 500 for distance in distances_m),
            )
            if distances_m
            else [None] * 4
        )
        yield d.code, len(distances_m), *summary


def bed_catchment_access(tables):
    districts = [d for d in tables.districts if d.shape and d.population > 0]
    centroids = np.array([plane.centroid(tables.cover(d.code)) for d in districts])
    populations = np.array([d.population for d in districts])
    centre_counts, bed_rates = np.zeros(len(districts), int), np.zeros(len(districts))
    for row, site in zip(
        *get_rows_with_sites(
            row for row in tables.rows("health_centres") if (row.camas or 0) > 0
        )
    ):
        if (in_catchment := distances(site, centroids) <= 3000).any():
            centre_counts += in_catchment
            bed_rates += (
                in_catchment * 10000 * row.camas / populations[in_catchment].sum()
            )
    return [
        (d.code, d.population, *centroid, int(count), bed_rate)
        for d, centroid, count, bed_rate in zip(
            districts, centroids, centre_counts, bed_rates
        )
    ]


def site_new_health_centres(tables):
    _, centre_sites = get_rows_with_sites(tables.rows("health_centres"))
    homes_per_site = Counter(map(tuple, get_rows_with_sites(tables.homes)[1]))
    uncovered = {
        site: count
        for site, count in homes_per_site.items()
        if not (distances(site, centre_sites) <= 500).any()
    }
    sites = np.array(list(uncovered))
    home_counts = np.array(list(uncovered.values()), int)
    coverage = {
        row.objectid: np.flatnonzero(distances(candidate_site, sites) <= 500)
        for row, candidate_site in zip(
            *get_rows_with_sites(tables.rows("social_centres"))
        )
    }
    for step in range(1, 11):
        best_id = max(
            coverage,
            key=lambda centre_id: home_counts[coverage[centre_id]].sum(),
            default=None,
        )
        if best_id is None or not (
            newly_covered := int(home_counts[coverage[best_id]].sum())
        ):
            return
        home_counts[coverage[best_id]] = 0
        yield step, best_id, newly_covered, int(home_counts.sum())


def dbscan(ids_by_site, radius, least):
    """Yield each ID with its DBSCAN point type (core, border or noise) and cluster label."""
    sites = np.array(list(ids_by_site))
    ids = list(ids_by_site.values())
    adjacency = [
        np.flatnonzero(distances(site, sites) <= radius).tolist() for site in sites
    ]
    core_indices = [
        i
        for i, neighbours in enumerate(adjacency)
        if sum(len(ids[j]) for j in neighbours) >= least
    ]
    core_labels = {}
    for component in find_connected_components(core_indices, adjacency.__getitem__):
        core_labels |= dict.fromkeys(
            component, min(min(ids[member]) for member in component)
        )
    for i, neighbours in enumerate(adjacency):
        label = min(
            (core_labels[j] for j in neighbours if j in core_labels), default=None
        )
        yield from (
            (
                record_id,
                "core" if i in core_labels else "noise" if label is None else "border",
                label,
            )
            for record_id in ids[i]
        )


def housing_clusters(tables):
    homes_by_site = group_by(
        get_rows_with_sites(tables.homes)[0], lambda home: site_of(home.geometry)
    )
    return dbscan(
        {
            site: [home.objectid for home in homes]
            for site, homes in homes_by_site.items()
        },
        150,
        25,
    )


def duplicate_social_centres(tables):
    for name, rows in group_by(
        tables.rows("social_centres"), lambda row: fold(row.equipamien)
    ).items():
        sites = {row.objectid: name and site_of(row.geometry) for row in rows}
        adjacency = {
            a: [
                b
                for b in sites
                if sites[a] and sites[b] and distances(sites[a], sites[b]) <= 50
            ]
            for a in sites
        }
        for component in find_connected_components(sites, adjacency.get):
            yield from (
                (record_id, min(component), len(component)) for record_id in component
            )

"""Expected results for the change feed jobs, computed by replaying changes sequentially."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from tests.brute_force.base import fold, group_by, rate, site_of
from tests.brute_force.distances import get_rows_with_sites
from tests.brute_force.globe import distances


def valid_changes(tables):
    deduplicated = {
        row.change_id: row for row in tables.rows("housing_changes")
    }.values()
    valid = [
        c
        for c in deduplicated
        if None not in (c.objectid, c.changed_at)
        and c.op in ("insert", "update", "delete")
    ]
    return sorted(valid, key=lambda change: (change.changed_at, change.change_id))


def compute_housing_stock(tables, before=None):
    homes_by_id = {home.objectid: home for home in tables.homes}
    for change in valid_changes(tables):
        if before is None or change.changed_at < before:
            homes_by_id[change.objectid] = change
    return [
        home for home in homes_by_id.values() if getattr(home, "op", None) != "delete"
    ]


def merge_housing_changes(tables):
    for h in compute_housing_stock(tables):
        yield h.objectid, h.promotor_id, h.tipopromo, h.uso, h.direccion, h.geometry, getattr(
            h, "change_id", None
        )


def incremental_gold_housing(tables):
    snapshots = [
        tables.by_district(homes)
        for homes in (tables.homes, compute_housing_stock(tables))
    ]
    for d in tables.districts:
        old_ids, new_ids = (
            {home.objectid for home in snapshot[d.code]} for snapshot in snapshots
        )
        yield d.code, d.population, len(old_ids), len(new_ids - old_ids), len(
            old_ids - new_ids
        ), len(new_ids), rate(len(new_ids), d.population)


def housing_history(tables):
    events = {(home.objectid, None): home for home in tables.homes}
    events |= {
        (change.objectid, change.changed_at): change for change in valid_changes(tables)
    }
    for home_id, timeline in group_by(
        events.items(), lambda event: event[0][0]
    ).items():
        end_times = [changed_at for (_, changed_at), _ in timeline[1:]] + [None]
        versions = [
            (valid_from, valid_to, row)
            for ((_, valid_from), row), valid_to in zip(timeline, end_times)
            if getattr(row, "op", None) != "delete"
        ]
        for version, (valid_from, valid_to, row) in enumerate(versions, 1):
            yield home_id, version, getattr(
                row, "change_id", None
            ), valid_from, valid_to, row.tipopromo, row.uso, row.geometry


def monthly_housing_stock(tables):
    snapshots = [
        tables.by_district(
            compute_housing_stock(
                tables, datetime(2024 + n // 12, n % 12 + 1, 1, tzinfo=UTC)
            )
        )
        for n in range(13)
    ]
    for d in tables.districts:
        for month in range(1, 13):
            home_count = len(snapshots[month][d.code])
            yield d.code, date(2024, month, 1), home_count, home_count - len(
                snapshots[month - 1][d.code]
            ), rate(home_count, d.population)


def stream_district_activity(tables):
    for code, changes in tables.by_district(
        c for c in valid_changes(tables) if c.op != "delete"
    ).items():
        for day, rows in group_by(
            changes, lambda change: change.changed_at.date()
        ).items():
            late_count = sum(
                row.received_at - row.changed_at > timedelta(hours=24) for row in rows
            )
            yield code, day, sum(row.op == "insert" for row in rows), sum(
                row.op == "update" for row in rows
            ), late_count


def stream_housing_rates(tables):
    homes_by_district = tables.by_district(compute_housing_stock(tables))
    for d in tables.districts:
        usages = [fold(home.uso) for home in homes_by_district[d.code]]
        yield d.code, len(usages), usages.count("ALQUILER"), usages.count(
            "VENTA"
        ), rate(len(usages), d.population)


def stream_access_alerts(tables):
    _, centre_sites = get_rows_with_sites(tables.rows("health_centres"))
    for change in valid_changes(tables):
        if (
            change.op == "insert"
            and (site := site_of(change.geometry))
            and not (distances(site, centre_sites) <= 500).any()
        ):
            yield change.change_id, change.objectid, change.changed_at, *site

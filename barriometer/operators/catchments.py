"""Voronoi tessellation of grid cells by nearest site.

Voronoi regions are convex, so a convex piece lies in a site's region if all its corners do. Each cell starts as one
piece. While any corner is nearest to a site that the piece has not been compared with, the piece is clipped along
those sites' bisectors. Each piece is compared only with the few sites nearest its corners, regardless of site density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions import sphere
from barriometer.functions.sql import double, let
from barriometer.operators.joins import union_all
from barriometer.operators.proximity import NearestIndex
from barriometer.runtime import materialize, materialize_iteration

# Including each corner's second-nearest site saves an iteration or two.
_SITES_PER_CORNER = 2


def build_voronoi_cells(cells: DataFrame, sites: DataFrame, level: int) -> DataFrame:
    """Split the grid cells ``cx``, ``cy`` of side ``2 ** level`` degrees into one ``ring`` per nearest ``site_id``.

    Sites must have ``site_id``, ``lon`` and ``lat``. Distances are great-circle. Bisectors are approximated as straight
    lines within a cell, which introduces an error of centimetres in a one-kilometre cell.
    """
    side = double(2.0**level)
    unit_square = ((0, 0), (1, 0), (1, 1), (0, 1))
    corners = ", ".join(
        f"struct((cx + {dx}) * {side} AS x, (cy + {dy}) * {side} AS y)"
        for dx, dy in unit_square
    )
    pieces = cells.selectExpr(
        "cx",
        "cy",
        "CAST(NULL AS struct<id: bigint, lon: double, lat: double>) AS site",
        f"array({corners}) AS ring",
        "CAST(array() AS array<bigint>) AS compared",
    )
    targets = sites.selectExpr(
        "struct(site_id AS id, lon, lat) AS target_id", "lon", "lat"
    )
    index = NearestIndex.of(targets, _SITES_PER_CORNER)
    converged = []
    while True:
        pieces, n_pieces = materialize_iteration(
            pieces.selectExpr("*", "monotonically_increasing_id() AS piece")
        )
        if not n_pieces:
            return union_all([*converged, pieces]).selectExpr(
                "cx", "cy", "site.id AS site_id", "ring"
            )
        with_nearest_sites = materialize(
            pieces.join(_find_nearest_corner_sites(pieces, n_pieces, index), "piece")
        )
        has_converged = F.expr("size(array_except(winners, compared)) = 0")
        converged.append(
            with_nearest_sites.where(has_converged & F.col("site").isNotNull())
        )
        pieces = _clip_to_bisectors(with_nearest_sites.where(~has_converged))


def _find_nearest_corner_sites(
    pieces: DataFrame, n_pieces: int, index: NearestIndex
) -> DataFrame:
    """Find each piece's ``winners`` (ids of its corners' nearest sites) and ``rivals`` (nearest and second-nearest)."""
    corners = pieces.selectExpr("piece", "posexplode(ring) AS (corner, at)")
    queries = corners.selectExpr(
        "piece", "corner", "at.x AS lon", "least(90D, greatest(-90D, at.y)) AS lat"
    )
    return (
        index.search(
            queries, ["piece", "corner"], few_queries=n_pieces < index.grid.cells.rows
        )
        .groupBy("piece")
        .agg(
            F.expr("collect_set(if(position = 1, target_id.id, NULL)) AS winners"),
            F.expr("sort_array(collect_set(target_id)) AS rivals"),
        )
    )


def _clip_to_bisectors(pieces: DataFrame) -> DataFrame:
    """Clip each piece to the Voronoi regions of its current and candidate sites (Sutherland and Hodgman, 1974)."""
    to_other, to_own = (
        sphere.haversine("v.x", "v.y", f"{site}.lon", f"{site}.lat")
        for site in ("other", "own")
    )
    intersection = ", ".join(
        f"p.{axis} + (q.{axis} - p.{axis}) * p.lead / (p.lead - q.lead) AS {axis}"
        for axis in "xy"
    )
    clip_expr = let(
        {
            "_led": f"transform(outline, v -> struct(v.x, v.y, {to_other} - {to_own} AS lead))"
        },
        f"""flatten(zip_with(_led, slice(_led || _led, 2, size(_led)), (p, q) -> array_compact(array(
            if(p.lead >= 0, struct(p.x, p.y), NULL),
            if(signum(p.lead) * signum(q.lead) < 0, struct({intersection}), NULL)
        ))))""",
    )
    with_candidates = pieces.withColumn(
        "rivals", F.expr("array_compact(array_union(rivals, array(site)))")
    )
    clipped_pieces = with_candidates.selectExpr(
        "*", "explode(rivals) AS own"
    ).selectExpr(
        "cx",
        "cy",
        "own AS site",
        f"explode(array(aggregate(rivals, ring, (outline, other) -> {clip_expr}))) AS ring",
        "array_union(compared, rivals.id) AS compared",
    )
    return clipped_pieces.where("size(ring) >= 3")

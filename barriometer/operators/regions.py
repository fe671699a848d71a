"""Region growing: merge adjacent zones into regions of similar weight, each with at least one anchor.

A region needs merging while it is underweight or has no anchor. In each iteration, every such region (the source)
selects the neighbour (the destination) that gives the lightest, most compact result. A pseudorandom order sets the
merge direction, so chains of proposals do not collapse at once. A roughly constant fraction of the proposals is
merged each time, so the number of iterations is logarithmic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions import sphere
from barriometer.functions.sql import double
from barriometer.operators.graph import symmetrize_edges, connected_components
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.proximity import nearest
from barriometer.runtime import materialize_iteration, materialize_with_metrics

# Columns summed over a region's zones. Its centroid is the summed coordinates divided by the zone count.
_SUM_COLUMNS = ("weight", "anchors", "zones", "lon", "lat")
# Regions stop growing at this fraction of the target weight. On average, the last merge brings them near the target.
_MIN_WEIGHT_RATIO = 0.66
# After this many iterations, a full region's merge quota doubles each time, so one with many enclaves converges fast.
_STRICT_MERGE_STEPS = 8


def grow_regions(
    zones: DataFrame, borders: DataFrame, target_weight: float
) -> DataFrame:
    """Add ``region`` and ``detached`` to zones with ``node``, ``weight``, ``anchors``, ``lon`` and ``lat`` columns.

    Each region is contiguous and identified by its smallest node ID. An island that cannot form a valid region is
    then assigned to the nearest one, and its zones are flagged ``detached``. It remains separate if there is no such
    region or it has no coordinates.
    """
    initial_region = "struct(node, double(weight) AS weight, bigint(anchors) AS anchors, 1L AS zones, lon, lat) AS region"
    regions = Lookup.of(zones.selectExpr("node", initial_region))
    edges = symmetrize_edges(borders).toDF("from_node", "to_node")
    edges = lookup_join(
        edges, regions.select("node AS from_node", "region AS a"), ["from_node"]
    )
    edges = lookup_join(
        edges, regions.select("node AS to_node", "region AS b"), ["to_node"]
    ).select("a", "b")

    merge_edges = [borders.limit(0)]
    for iteration in count():
        edges, edge_count = materialize_iteration(
            edges.where(
                f"a.node != b.node AND {_needs_merge_sql('a', target_weight)}"
            ).distinct()
        )
        if not edge_count:
            break
        merges = Lookup.of(_merges(edges, target_weight, iteration))
        merge_edges.append(merges.table.selectExpr("node AS a", "region.node AS b"))
        for endpoint in "ab":
            edges = lookup_join(
                edges.selectExpr("*", f"{endpoint}.node"), merges, ["node"], "left"
            )
            edges = edges.withColumn(endpoint, F.coalesce("region", endpoint)).select(
                "a", "b"
            )
    labelled = zones.join(connected_components(union_all(merge_edges)), "node", "left")
    return _attach_islands(
        labelled.selectExpr(*zones.columns, "coalesce(component, node) AS region"),
        target_weight,
    )


def _needs_merge_sql(region: str, target_weight: float) -> str:
    return f"({region}.weight < {double(_MIN_WEIGHT_RATIO * target_weight)} OR {region}.anchors = 0)"


def _merges(edges: DataFrame, target_weight: float, iteration: int) -> DataFrame:
    """Map each ``node`` merged in this iteration to its new ``region``. A destination cannot also be a source.

    A destination accepts its lightest sources up to a quota (initially one), and more only while it stays within
    the target weight. Rejected sources retry in the next iteration.
    """
    centroid_coords = (
        f"({endpoint}.{axis} / {endpoint}.zones)"
        for endpoint in "ab"
        for axis in ("lon", "lat")
    )
    cost = f"sqrt({sphere.haversine(*centroid_coords)}) * pow(a.weight + b.weight + {double(target_weight / 10)}, 3)"
    best_neighbours = edges.groupBy("a").agg(
        F.expr(f"min_by(b, struct({cost}, b.node)) AS b")
    )
    proposals = best_neighbours.where(
        f"NOT {_needs_merge_sql('b', target_weight)} OR xxhash64({iteration}, a.node) > xxhash64({iteration}, b.node)"
    )
    window = "OVER (PARTITION BY b.node ORDER BY a.weight, a.node)"
    within_target = f"b.weight + sum(a.weight) {window} <= {double(target_weight)}"
    within_quota = (
        f"row_number() {window} <= {2 ** max(iteration - _STRICT_MERGE_STEPS, 0)}"
    )
    accepted = proposals.selectExpr(
        "a", "b", f"{within_target} OR {within_quota} AS is_admitted"
    ).where("is_admitted")
    roles = accepted.selectExpr(
        "inline(array(struct(b AS host, a AS guest), struct(a AS host, NULL AS guest)))"
    )
    sum_exprs = ", ".join(
        f"host.{name} + sum(guest.{name}) AS {name}" for name in _SUM_COLUMNS
    )
    destinations = roles.groupBy("host").agg(
        F.expr(f"struct(host.node, {sum_exprs}) AS region"),
        F.expr("count_if(guest IS NULL) = 0 AS stays"),
    )
    members = accepted.selectExpr(
        "b.node AS host_node", "explode(array(a.node, b.node)) AS node"
    ).distinct()
    return members.join(
        destinations.where("stays"), F.expr("host_node = host.node")
    ).select("node", "region")


def _attach_islands(zones: DataFrame, target_weight: float) -> DataFrame:
    region_totals = zones.groupBy("region").agg(
        F.expr("struct(sum(double(weight)) AS weight, sum(anchors) AS anchors) AS own")
    )
    flagged, metrics = materialize_with_metrics(
        lookup_join(zones, region_totals, ["region"]).selectExpr(
            *zones.columns, f"{_needs_merge_sql('own', target_weight)} AS is_island"
        ),
        placed_islands="count_if(is_island AND lon IS NOT NULL)",
    )
    if not metrics["placed_islands"]:
        return flagged.selectExpr(*zones.columns, "false AS detached")
    mainland_zones = flagged.where("NOT is_island").selectExpr(
        "region AS target_id", "lon", "lat"
    )
    nearest_regions = nearest(
        flagged.where("is_island"), mainland_zones, ["node", "region"]
    )
    destinations = nearest_regions.groupBy("region").agg(
        F.expr("min_by(target_id, struct(distance_m, target_id)) AS host")
    )
    attached = lookup_join(flagged, destinations, ["region"], "left").withColumn(
        "region", F.coalesce("host", "region")
    )
    return attached.selectExpr(*zones.columns, "host IS NOT NULL AS detached")

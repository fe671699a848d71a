"""Exact distance searches for cases where a grid index performs poorly: very sparse or very dense areas.

Sites are sorted along a space-filling curve and packed into an R-tree: consecutive sites share a bounding box,
consecutive boxes share a parent box, and so on (Kamel and Faloutsos, "On packing R-trees", 1993). A search runs
one equi-join per level, expanding each box into its children and pruning those that cannot contain a match. The
fan-out is fixed, so the join keys are not skewed regardless of how the sites are distributed.

Positions are stored as vectors (see :func:`barriometer.functions.sphere.half_unit_vector`), so distance
predicates need no trigonometry.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions import sphere
from barriometer.functions.sql import double
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.operators.ranking import with_row_number
from barriometer.runtime import materialize, shuffle_partitions

_MAX_FAN_OUT = 20
# Bounds are padded by far more than the rounding error of a position: about 10 micrometres on the ground.
_PADDING = double(1e-12)
# Spark does not reuse a partitioning on double columns for grouping, so partition by a hash of the coordinates.
SITE_KEY = ("_site", "lon", "lat")
_SITE_COLUMNS = (*SITE_KEY, "_x", "_y", "_z")


def unit_vector_columns(
    prefix: str, lon: str = "lon", lat: str = "lat"
) -> dict[str, str]:
    """Return SQL for a position's vector components, keyed by ``PREFIXx``, ``PREFIXy`` and ``PREFIXz``."""
    return {
        prefix + axis: value
        for axis, value in sphere.half_unit_vector(lon, lat).items()
    }


def bbox_aggregates(lon: str, lat: str) -> list[Column]:
    """Return aggregate expressions for the bounding box (``low_x`` ... ``high_z``) of a group of positions."""
    return [
        F.expr(f"{agg_func}({value}) {sign} {_PADDING} AS {name}")
        for prefix, agg_func, sign in (("low_", "min", "-"), ("high_", "max", "+"))
        for name, value in unit_vector_columns(prefix, lon, lat).items()
    ]


def squared_length(component: str) -> str:
    """Return SQL for the sum of squares of the ``component`` template, with ``{0}`` replaced by x, y and z."""
    return (
        "("
        + " + ".join(f"{component} * {component}".format(axis) for axis in "xyz")
        + ")"
    )


SQUARED_DISTANCE_TO_TARGET = squared_length("(_{0} - _target_{0})")
_MIN_SQUARED_DISTANCE_TO_BOX = squared_length(
    "greatest(low_{0} - _{0}, _{0} - high_{0}, 0D)"
)
_MAX_SQUARED_DISTANCE_TO_BOX = squared_length(
    "greatest(_{0} - low_{0}, high_{0} - _{0})"
)


@dataclass(frozen=True)
class SiteTree:
    """A packed R-tree over target sites, with its bounding box levels ordered top-down."""

    levels: tuple[Lookup, ...]
    targets: Lookup
    measures: Mapping[str, str]

    @classmethod
    def of(
        cls, targets: DataFrame, num_targets: int, measures: Mapping[str, str]
    ) -> SiteTree:
        """Build the tree from ``targets``, which need ``target_lon``, ``target_lat`` and the ``_target_`` vector.

        ``measures`` maps each measure column to the aggregate function precomputed for every box.
        """
        depth = max(2, math.ceil(math.log(max(num_targets, 1), _MAX_FAN_OUT)))
        fan_out = max(2, math.ceil(num_targets ** (1 / depth)) + 1)
        z_order = F.expr(sphere.z_order("target_lon", "target_lat"))
        ordered = with_row_number(
            targets, [z_order, "target_lon", "target_lat"], name="_position"
        )
        leaves = Lookup.of(
            ordered.selectExpr(
                "* EXCEPT (_position)", f"(_position - 1) DIV {fan_out} AS _parent"
            )
        )
        spans = [fan_out**height for height in reversed(range(depth - 1))]
        boxes = Lookup.of(
            leaves.table.selectExpr(
                "*",
                f"explode(array({', '.join(f'{span}L' for span in spans)})) AS _span",
            )
            .groupBy("_span", F.expr("_parent DIV _span AS _box"))
            .agg(
                *bbox_aggregates("target_lon", "target_lat"),
                *(
                    F.expr(f"first({name}) AS {name}")
                    for name in unit_vector_columns("_target_")
                ),
                *(
                    F.expr(f"{agg_func}({name}) AS {name}")
                    for name, agg_func in measures.items()
                ),
            )
            .selectExpr("*", f"_box DIV {fan_out} AS _parent")
        )
        levels = []
        for span in spans:
            num_rows = math.ceil(leaves.rows / (span * fan_out))
            level = boxes.table.where(f"_span = {span}").drop("_span")
            levels.append(
                Lookup(
                    level,
                    num_rows,
                    num_rows * math.ceil(boxes.bytes / max(boxes.rows, 1)),
                )
            )
        return cls(tuple(levels), leaves, measures)

    def nearest_candidates(
        self, sites: DataFrame, k: int, max_haversine: str
    ) -> DataFrame:
        """Return a superset of the ``k`` nearest targets within ``max_haversine`` of each of the distinct ``sites``.

        Each box stores one sample target, so the distance to the k-th nearest sample is an upper bound for pruning.
        """
        kth_sample_sql = f"""nth_value(_sample, {k}) OVER (PARTITION BY {", ".join(SITE_KEY)} ORDER BY _sample
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

        def expand_frontier(frontier: DataFrame, level: Lookup) -> DataFrame:
            candidates = lookup_join(
                frontier,
                level,
                ["_parent"],
                where=f"{_MIN_SQUARED_DISTANCE_TO_BOX} <= _bound",
            )
            distances = candidates.selectExpr(
                *_SITE_COLUMNS,
                "_bound",
                "_box",
                f"{_MIN_SQUARED_DISTANCE_TO_BOX} AS _gap",
                f"{SQUARED_DISTANCE_TO_TARGET} AS _sample",
            )
            bounded = distances.withColumn(
                "_bound",
                F.expr(f"least(_bound, pow(sqrt({kth_sample_sql}) + {_PADDING}, 2))"),
            )
            return bounded.where("_gap <= _bound").selectExpr(
                *_SITE_COLUMNS, "_bound", "_box AS _parent"
            )

        frontier = self._descend(sites, [f"{max_haversine} AS _bound"], expand_frontier)
        return lookup_join(
            frontier,
            self.targets,
            ["_parent"],
            where=f"{SQUARED_DISTANCE_TO_TARGET} <= _bound",
        )

    def aggregate_within(self, sites: DataFrame, max_haversine: str) -> DataFrame:
        """Aggregate the measures of the targets within ``max_haversine`` of each of the distinct ``sites``.

        A box entirely within the radius contributes its precomputed aggregates; its ``_parent`` is set to null so
        it passes through the remaining joins. Only targets near the search boundary are checked individually.
        """
        partial_cols = {name: f"_settled_{i}" for i, name in enumerate(self.measures)}

        def expand_frontier(frontier: DataFrame, level: Lookup) -> DataFrame:
            candidates = lookup_join(
                frontier,
                level,
                ["_parent"],
                "left",
                f"{_MIN_SQUARED_DISTANCE_TO_BOX} <= {max_haversine}",
            )
            next_frontier = candidates.selectExpr(
                "*", f"{_MAX_SQUARED_DISTANCE_TO_BOX} <= {max_haversine} AS _whole"
            ).selectExpr(
                *_SITE_COLUMNS,
                "if(_whole, NULL, _box) AS _parent",
                *(
                    f"if(_whole, {name}, {partial_col}) AS {partial_col}"
                    for name, partial_col in partial_cols.items()
                ),
            )
            # coalesce breaks whole-stage codegen without a shuffle; one method for all levels is too large to compile.
            return (
                next_frontier.coalesce(shuffle_partitions(sites.sparkSession))
                if level.fits_broadcast
                else next_frontier
            )

        dtypes = dict(self.targets.table.dtypes)
        frontier = self._descend(
            sites,
            [
                f"CAST(NULL AS {dtypes[name]}) AS {partial_col}"
                for name, partial_col in partial_cols.items()
            ],
            expand_frontier,
        )
        matches = lookup_join(
            frontier,
            self.targets,
            ["_parent"],
            "left",
            f"{SQUARED_DISTANCE_TO_TARGET} <= {max_haversine}",
        )
        totals = matches.groupBy(*SITE_KEY).agg(
            *(
                F.expr(
                    f"{self.measures[name]}(coalesce({name}, {partial_col})) AS {name}"
                )
                for name, partial_col in partial_cols.items()
            )
        )
        return totals.drop("_site")

    def _descend(
        self,
        sites: DataFrame,
        initial_state: list[str],
        expand_frontier: Callable[[DataFrame, Lookup], DataFrame],
    ) -> DataFrame:
        """Traverse from the root (box 0) to the leaf boxes for each site. Broadcast levels run in a single stage."""
        initial_fields = ", ".join(
            [
                *(
                    f"{value} AS {name}"
                    for name, value in unit_vector_columns("_").items()
                ),
                *initial_state,
                "0L AS _parent",
            ]
        )
        partitioned_sites = sites.selectExpr(
            "*", "hash(lon, lat) AS _site"
        ).repartition(shuffle_partitions(sites.sparkSession), "_site")
        frontier = partitioned_sites.selectExpr(
            *SITE_KEY, f"inline(array(struct({initial_fields})))"
        )
        for level, next_level in zip(self.levels, [*self.levels[1:], self.targets]):
            frontier = expand_frontier(frontier, level)
            if not next_level.fits_broadcast:
                frontier = materialize(frontier)
        return frontier

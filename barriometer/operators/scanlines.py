"""Fast approximate point-in-polygon counts that snap each point to the nearest scanline, within a given tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sql import double
from barriometer.operators.joins import lookup_join
from barriometer.operators.shapes import Shapes

# For the join, scanline intervals are bucketed into grid columns 2 ** _COLUMN_LEVELS cells wide on their zone's grid.
_COLUMN_LEVELS = 4


def count_on_scanlines(
    points: DataFrame, shapes: Shapes, tolerance: float
) -> DataFrame:
    """Count ``points`` (``lon``, ``lat``) per zone, after snapping each latitude by less than ``tolerance``.

    Each zone's scanline intervals are computed once, so a point needs only an equi-join and two comparisons,
    with no edge tests.
    """
    spacing = double(1.99 * tolerance)
    scanlines_expr = (
        f"explode(sequence(ceil(y1 / {spacing}), ceil(y2 / {spacing}) - 1)) AS line"
    )
    edge_fraction = f"least(1D, greatest(0D, (line * {spacing} - y1) / (y2 - y1)))"
    scanline_window = (
        f"OVER (PARTITION BY {', '.join(shapes.keys)}, line ORDER BY west)"
    )
    intervals = (
        shapes.edges()
        .where(f"ceil(y1 / {spacing}) < ceil(y2 / {spacing})")
        .selectExpr("*", scanlines_expr)
        .selectExpr(
            *shapes.keys,
            "level",
            "line",
            "w",
            f"x1 + {edge_fraction} * (x2 - x1) AS west",
        )
        .selectExpr(
            "*",
            f"-sum(w) {scanline_window} AS cover",
            f"lead(west) {scanline_window} AS east",
        )
        .where("cover > 0 AND west < east")
        .selectExpr(
            "* EXCEPT (w, cover)",
            f"explode(sequence({_column_index_sql('west')}, {_column_index_sql('east')})) AS column",
        )
    )

    def add_scanline_keys(df: DataFrame) -> DataFrame:
        with_levels = df.selectExpr(
            "*", f"explode(array({', '.join(map(str, shapes.levels))})) AS level"
        )
        return with_levels.selectExpr(
            "*",
            f"floor(lat / {spacing} + 0.5D) AS line",
            f"{_column_index_sql('lon')} AS column",
        )

    in_interval = "west <= lon AND lon < east"
    matched = lookup_join(
        points,
        intervals,
        ["level", "line", "column"],
        where=in_interval,
        add_keys=add_scanline_keys,
    )
    return matched.groupBy(*shapes.keys).agg(F.expr("count(1) AS points"))


def _column_index_sql(x: str) -> str:
    return f"floor({x} / pow(2, level + {_COLUMN_LEVELS}))"

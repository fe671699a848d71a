"""Row numbers, running totals and ranks over groups of any size.

A window function processes each group in one task, and a global ranking in a single task. These operators
range-partition the rows first, so a large group spans many partitions, then carry values across their boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.runtime import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should have no ties."""
    return with_running_totals(df, order_by, partition_by, {name: "1L"})


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str],
    totals: Mapping[str, str],
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each expression in ``totals``.

    Each expression in ``following`` adds its value from the group's next row (``lead``) and must never be null.
    """
    following = following or {}
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = materialize(
        df.repartitionByRange(*partition_by, *order_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
        .selectExpr("*", f"struct({', '.join(partition_by) or 0}) AS _group")
    )
    partition_stats = partitioned.groupBy("_group", "_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()),
        *(
            F.expr(f"min_by({expr}, _row) AS {name}")
            for name, expr in following.items()
        ),
    )
    group_window = "PARTITION BY _group ORDER BY _range"
    boundary_values = partition_stats.selectExpr(
        "_group",
        "_range",
        "count(1) OVER (PARTITION BY _group) AS _parts",
        *(
            f"sum({name}) OVER ({group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}"
            for name in totals
        ),
        *(f"lead({name}) OVER ({group_window}) AS {name}" for name in following),
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    split_groups = F.broadcast(boundary_values.where("_parts > 1").drop("_parts"))
    local_window = "PARTITION BY _range, _group ORDER BY _row"
    column_exprs = {
        **{
            name: f"coalesce({name}, 0) + sum({expr}) OVER ({local_window} ROWS UNBOUNDED PRECEDING)"
            for name, expr in totals.items()
        },
        **{
            name: f"coalesce(lead({expr}) OVER ({local_window}), {name})"
            for name, expr in following.items()
        },
    }
    joined = partitioned.join(split_groups, ["_group", "_range"], "left")
    return joined.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).drop("_group", "_range", "_row")


def value_ranks(
    df: DataFrame, value_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """For each group and distinct value, count the rows with an equal (``ties``) or lower (``below``) value."""
    value_counts = df.groupBy(*partition_by, value_column).agg(
        F.expr("count(1) AS ties")
    )
    ranked = with_running_totals(
        value_counts, [value_column], partition_by, {"below": "ties"}
    )
    return ranked.withColumn("below", F.expr("below - ties"))


def top_n_per_group(
    df: DataFrame,
    order_by: str,
    partition_by: Sequence[str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group with row numbers. Spark limits each group before the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS {name}"
    return (
        df.selectExpr("*", row_number_expr)
        .where(f"{name} <= {limit}")
        .withColumn(name, F.expr(f"bigint({name})"))
    )

"""Greedy maximum coverage: select the sites that cover the most demand within a radius."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barriometer.operators.proximity import RadiusIndex, aggregate_within
from barriometer.runtime import materialize, materialize_with_metrics

_BITS_PER_MASK = 62


def greedy_cover(
    demand: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    max_sites: int,
    shortlist: int = 4 * _BITS_PER_MASK,
) -> DataFrame:
    """Select up to ``max_sites`` candidates, each time maximizing the uncovered ``weight`` within ``radius_m``.

    Returns each ``step`` with the selected ``id`` (lowest on ties), the weight ``gained`` and the weight ``left``.

    Each pass computes every candidate's marginal gain and shortlists the best. Demand is then aggregated by the set
    of shortlisted candidates covering it; n circles form fewer than n^2 such groups, so the result is small regardless
    of demand size. Gains never increase, so selections from the shortlist are exact as long as they beat the best
    gain outside it. Once they do not, a new pass starts.
    """
    candidates = materialize(
        candidates.groupBy("lon", "lat").agg(F.min("id").alias("id"))
    )
    demand, totals = materialize_with_metrics(
        demand.select("lon", "lat", "weight"), weight="coalesce(sum(weight), 0)"
    )
    steps, remaining_weight = [], totals["weight"]
    while remaining_weight and len(steps) < max_sites:
        gains = RadiusIndex.of(
            demand, radius_m, {"weight": "sum"}, few_queries=True
        ).aggregate(candidates)
        best = (
            gains.where("weight > 0")
            .orderBy(F.desc("weight"), "id")
            .take(shortlist + 1)
        )
        if not best:
            break
        with_masks, mask_cols = _with_coverage_masks(demand, best[:shortlist], radius_m)
        weight_by_mask = {
            sum(
                (row[col] or 0) << _BITS_PER_MASK * i for i, col in enumerate(mask_cols)
            ): row["weight"]
            for row in with_masks.groupBy(*mask_cols)
            .agg(F.sum("weight").alias("weight"))
            .collect()
        }
        covered_exprs = []
        for idx, gain in _select_greedily(
            weight_by_mask, best[:shortlist], best[shortlist:], max_sites - len(steps)
        ):
            remaining_weight -= gain
            steps.append((len(steps) + 1, best[idx]["id"], gain, remaining_weight))
            covered_exprs.append(
                f"bit_get(coalesce({mask_cols[idx // _BITS_PER_MASK]}, 0), {idx % _BITS_PER_MASK}) = 1"
            )
        if remaining_weight and len(steps) < max_sites:
            demand = materialize(
                with_masks.where(f"NOT ({' OR '.join(covered_exprs)})").drop(*mask_cols)
            )
    return demand.sparkSession.createDataFrame(
        steps, "step bigint, id bigint, gained bigint, left bigint"
    )


def _with_coverage_masks(
    demand: DataFrame, shortlisted: list[Row], radius_m: float
) -> tuple[DataFrame, list[str]]:
    """Return ``demand`` with bitmasks of the shortlisted candidates covering each row, and the mask column names."""
    mask_cols = [
        f"_bits_{start}" for start in range(0, len(shortlisted), _BITS_PER_MASK)
    ]
    mask_rows = [
        (
            row["lon"],
            row["lat"],
            *(
                (idx // _BITS_PER_MASK == i) << idx % _BITS_PER_MASK
                for i in range(len(mask_cols))
            ),
        )
        for idx, row in enumerate(shortlisted)
    ]
    schema = ", ".join(
        ["lon double", "lat double", *(f"{col} bigint" for col in mask_cols)]
    )
    targets = demand.sparkSession.createDataFrame(mask_rows, schema)
    return (
        aggregate_within(demand, targets, radius_m, dict.fromkeys(mask_cols, "sum")),
        mask_cols,
    )


def _select_greedily(
    weight_by_mask: dict[int, int],
    shortlisted: list[Row],
    excluded: list[Row],
    max_sites: int,
) -> Iterator[tuple[int, int]]:
    """Yield greedy selections as (shortlist index, gain) while no ``excluded`` candidate could be better."""
    threshold = max(((row["weight"], -row["id"]) for row in excluded), default=(0, 0))
    indexes_by_mask = {
        mask: [idx for idx in range(mask.bit_length()) if mask >> idx & 1]
        for mask in weight_by_mask
        if mask
    }
    for _ in range(max_sites):
        gains = Counter()
        for mask, indexes in indexes_by_mask.items():
            gains.update(dict.fromkeys(indexes, weight_by_mask[mask]))
        scores = [((gain, -shortlisted[idx]["id"]), idx) for idx, gain in gains.items()]
        if not scores or max(scores)[0] < threshold:
            return
        idx = max(scores)[1]
        yield idx, gains[idx]
        indexes_by_mask = {
            mask: indexes
            for mask, indexes in indexes_by_mask.items()
            if not mask >> idx & 1
        }

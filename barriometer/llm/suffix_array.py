"""Suffix sorting over many strings with the difference-cover algorithm DC3 (Kärkkäinen and Sanders, 2003).

Each level sorts and ranks the triples at positions 1 and 2 modulo 3, ranks their suffixes by recursing on the triple
ranks, and merges in the suffixes at positions 0 modulo 3. Every sort includes the position in its range-partitioning
key, so equal triples can span multiple tasks. Symbols keep their original position at every level; only the *stride*
between consecutive symbols is multiplied by three.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.llm.kernels.arrays import sizes_to_offsets
from barriometer.llm.tables import columns, materialize

# Marks positions past the end of a string, and sorts before every symbol.
_END_SENTINEL = f"{-(1 << 63)}L"
_TRIPLE_COLUMNS = ["symbol", "symbol1", "symbol2"]


def with_suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Add a ``rank`` that orders suffixes by at least their first ``depth`` symbols.

    Each row holds the ``symbol`` at position ``pos`` of string ``row``, all 64-bit integers. Other columns are
    preserved. A missing position terminates the preceding suffixes. Suffixes that are equal up to ``depth`` get
    adjacent ranks, in unspecified order.
    """
    return _with_ranks(
        symbols, _rank_terms(symbols.select("row", "pos", "symbol"), 1, depth)
    )


def _rank_terms(symbols: DataFrame, stride: int, depth: int) -> DataFrame:
    """Return one or two terms per suffix that sum to its zero-based rank."""
    triples = symbols.selectExpr("*", *_lead_expressions("symbol", stride))
    if depth <= 3:
        return _running_counts(triples, _TRIPLE_COLUMNS, {"rank": "true"})
    sample_symbols = _rank_triples(triples.where(f"pos div {stride} % 3 != 0"))
    sample_terms = _rank_terms(sample_symbols, 3 * stride, -(-depth // 3))
    return _merge_suffixes(_with_ranks(symbols, sample_terms), stride)


def _with_ranks(symbols: DataFrame, terms: DataFrame) -> DataFrame:
    """Attach the summed rank terms to the symbols in one shuffle on ``row``, which later window functions reuse."""
    passthrough_aggs = (
        F.max(name).alias(name)
        for name in symbols.columns
        if name not in ("row", "pos")
    )
    combined = symbols.unionByName(terms, allowMissingColumns=True).repartition("row")
    return combined.groupBy("row", "pos").agg(
        *passthrough_aggs, F.sum("rank").alias("rank")
    )


def _lead_expressions(column: str, stride: int) -> list[str]:
    """Return SQL expressions for the column's values one and two symbols ahead."""
    window_spec = f"OVER (PARTITION BY row ORDER BY pos % {stride}, pos)"
    return [
        f"if(lead(pos, {step}) {window_spec} = pos + {step * stride}, lead({column}, {step}) {window_spec}, {_END_SENTINEL})"
        f" AS {column}{step}"
        for step in (1, 2)
    ]


def _merge_suffixes(ranked: DataFrame, stride: int) -> DataFrame:
    """Merge the non-sample suffixes with the ranked sample suffixes.

    A non-sample suffix is compared with a residue-1 suffix by one symbol and a sample rank, and with a residue-2 suffix
    by two symbols and a sample rank. It is therefore emitted once per ``side``, and each suffix counts the suffixes
    of the other group (sample or non-sample) that sort before it.
    """
    lead_exprs = [
        *_lead_expressions("symbol", stride),
        *_lead_expressions("rank", stride),
    ]
    entries = (
        ranked.selectExpr("*", f"pos div {stride} % 3 AS residue", *lead_exprs)
        .selectExpr(
            "*", "explode(if(residue = 0, array(1L, 2L), array(residue))) AS side"
        )
        .selectExpr(
            "*",
            "if(side = 1, rank1, symbol1) AS second",
            "if(side = 1, 0, rank2) AS third",
        )
    )
    conditions = {
        "rest1": "residue = 0 AND side = 1",
        "rest2": "residue = 0 AND side = 2",
        "sample1": "residue = 1",
        "sample2": "residue = 2",
    }
    counts = _running_counts(
        entries,
        ["symbol", "side", "second", "third"],
        conditions,
        ["residue", "side", "rank"],
    )
    term_expr = """CASE WHEN residue = 1 THEN rank + rest1 WHEN residue = 2 THEN rank + rest2
                   WHEN side = 1 THEN rest1 + sample1 ELSE sample2 END"""
    return counts.selectExpr("row", "pos", f"{term_expr} AS rank")


def _running_counts(
    df: DataFrame,
    order_by: Sequence[str],
    conditions: Mapping[str, str],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """For each row and each of ``conditions``, count the matching rows that precede it in the global sort order."""

    def add_local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(conditions, 0)
        for batch in batches:
            for name in conditions:
                counts = running_totals[name] + sizes_to_offsets(
                    np.asarray(batch[f"is_{name}"])
                )
                batch, running_totals[name] = (
                    batch.append_column(name, pa.array(counts[:-1])),
                    counts[-1],
                )
            yield batch

    projected = df.select(*dict.fromkeys(["row", "pos", *order_by, *passthrough]))
    flags = (f"{condition} AS is_{name}" for name, condition in conditions.items())
    ranges = _materialize_ranges(
        _sort_by_range(projected, order_by).selectExpr(
            "row", "pos", *passthrough, *flags
        ),
        add_local_counts,
        conditions,
    )
    totals = _collect_range_stats(
        ranges, *(f"count_if(is_{name}) AS {name}" for name in conditions)
    )
    offsets = {
        name: sizes_to_offsets(totals[name].to_numpy())[:-1] for name in conditions
    }
    return _apply_range_offsets(ranges, totals["part"], offsets).select(
        "row", "pos", *passthrough, *conditions
    )


def _rank_triples(triples: DataFrame) -> DataFrame:
    """Return each triple's dense rank as the ``symbol`` for the next recursion level."""

    def add_local_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_triple, prev_rank = None, 0
        for batch in batches:
            values = np.array([batch[column].to_numpy() for column in _TRIPLE_COLUMNS])
            is_new = np.diff(
                values, prepend=values[:, :1] if prev_triple is None else prev_triple
            ).any(axis=0)
            ranks = prev_rank + np.cumsum(is_new)
            prev_triple, prev_rank = values[:, -1:], ranks[-1]
            yield batch.append_column("name", pa.array(ranks))

    ranges = _materialize_ranges(
        _sort_by_range(triples, _TRIPLE_COLUMNS), add_local_ranks, ["name"]
    )
    triple = f"struct({', '.join(_TRIPLE_COLUMNS)})"
    stats = _collect_range_stats(
        ranges,
        f"min({triple}) AS first",
        f"max({triple}) AS last",
        "max(name) + 1 AS names",
    )
    first_triples = stats["first"].to_pylist()
    last_triples = stats["last"].to_pylist()
    overlaps_next = np.array(
        [
            last == first
            for last, first in zip(last_triples, [*first_triples[1:], None])
        ],
        bool,
    )
    offsets = sizes_to_offsets(stats["names"].to_numpy() - overlaps_next)[:-1]
    return _apply_range_offsets(ranges, stats["part"], {"name": offsets}).selectExpr(
        "row", "pos", "name AS symbol"
    )


def _sort_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by, "row", "pos").sortWithinPartitions(
        *order_by, "row", "pos"
    )


def _materialize_ranges(
    sorted_df: DataFrame, number_rows: Callable, new_columns: Sequence[str]
) -> DataFrame:
    """Number the rows in each range partition (``part``). Bounds are sampled, so materialize to keep them stable."""
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in sorted_df.dtypes),
            *(f"{name} bigint" for name in new_columns),
        ]
    )
    return materialize(
        sorted_df.mapInArrow(number_rows, schema).withColumn(
            "part", F.spark_partition_id()
        )
    )


def _collect_range_stats(ranges: DataFrame, *aggregates: str) -> pa.Table:
    """Collect one row of aggregates per range partition to the driver."""
    return ranges.groupBy("part").agg(*columns(*aggregates)).toArrow().sort_by("part")


def _apply_range_offsets(
    ranges: DataFrame, partition_ids: pa.ChunkedArray, offsets: Mapping[str, np.ndarray]
) -> DataFrame:
    """Convert partition-local counts or ranks to global ones by adding each partition's offset."""
    offset_table = pa.table(
        {
            "part": partition_ids,
            **{f"{name}_shift": values for name, values in offsets.items()},
        }
    )
    joined = ranges.join(
        F.broadcast(ranges.sparkSession.createDataFrame(offset_table)), "part"
    )
    return joined.withColumns(
        {name: F.col(name) + F.col(f"{name}_shift") for name in offsets}
    )

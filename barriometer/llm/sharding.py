"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a uniform hash of the document id and the
child's name, and the highest score is selected (the straw buckets of Weil et al., "CRUSH", 2006). A child is selected
in proportion to its weight, and its score is independent of its siblings. Changing weights therefore never moves a
document between two subtrees whose weights are unchanged.

A *closed* shard keeps its weight in the tree but receives no documents. They go to the open shard with the smallest gap
to the top score, summed over all levels. Scores are exponentially distributed and thus memoryless, so open shards still
fill in proportion to their weights, and opening or closing a shard moves no documents between the others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sql import double, let, text
from barriometer.operators.ranking import with_row_number
from barriometer.sources.parquet import write_table

_LEVELS = ("region", "rack", "number")
_UNIFORM_HASH = f"(shiftrightunsigned(xxhash64(bigint(doc_id), _child.name), 11) + 0.5D) / {double(2**53)}"
# A node's children, each with its path's cumulative ``margin``: 0 if it scored highest at every level, else negative.
_RENDEZVOUS_CHOICE = let(
    {
        "_draws": f"transform(_node.below, _child -> ln({_UNIFORM_HASH}) / _child.weight)",
        "_highest": "array_max(_draws)",
    },
    """zip_with(_node.below, _draws, (_child, _draw) -> struct(
        _node.margin + (_draw - _highest) AS margin,
        _child.any_open AS any_open,
        _child.all_open AS all_open,
        _child.below AS below
    ))""",
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum of its shard weights, including closed shards."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    is_open: bool = True


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order.

    The last region is padded with closed shards, so adding a shard only ever moves documents into the new shard.
    """
    padded_count = num_shards + -num_shards % (shards_per_rack * racks_per_region)
    racks = [number // shards_per_rack for number in range(padded_count)]
    return [
        Shard(
            f"region-{rack // racks_per_region}",
            f"rack-{rack}",
            number,
            is_open=number < num_shards,
        )
        for number, rack in enumerate(racks)
    ]


def shard_number(tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``doc_id``. Equal ids map to the same shard, and null is treated as a regular id."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must differ.")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("Weights must be finite and not negative.")
    weighted_shards = [shard for shard in tree if shard.weight]
    if not any(shard.is_open for shard in weighted_shards):
        raise ValueError("One shard must be open and have a positive weight.")
    bindings = {
        "_level0": f"array(struct(0D AS margin, {_child_nodes_sql(weighted_shards, 0)} AS below))"
    }
    for level in range(len(_LEVELS)):
        # Prune nodes that score below a fully open subtree, as they can never be selected. With no closed shards,
        # only the top-scoring child is visited.
        candidates = f"_reached{level}"
        cutoff = f"_bar{level}"
        bindings[candidates] = (
            f"flatten(transform(_level{level}, _node -> {_RENDEZVOUS_CHOICE}))"
        )
        bindings[cutoff] = (
            f"coalesce(array_max(filter({candidates}, _node -> _node.all_open).margin), double('-inf'))"
        )
        bindings[f"_level{level + 1}"] = (
            f"filter({candidates}, _node -> _node.any_open AND _node.margin >= {cutoff})"
        )
    return F.expr(let(bindings, f"array_max(_level{len(_LEVELS)}).below"))


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard ordered by ``doc_id``, nulls first.

    Duplicate ids get consecutive slots, and existing columns with these two names are overwritten. Row numbering is
    range-partitioned, so neither a shard nor the rows for one id need to fit in a single task.
    """
    sharded = docs.select(
        shard_number(tree).alias("shard"),
        "doc_id",
        F.monotonically_increasing_id().alias("arrival"),
        F.struct("*").alias("row"),
    )
    numbered = with_row_number(sharded, ["doc_id", "arrival"], ["shard"])
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, tree: Sequence[Shard], table: str) -> None:
    """Write a table partitioned by shard, with rows sorted by ``doc_id`` across each shard's files."""
    sharded = docs.withColumn("shard", shard_number(tree))
    repartitioned = sharded.repartitionByRange(
        "shard", "doc_id", F.spark_partition_id()
    )
    write_table(
        repartitioned.sortWithinPartitions("shard", "doc_id"),
        table,
        partition_by=["shard"],
    )


def _child_nodes_sql(shards: Sequence[Shard], level: int) -> str:
    """Build SQL for these shards' tree nodes at ``level``, each with its name, weight, open flags and children."""
    if level == len(_LEVELS):
        return str(shards[0].number)
    subtrees = defaultdict(list)
    for shard in shards:
        subtrees[f"{level}/{getattr(shard, _LEVELS[level])}"].append(shard)
    nodes = (
        f"struct({text(name)} AS name, {double(math.fsum(shard.weight for shard in leaves))} AS weight, "
        f"{any(shard.is_open for shard in leaves)} AS any_open, {all(shard.is_open for shard in leaves)} AS all_open, "
        f"{_child_nodes_sql(leaves, level + 1)} AS below)"
        for name, leaves in sorted(subtrees.items())
    )
    return f"array({', '.join(nodes)})"

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from barriometer.llm.queries import shard_placement
from barriometer.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_number,
    write_shards,
)
from barriometer.sources.versions import resolve_table_path
from tests.llm.corpus import make_edge_case_rows, sort_rows, table


def collect_shard_assignments(spark, *trees):
    ids_df = spark.range(24_000).withColumnRenamed("id", "doc_id")
    return ids_df.select(
        *(shard_number(tree).alias(f"tree{i}") for i, tree in enumerate(trees))
    ).collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        replace(shard, weight=shard.number % 3)
        for shard in build_uniform_tree(12)
        if shard.is_open
    ]
    sizes = Counter(shard for (shard,) in collect_shard_assignments(spark, tree))
    assert [sizes[shard.number] for shard in tree] == pytest.approx(
        [2000 * shard.weight for shard in tree], rel=0.08
    )


@pytest.mark.parametrize("shards", [1, 12, 23, 24, 25])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    assignments = collect_shard_assignments(
        spark, build_uniform_tree(shards), build_uniform_tree(shards + 1)
    )
    destinations = [after for before, after in assignments if before != after]
    assert set(destinations) == {shards}
    assert len(destinations) == pytest.approx(24_000 / (shards + 1), rel=0.1)


def test_closing_shards_redistributes_only_their_rows_by_weight(spark):
    tree = [
        replace(shard, weight=1 + shard.number % 2) for shard in build_uniform_tree(16)
    ]
    closed_shards = {0, 1, 2, 3, 5, 12}
    assignments = collect_shard_assignments(
        spark,
        tree,
        [replace(shard, is_open=shard.number not in closed_shards) for shard in tree],
    )
    assert {before for before, after in assignments if before != after} == closed_shards
    sizes = Counter(after for _, after in assignments)
    expected = {
        shard.number: 1600 * shard.weight
        for shard in tree
        if shard.number not in closed_shards
    }
    assert sizes == pytest.approx(expected, rel=0.08)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        replace(shard, weight=3) if shard.number == 5 else shard
        for shard in reversed(tree)
    ]
    moves = {
        (tree[before], tree[after])
        for before, after in collect_shard_assignments(spark, tree, reweighted_tree)
        if before != after
    }
    assert moves
    for before, after in moves:
        level = next(
            name
            for name in ("region", "rack", "number")
            if getattr(before, name) != getattr(after, name)
        )
        assert getattr(after, level) == getattr(tree[5], level)


def test_slots_are_contiguous_with_skewed_doc_ids(spark, tmp_path, many_pieces):
    rows = [
        *((doc_id, f"é{doc_id}") for doc_id in range(600)),
        *[(7, "hot")] * 300,
        *make_edge_case_rows(),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = shard_placement(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in result) == sort_rows(
        (i, len(data) + 8, zlib.crc32(data)) for i, data in encoded
    )
    slots_by_shard = defaultdict(list)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) == set(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sharding_preserves_columns_and_partitions_output_by_shard(spark, tmp_path):
    docs_df = table(spark, make_edge_case_rows())
    tree = build_uniform_tree(3)
    sharded_df = assign_shards(docs_df, tree)
    assert sharded_df.columns == docs_df.columns
    write_shards(docs_df, tree, str(tmp_path))
    written_df = spark.read.parquet(resolve_table_path(spark, str(tmp_path)))
    assert sort_rows(written_df.select("doc_id", "shard").collect()) == sort_rows(
        sharded_df.select("doc_id", "shard").collect()
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Shard("a", "b", 0, -1)],
        [Shard("a", "b", 0, is_open=False)],
        [Shard("a", "b", 0), Shard("a", "c", 0)],
    ],
)
def test_rejects_invalid_shard_trees(tree):
    with pytest.raises(ValueError):
        shard_number(tree)

"""Exact edit-distance join that avoids all-pairs comparison within a group.

Each text gets a set of blocking keys such that any two texts within the distance threshold share at least one.
The Levenshtein distance is computed only for pairs that share a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from barriometer.operators.joins import lookup_join

# Texts up to this length use deletion variants as keys: very selective, but their count is polynomial in the length.
_SHORT_TEXT_LENGTH = 32


def find_similar_texts(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct pairs of ``text`` (left) and ``other`` (right) per group, with ``edits`` up to ``max_edits``."""
    left = left.select(*group_keys, "text").distinct()
    right = right.selectExpr(*group_keys, "other AS text").distinct()
    offsets = product(range(-max_edits, max_edits + 1), repeat=2)
    alignments = [
        (shift, length_diff)
        for shift, length_diff in offsets
        if abs(shift) + abs(length_diff - shift) <= max_edits
    ]
    left_keyed = _generate_deletion_variants(
        left.where(f"length(text) <= {_SHORT_TEXT_LENGTH + max_edits}"), max_edits
    ).union(
        _pieces(
            left.where(f"length(text) > {_SHORT_TEXT_LENGTH - max_edits}"),
            max_edits + 1,
            alignments,
        )
    )
    right_keyed = _generate_deletion_variants(
        right.where(f"length(text) <= {_SHORT_TEXT_LENGTH}"), max_edits
    ).union(
        _pieces(
            right.where(f"length(text) > {_SHORT_TEXT_LENGTH}"), max_edits + 1, [(0, 0)]
        )
    )
    candidates = (
        lookup_join(
            left_keyed,
            right_keyed.withColumnRenamed("text", "other"),
            [*group_keys, "key"],
        )
        .drop("key")
        .distinct()
    )
    return candidates.selectExpr(
        "*", f"bigint(levenshtein(text, other, {max_edits})) AS edits"
    ).where("edits >= 0")


def _generate_deletion_variants(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Generate all variants with up to ``max_deletions`` characters deleted (Bocek, Hunt and Stiller, 2007)."""
    variants = texts.selectExpr("*", "text AS key", "1 AS at")
    for _ in range(max_deletions):
        positions = variants.selectExpr(
            "* EXCEPT (at)", "explode(sequence(at, length(key) + 1)) AS at"
        )
        variants = positions.selectExpr(
            "* EXCEPT (key)", "overlay(key PLACING '' FROM at FOR 1) AS key"
        )
    return variants.drop("at")


def _pieces(
    texts: DataFrame, num_segments: int, alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Split each text into segments to use as blocking keys (Pass-Join; Li, Deng, Wang and Feng, 2011).

    With fewer than ``num_segments`` edits, at least one segment is unchanged. Each alignment gives that segment's
    shift and the change in text length caused by the edits.
    """
    alignment_structs = ", ".join(
        f"struct({shift} AS shift, {length_diff} AS longer)"
        for shift, length_diff in alignments
    )
    segments = texts.selectExpr("*", f"inline(array({alignment_structs}))").selectExpr(
        "*",
        "length(text) - longer AS size",
        f"explode(sequence(0, {num_segments - 1})) AS piece",
    )
    start, end = (
        f"int(size * ({index}) DIV {num_segments})" for index in ("piece", "piece + 1")
    )
    key_expr = f"concat_ws(':', size, piece, substr(text, {start} + shift + 1, {end} - {start})) AS key"
    return segments.selectExpr(*texts.columns, key_expr)

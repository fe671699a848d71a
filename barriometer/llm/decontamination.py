"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's word shingles that appear in a document. Unlike Jaccard similarity,
it does not decrease as the document grows, but the MinHash sketch size needed to detect it depends on the set sizes.
Following Zhu et al. ("LSH Ensemble", 2016), the index is therefore partitioned by size, with parameters derived
from each partition's bounds:

- The largest item determines ``k``, the size of the bottom-k MinHash sketches. ``k`` exceeds the number of shingles
  that a match may be missing, so there are no false negatives.
- The maximum sketched hash is the upper bound for a document's sketch, so that sketch grows with the document.
- The smallest item determines the minimum document length for searching the partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barriometer.llm.tables import (
    ROW_KEY,
    TEXT,
    join_lookup,
    columns,
    drop_rows,
    materialize,
)
from barriometer.operators.joins import Lookup

_WORDS = rf"array_remove(split(lower({TEXT}), r'[^\p{{L}}\p{{N}}\p{{M}}]+'), '')"
_SHINGLES = "transform(sequence(1, size(words) - width + 1), start -> array_join(slice(words, start, width), ' '))"
_PARTITIONS_PER_DOUBLING = 4
# Sketch hashes a candidate must share with an item, if the threshold allows, so one common phrase is not enough.
_EVIDENCE = 2
# A shingle found in more than this many items is treated as template text, such as a shared instruction.
_TEMPLATE_ITEMS = 16


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` pairs whose ``containment`` (``n_shared / n_shingles``) is at least ``threshold``.

    Words are lowercased alphanumeric sequences, and a shingle is ``width`` consecutive words. A shorter item is a
    single shingle and must appear in full. Items and documents with no words, including null texts, never match. Null
    ids are preserved, rows with the same id and text are deduplicated, and other columns are ignored.
    """
    return _find_matches(docs, benchmark, width, threshold).selectExpr(
        "row_key.doc_id", "* EXCEPT (row_key)"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_items`, preserving all columns."""
    matches = _find_matches(docs, benchmark, width, threshold)
    return drop_rows(
        docs, matches.selectExpr("row_key", "false AS keep_one").distinct()
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    items = materialize(
        _prepare_benchmark_items(
            benchmark, width, Fraction(threshold).limit_denominator(10_000)
        )
    )
    sketches = materialize(_item_sketches(items, width))
    # Safe to collect: a few partitions per doubling of item size gives roughly a hundred rows at most.
    partitions = sketches.groupBy("width", "partition").agg(
        *columns("max(hash) AS ceiling", "min(needed) AS shortest")
    )
    rows = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")
    doc_sketches = _document_sketches(rows, partitions.collect(), width)
    # Use the higher broadcast limit: the index does not grow with the corpus, and this avoids shuffling all hashes.
    hash_matches = join_lookup(
        doc_sketches,
        Lookup.of(sketches.select("hash", "item", "needed_minima")),
        ["hash"],
    )
    match_counts = hash_matches.groupBy("row_key", "item", "needed_minima").agg(
        F.count_distinct("hash").alias("minima")
    )
    candidates = materialize(
        match_counts.where("minima >= needed_minima").select("row_key", "item")
    )
    return _verified(candidates, rows, items, width)


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Deduplicate items and add their shingles, the shingle count ``needed`` for a match, and their size partition."""
    tokenized = (
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .where("size(words) > 0")
        .distinct()
    )
    shingled = tokenized.selectExpr(
        "*", f"least(size(words), {width}) AS width"
    ).selectExpr("*", f"array_distinct({_SHINGLES}) AS shingles")
    numerator_expr = f"size(shingles) * {threshold.numerator}L"
    return shingled.selectExpr(
        "*",
        "monotonically_increasing_id() AS item",
        f"({numerator_expr} + {threshold.denominator - 1}) div {threshold.denominator} AS needed",
        f"ceil({_PARTITIONS_PER_DOUBLING} * log2(size(shingles))) AS partition",
    )


def _item_sketches(items: DataFrame, width: int) -> DataFrame:
    """Build each item's bottom-k sketch, with the minimum number of hashes that a matching document must share.

    Any ``k`` hashes guarantee no false negatives. Template hashes are ranked last so that a document quoting a
    template does not become a candidate for every item that uses it.
    """
    sketch_sizes = items.groupBy("partition").agg(
        F.expr(f"max(size(shingles) - needed) + {_EVIDENCE} AS k")
    )
    items_with_k = items.join(F.broadcast(sketch_sizes), "partition").selectExpr(
        "* EXCEPT (shingles)",
        "least(k, size(shingles)) - (size(shingles) - needed) AS needed_minima",
    )
    hashed = (
        _explode_shingle_hashes(items_with_k, width).drop("words", "item_id").distinct()
    )
    templates = hashed.groupBy("hash").count().where(f"count > {_TEMPLATE_ITEMS}")
    rank_expr = "row_number() OVER (PARTITION BY item ORDER BY count NULLS FIRST, hash) AS place"
    return (
        join_lookup(hashed, templates, ["hash"], "left")
        .selectExpr("* EXCEPT (count)", rank_expr)
        .where("place <= k")
    )


def _document_sketches(rows: DataFrame, partitions: list[Row], width: int) -> DataFrame:
    """Return each document's hashes up to the highest ``ceiling`` among partitions whose minimum length it meets."""
    bound_structs = []
    for shingle_width in sorted({partition.width for partition in partitions}):
        by_ceiling_desc = sorted(
            (p for p in partitions if p.width == shingle_width),
            key=lambda p: -p.ceiling,
        )
        cases = " ".join(
            f"WHEN size(words) >= {p.shortest + shingle_width - 1} THEN {p.ceiling}L"
            for p in by_ceiling_desc
        )
        bound_structs.append(
            f"struct({shingle_width} AS width, CASE {cases} END AS ceiling)"
        )
    bounds_expr = f"CAST(array({', '.join(bound_structs)}) AS array<struct<width: int, ceiling: bigint>>)"
    tokenized = rows.selectExpr("row_key", f"{_WORDS} AS words")
    eligible_docs = tokenized.selectExpr("*", f"inline({bounds_expr})").where(
        "ceiling IS NOT NULL"
    )
    return (
        _explode_shingle_hashes(eligible_docs, width)
        .where("hash <= ceiling")
        .select("row_key", "hash")
    )


def _explode_shingle_hashes(tokenized: DataFrame, max_width: int) -> DataFrame:
    """Return one row per shingle with its ``hash``, without building the shingle strings."""
    return _explode_shingles(tokenized, max_width, "xxhash64({words}) AS hash")


def _explode_shingles(
    tokenized: DataFrame, max_width: int, expr_template: str
) -> DataFrame:
    """Return one row per shingle, applying ``expr_template`` to its ``{words}``. Stays within whole-stage codegen."""
    word_exprs = ", ".join(
        f"if(width > {offset}, words[start + {offset}], NULL)"
        for offset in range(max_width)
    )
    exploded = tokenized.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS start"
    )
    return exploded.selectExpr(
        "* EXCEPT (start)", expr_template.format(words=word_exprs)
    )


def _verified(
    candidates: DataFrame, rows: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return the candidates that meet the threshold when shingles are compared as text rather than by hash.

    Each document is shingled once per width, so the cost is linear in its length even if it contains a whole benchmark.
    """
    item_lookup = Lookup.of(
        items.drop("words").join(candidates.select("item").distinct(), "item")
    )
    pairs = join_lookup(
        candidates,
        item_lookup.select(
            "item", "item_id", "width", "needed", "size(shingles) AS size"
        ),
        ["item"],
    )
    candidate_docs = join_lookup(
        rows, pairs.select("row_key", "width").distinct(), ["row_key"]
    )
    tokenized = candidate_docs.selectExpr("row_key", "width", f"{_WORDS} AS words")
    doc_shingles = _explode_shingles(
        tokenized, width, "concat_ws(' ', {words}) AS shingle"
    ).select("row_key", "shingle")
    item_shingles = Lookup.of(
        item_lookup.table.selectExpr("item", "posexplode(shingles) AS (place, shingle)")
    )
    grouped_matches = join_lookup(doc_shingles, item_shingles, ["shingle"]).groupBy(
        "row_key", "item"
    )
    return (
        pairs.join(
            grouped_matches.agg(F.count_distinct("place").alias("n_shared")),
            ["row_key", "item"],
        )
        .where("n_shared >= needed")
        .selectExpr(
            "row_key",
            "item_id",
            "n_shared",
            "bigint(size) AS n_shingles",
            "n_shared / size AS containment",
        )
    )

"""Exact Jaccard self-join on word shingles using universe partitioning (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``H`` shingles. Within each size band, shingles are hashed into more than ``H``
segments, and each segment's subset is the key of a posting list. For each segment, a set can skip it, probe for equal
subsets (one step), or also probe for subsets that differ by one shingle using one-deletion neighbourhoods (two
steps). By the pigeonhole principle, any ``H + 1`` steps find every similar set, so each set chooses the steps with the
shortest posting lists. The resulting candidate pairs are verified exactly.

Deletion neighbourhoods are as large as the corpus, so they are built only for sets that cannot avoid a long posting
list using single steps. Every other set finds all its matches, including those expensive sets, with its own cheap probes.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.llm.kernels.arrays import map_chunks
from barriometer.llm.kernels.shingles import Similarity, deletion_entries
from barriometer.llm.recurrence import find_duplicate_entries
from barriometer.llm.tables import (
    ROW_KEY,
    TextLookup,
    join_lookup,
    columns,
    drop_rows,
    estimate_num_partitions,
    materialize,
    select_texts,
)
from barriometer.operators.graph import connected_components
from barriometer.operators.joins import salted_join, union_all
from barriometer.runtime import (
    Limit,
    parallelism,
    scratch_space,
    repartition_small_scan,
)

# Maximum posting list size to probe directly before looking for a cheaper plan using deletion neighbourhoods.
LONG_POSTING_LIST_SIZE = Limit("spark.barriometer.crowdedList", 64)
# Bytes of text per candidate block. A task compares at most two blocks.
BLOCK_BYTES = Limit("spark.barriometer.candidateBlockBytes", 1 << 20)

_SIGNATURES_PER_BUCKET = 1_000_000
_BYTES_PER_WORD = 4
# Columns that identify one partitioning of a set. A collision only means fewer steps are skipped than could be.
_PROBE_COLUMNS = ["doc_id", "spare"]
_SUBSET_SCHEMA = "key bigint, doc_id bigint, spare bigint, deletions binary"


def near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingles are the distinct sequences of
    ``width`` consecutive words; a shorter text forms a single shingle. Two texts are connected if their Jaccard
    similarity is at least ``threshold``.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing and get a null
    component. Rows that share an id are treated as one document with the edges of all its texts. Other columns are
    ignored.
    """
    similarity = _build_similarity(width, threshold)

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return map_chunks(similarity.set_sizes, texts)

    shingle_counts = materialize(
        repartition_small_scan(select_texts(docs)).select(
            "doc_id", count_shingles("text").alias("n_shingles")
        )
    )
    return _with_component_labels(
        shingle_counts, _find_components(docs, similarity)
    ).withColumnRenamed("label", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component of :func:`near_duplicate_components`.

    All columns are preserved. Rows with the same id and text are deduplicated to a single row.
    """
    with scratch_space(docs.sparkSession):
        row_counts = materialize(
            docs.groupBy(F.expr(f"{ROW_KEY} AS row_key")).count()
        ).selectExpr("*", "row_key.doc_id")
        labelled = _with_component_labels(
            row_counts, _find_components(docs, _build_similarity(width, threshold))
        )
        keep_flags = labelled.selectExpr(
            "row_key", "count", "label <=> doc_id AS keep_one"
        )
        return drop_rows(
            docs, keep_flags.where("count > 1 OR NOT keep_one").drop("count")
        )


def _build_similarity(width: int, threshold: float) -> Similarity:
    if width < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold between 0.5 and 1."
        )
    return Similarity(width, Fraction(threshold).limit_denominator(10_000))


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.selectExpr(
        "* EXCEPT (component)", "coalesce(component, doc_id) AS label"
    )


def _find_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    unique_docs, duplicate_edges = _deduplicate_texts(
        select_texts(docs).where("doc_id IS NOT NULL").where(F.col("text").rlike(r"\S"))
    )
    candidates = salted_join(
        unique_docs, _group_lists_by_pivot(unique_docs, similarity), ["doc_id"]
    )
    candidates = materialize(
        candidates.selectExpr("*", "octet_length(text) + 256L AS bytes")
    )
    block_bytes = BLOCK_BYTES.of(docs.sparkSession)
    groups = candidates.groupBy("pivot").agg(
        F.expr(f"ceil(sum(bytes) / {block_bytes}) AS blocks")
    )
    large_groups = TextLookup.of(groups.where("blocks > 1"))

    # Hash each text in a large group into two blocks. The overlap connects the blocks and finds most of the edges.
    block_exprs = ", ".join(
        f"pmod(xxhash64({seed}, doc_id), coalesce(blocks, 1))" for seed in (1, 2)
    )
    labelled = join_lookup(candidates, large_groups, ["pivot"], "left").selectExpr(
        "*", "doc_id AS label"
    )
    edges = materialize(
        duplicate_edges.union(
            _verified(labelled, f"array_distinct(array({block_exprs}))", similarity)
        )
    )
    if large_groups.rows:
        large_group_candidates = _with_component_labels(
            join_lookup(candidates, large_groups, ["pivot"], "left_semi"),
            connected_components(edges),
        )
        edges = edges.union(
            _links_across_blocks(large_group_candidates, block_bytes, similarity)
        )
    return connected_components(edges)


def _deduplicate_texts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct text, and the edges connecting exact duplicates to that row."""
    digests = materialize(
        df.groupBy(
            *columns(f"{ROW_KEY} AS row_key", "unhex(sha2(text, 256)) AS sha256")
        ).count()
    )
    groups = digests.groupBy("sha256").agg(
        *columns("min(row_key.doc_id) AS original", "sum(count) AS copies")
    )
    duplicates = materialize(
        join_lookup(digests, groups.where("copies > 1"), ["sha256"]).select(
            "row_key", "count", "original"
        )
    )
    keep_flags = duplicates.selectExpr(
        "*", "row_key.doc_id = original AS keep_one"
    ).where("count > 1 OR NOT keep_one")
    unique_docs = materialize(drop_rows(df, keep_flags.select("row_key", "keep_one")))
    return unique_docs, duplicates.selectExpr("row_key.doc_id AS a", "original AS b")


def _group_lists_by_pivot(unique_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Group the posting lists each document ``probes`` and ``posts`` to by ``pivot``, the minimum id in the list.

    Similar texts share many posting lists. Grouping them shuffles each text once per pivot instead of once per list.
    """
    bytes_per_bucket = (
        _SIGNATURES_PER_BUCKET
        * _BYTES_PER_WORD
        / (1 / similarity.threshold - Fraction(49, 50))
    )
    signatures = find_duplicate_entries(
        repartition_small_scan(unique_docs),
        similarity.signatures,
        _PROBE_COLUMNS,
        estimate_num_partitions(unique_docs, int(bytes_per_bucket)),
    )
    # Probing a subset unique to one set costs nothing and yields no candidates, so only shared subsets are retained.
    subsets = materialize(signatures)
    probes = materialize(_plan_single_step_probes(subsets))
    is_expensive = F.col("cost") > LONG_POSTING_LIST_SIZE.of(unique_docs.sparkSession)
    list_entries = _combine_probes_and_posts(probes.where(~is_expensive), subsets)
    expensive_ids = TextLookup.of(
        probes.where(is_expensive).select("doc_id").distinct()
    )
    if expensive_ids.rows:
        expensive_docs = join_lookup(
            unique_docs, expensive_ids, ["doc_id"], "left_semi"
        )
        list_entries = list_entries.union(
            _combine_probes_and_posts(
                *_plan_two_step_probes(
                    materialize(
                        expensive_docs.mapInArrow(
                            similarity.neighbourhoods, _SUBSET_SCHEMA
                        )
                    )
                )
            )
        )
    return list_entries.groupBy("pivot", "doc_id").agg(
        *columns(
            "collect_list(if(probing, key, NULL)) AS probes",
            "collect_list(if(probing, NULL, key)) AS posts",
        )
    )


def _plan_single_step_probes(subsets: DataFrame) -> DataFrame:
    """Select the posting lists to probe for each set, skipping the ``spare`` most expensive ones."""
    costs = subsets.groupBy("key").agg(F.expr("count(1) - 1 AS cost"))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_PROBE_COLUMNS)} ORDER BY cost DESC, key) AS place"
    ranked = salted_join(subsets, costs, ["key"]).selectExpr("*", rank_expr)
    return ranked.where("place > spare").select("key", "doc_id", "cost")


def _plan_two_step_probes(subsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probes and postings for a plan that allows up to two steps per segment.

    The second step probes the posting lists of a subset's deletions, plus the list of sets that have the subset as a
    deletion, stored under the bitwise complement of its key. Its cost is at least that of the first step, so it is
    never selected alone. Neighbours and costs are computed once per distinct subset, however many sets share it.
    """
    posting_lists = materialize(
        subsets.groupBy("key").agg(
            *columns("count(1) AS length", "first(deletions) AS deletions")
        )
    )
    neighbours = materialize(_find_supersets(posting_lists))
    costs = union_all(
        [
            posting_lists.selectExpr("key", "length - 1 AS equal", "0L AS near"),
            neighbours.selectExpr("larger AS key", "length AS near", "key AS near_key"),
            neighbours.selectExpr("key", "larger_length AS near", "~key AS near_key"),
        ]
    )
    steps_expr = """array(
        struct(sum(equal) AS cost, 1 AS step, if(sum(equal) > 0, array(key), array()) AS keys),
        struct(greatest(sum(equal), sum(near)) AS cost, 2 AS step, sort_array(collect_set(near_key)) AS keys)
    ) AS steps"""
    subset_steps = salted_join(
        subsets,
        costs.groupBy("key").agg(F.expr(steps_expr)).where("steps[1].cost > 0"),
        ["key"],
    )
    ranked_steps = subset_steps.groupBy(*_PROBE_COLUMNS).agg(
        F.expr("sort_array(flatten(collect_list(steps)), false) AS steps")
    )
    probe_key_expr = (
        "explode(flatten(slice(steps.keys, int(spare) + 1, size(steps)))) AS key"
    )
    probes = materialize(ranked_steps.selectExpr(probe_key_expr, "doc_id"))
    inverted_keys = neighbours.selectExpr("larger AS key", "~key AS inverted")
    probed_keys = join_lookup(
        inverted_keys,
        probes.selectExpr("key AS inverted").distinct(),
        ["inverted"],
        "left_semi",
    )
    deletion_postings = salted_join(subsets, probed_keys, ["key"]).select(
        "inverted", "doc_id"
    )
    return probes, subsets.select("key", "doc_id").union(deletion_postings)


def _find_supersets(posting_lists: DataFrame) -> DataFrame:
    """Pair each subset ``key`` with every ``larger`` subset that adds one shingle, including both posting list lengths.

    Most deletions match no subset. They are filtered out while still packed and are never exploded into rows.
    """
    num_entries = posting_lists.selectExpr(
        "coalesce(sum(length(deletions) div 8 + 1), 0)"
    ).first()[0]
    num_buckets = max(
        parallelism(posting_lists.sparkSession), num_entries // _SIGNATURES_PER_BUCKET
    )
    shared_entries = find_duplicate_entries(
        posting_lists,
        deletion_entries,
        ["larger", "larger_length"],
        num_buckets,
        sized_by="deletions",
    )
    return salted_join(
        materialize(shared_entries.where("larger_length > 0")),
        posting_lists.select("key", "length"),
        ["key"],
    )


def _combine_probes_and_posts(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Union probes and postings, keeping only posting lists with at least one probe and adding each list's pivot."""
    entries = probes.selectExpr("key", "doc_id", "true AS probing").union(
        postings.selectExpr("key", "doc_id", "false")
    )
    posting_lists = entries.groupBy("key").agg(
        *columns("min(if(probing, NULL, doc_id)) AS pivot", "any(probing) AS is_probed")
    )
    return salted_join(
        entries, posting_lists.where("is_probed").drop("is_probed"), ["key"]
    )


def _links_across_blocks(
    candidates: DataFrame, block_bytes: int, similarity: Similarity
) -> DataFrame:
    """Find the remaining edges in large groups.

    Texts outside a group's largest component are compared with all other texts in the group, block by block.
    """
    component_sizes = candidates.groupBy("pivot", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    groups = component_sizes.groupBy("pivot").agg(
        *columns(
            "max_by(label, struct(bytes, label)) AS largest",
            f"ceil(max(bytes) / {block_bytes}) AS inside",
            f"ceil((sum(bytes) - max(bytes)) / {block_bytes}) AS outside",
        )
    )
    blocked = join_lookup(
        candidates, groups.where("outside > 0"), ["pivot"]
    ).selectExpr(
        "*",
        "if(label = largest, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS block",
        "if(label = largest, outside, outside + inside) AS partners",
    )
    tiles_expr = "transform(array_remove(sequence(0, partners - 1), block), other -> sort_array(array(block, other)))"
    return _verified(blocked, tiles_expr, similarity)


def _verified(
    candidates: DataFrame, tiles_expr: str, similarity: Similarity
) -> DataFrame:
    """Verify candidates within each tile and return edges between similar texts.

    ``tiles_expr`` assigns each candidate to tiles within its group. Small tiles are batched into a single UDF call.
    """
    total_bytes = candidates.selectExpr(
        f"coalesce(sum(bytes * size({tiles_expr})), 0)"
    ).first()[0]
    num_bins = max(
        parallelism(candidates.sparkSession), total_bytes // BLOCK_BYTES.default
    )
    tiled = candidates.selectExpr("*", f"explode({tiles_expr}) AS part").selectExpr(
        "xxhash64(pivot, part) AS tile", "doc_id", "label", "probes", "posts", "text"
    )
    binned = tiled.selectExpr("*", f"pmod(tile, {num_bins}) AS bin").groupBy("bin")
    return binned.applyInArrow(
        lambda table: similarity.spanning_links(table), "a bigint, b bigint"
    )

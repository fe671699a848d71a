"""Exact substring deduplication with a suffix array (Lee et al., "Deduplicating training data", 2022).

A *window* is a substring of the given length. Every byte of a window that occurs at two or more positions is removed.

1. Content-defined chunking splits texts into phrases, so repeated bytes produce repeated phrases. This shortens the
   strings by a factor of about 60. A unique phrase cannot be part of a repeat, so it terminates the preceding suffixes.
2. DC3 sorts the suffixes of the phrase strings, and adjacent suffixes are compared. A window inside a common prefix
   is a duplicate. A window is unique if its *core*, the complete phrases it contains, is not a common prefix.
3. The remaining windows extend beyond a common prefix by part of a phrase. Their flanking bytes are compared with
   those of other windows with the same core, which gives exact span boundaries. Windows with no complete phrase, as
   in periodic text, are compared in full.

Phrases and flanking bytes are compared by hash. A false positive requires a 64-bit collision between strings that also
match in the rest of the window.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.llm.kernels.phrases import PhraseParser
from barriometer.llm.recurrence import find_duplicate_entries
from barriometer.llm.suffix_array import with_suffix_ranks
from barriometer.llm.tables import columns, materialize, select_texts
from barriometer.operators.joins import salted_join
from barriometer.runtime import Limit, parallelism, repartition_small_scan

# Maximum number of window ranges per core to compare in one call. Larger groups are split and matched by fingerprint.
PROBES_PER_CORE = Limit("spark.barriometer.probesPerCore", 8192)

_MIN_WINDOW_BYTES = 16
_PHRASES_PER_BUCKET = 500_000
_FLANK_BYTES_PER_CALL = 1 << 20
_WINDOWS_PER_PROBE = 4096
_COMPARISON_SCHEMA = (
    "row bigint, pos bigint, start bigint, echo bigint, reach bigint, "
    "cores array<struct<core: bigint, first: bigint, last: bigint, core_end: bigint>>"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, depth: int = 27
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte spans and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at another position, in the same
    row or any other. All occurrences are removed. Spans are maximal, sorted and half-open, and may end inside a
    multi-byte character. ``depth`` is the number of phrases the suffix array is sorted by; it shifts work between
    stages but never changes the result.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Rows are identified independently of
    ``doc_id``, so null ids pass through and duplicate rows count as repeats of each other. Other columns are ignored.
    """
    if length < _MIN_WINDOW_BYTES or depth < 1:
        raise ValueError(
            f"The length must be at least {_MIN_WINDOW_BYTES}, and the depth positive."
        )
    parser = PhraseParser(length, depth)

    @F.arrow_udf("array<int>")
    def find_cut_points(texts: pa.Array) -> pa.Array:
        return parser.cuts(texts)

    numbered = repartition_small_scan(select_texts(docs)).selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", "binary(text) AS text"
    )
    parsed_docs = materialize(
        numbered.selectExpr("*", "bigint(length(text)) AS n_bytes").withColumn(
            "cuts", find_cut_points("text")
        )
    )
    comparisons = materialize(
        _build_suffix_array(parsed_docs, parser).mapInArrow(
            parser.compare_adjacent, _COMPARISON_SCHEMA
        )
    )
    probes = materialize(
        _edge_probes(parsed_docs, comparisons, length).unionByName(
            _coreless_probes(parsed_docs, parser)
        )
    )
    common_prefixes = comparisons.where(f"reach - start >= {length}").selectExpr(
        "row", "start", "reach AS end"
    )
    spans = _merge_spans(common_prefixes.union(_find_repeated_windows(probes, parser)))
    retained_segments = """zip_with(
        array_prepend(removed.end, 0L), array_append(removed.start, n_bytes),
        (from, to) -> string(substr(text, int(from) + 1, int(to - from)))
    )"""
    return (
        parsed_docs.drop("cuts")
        .join(spans.hint("merge"), "row", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "removed",
            f"binary(array_join({retained_segments}, '')) AS kept",
        )
    )


def _build_suffix_array(docs: DataFrame, parser: PhraseParser) -> DataFrame:
    """Build the suffix array of repeated phrases. Each suffix's ``names`` holds the phrase hashes a window spans."""
    num_cuts = docs.selectExpr("coalesce(sum(size(cuts)), 0)").first()[0]
    num_buckets = max(parallelism(docs.sparkSession), num_cuts // _PHRASES_PER_BUCKET)
    fields = ["row", "pos", "start", "size", "before", "after"]
    phrases = materialize(
        find_duplicate_entries(
            docs.select("row", "text", "cuts"), parser.phrases, fields, num_buckets
        )
    )
    ranked = with_suffix_ranks(phrases.withColumnRenamed("key", "symbol"), parser.depth)
    runs = ranked.selectExpr(
        "*", "pos - row_number() OVER (PARTITION BY row ORDER BY pos) AS run"
    )
    window_spec = f"OVER (PARTITION BY row, run ORDER BY start RANGE BETWEEN CURRENT ROW AND {parser.length} FOLLOWING)"
    prefixes = runs.selectExpr(
        "* EXCEPT (symbol, after, run)",
        f"collect_list(symbol) {window_spec} AS names",
        f"collect_list(int(start + size + after)) {window_spec} AS limits",
    )
    return prefixes.repartitionByRange("rank", "row").sortWithinPartitions(
        "rank", "row", "pos"
    )


def _edge_probes(docs: DataFrame, comparisons: DataFrame, length: int) -> DataFrame:
    """Return unresolved windows and the known duplicates they may match, each with the bytes flanking its core.

    A window is resolved by the suffix that starts one phrase earlier. Among identical windows in a common prefix, only
    the first in suffix order is needed, and only if an unresolved window shares its core.
    """
    window_spec = "OVER (PARTITION BY row ORDER BY pos)"
    bound_exprs = (
        f"if(lag(pos) {window_spec} = pos - 1, lag({name}) {window_spec}, 0) - {length} AS last_{name}"
        for name in ("echo", "reach")
    )
    subranges_expr = """inline(array(
        struct(greatest(first, last_echo + 1) AS first, least(last, last_reach) AS last, false AS is_undecided),
        struct(greatest(first, last_reach + 1) AS first, last, true AS is_undecided)
    ))"""
    ranges = materialize(
        comparisons.selectExpr("row", "start", "cores", *bound_exprs)
        .selectExpr("* EXCEPT (cores)", "inline(cores)")
        .selectExpr("row", "core", "start AS core_start", "core_end", subranges_expr)
        .where("first <= last")
    )
    salt_count_expr = (
        f"ceil(count(1) / {PROBES_PER_CORE.of(docs.sparkSession)}) AS ways"
    )
    cores = (
        ranges.groupBy("core")
        .agg(*columns(salt_count_expr, "any(is_undecided) AS is_wanted"))
        .where("is_wanted")
    )
    candidates = salted_join(
        ranges.drop("is_undecided"), cores.drop("is_wanted"), ["core"]
    )
    probes_by_row = candidates.groupBy("row").agg(
        F.collect_list(F.struct(*candidates.drop("row").columns)).alias("probes")
    )
    left_flank = "substr(text, int(first) + 1, int(core_start - first))"
    right_flank = f"substr(text, int(core_end) + 1, int(last + {length} - core_end))"
    return (
        docs.select("row", "text")
        .join(probes_by_row.hint("merge"), "row")
        .selectExpr("row", "text", "inline(probes)")
        .selectExpr(
            "row",
            "first",
            "last",
            "core",
            "core_start - first AS lead",
            f"concat({left_flank}, {right_flank}) AS flanks",
            "ways > 1 AS is_split",
            "xxhash64(core, pmod(xxhash64(row, first), ways)) AS meeting",
        )
    )


def _coreless_probes(docs: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the windows that contain no complete phrase, in ranges of bounded size."""
    length, step = parser.length, _WINDOWS_PER_PROBE
    max_start_expr = f"least(cuts[pos], cuts[pos + 1] + {parser.span - length - 1})"
    return (
        docs.selectExpr("*", "explode(sequence(0, greatest(size(cuts) - 1, 0))) AS pos")
        .selectExpr(
            "row",
            "text",
            "if(pos = 0, 0L, cuts[pos - 1] + 1L) AS lowest",
            f"if(pos + 1 < size(cuts), {max_start_expr}, n_bytes - {length}) AS highest",
        )
        .where("lowest <= highest")
        .selectExpr("*", f"explode(sequence(lowest, highest, {step}L)) AS first")
        .selectExpr("*", f"least(first + {step - 1}, highest) AS last")
        .selectExpr(
            "row",
            "first",
            "last",
            "0L AS core",
            "bigint(NULL) AS lead",
            f"substr(text, int(first) + 1, int(last - first) + {length}) AS flanks",
            "true AS is_split",
            "xxhash64(row, first) AS meeting",
        )
    )


def _find_repeated_windows(probes: DataFrame, parser: PhraseParser) -> DataFrame:
    total_bytes = probes.selectExpr("coalesce(sum(length(flanks) + 16L), 0)").first()[0]
    num_buckets = max(
        parallelism(probes.sparkSession), total_bytes // _FLANK_BYTES_PER_CALL
    )
    grouped = probes.withColumn(
        "meeting", F.pmod("meeting", F.lit(num_buckets))
    ).groupBy("meeting")
    schema = "row bigint, start bigint, end bigint, high bigint, low bigint"
    matched = materialize(
        grouped.applyInArrow(lambda table: parser.match_windows(table), schema)
    )
    # Each call emits a fingerprint at most once, regardless of how often its window occurs.
    fingerprints = matched.where("high IS NOT NULL").selectExpr(
        "*", "count(1) OVER (PARTITION BY high, low) AS calls"
    )
    return (
        matched.where("high IS NULL")
        .union(fingerprints.where("calls > 1").drop("calls"))
        .drop("high", "low")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per row."""
    window_spec = "PARTITION BY row ORDER BY start, end"
    prev_max_end = f"coalesce(max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)"
    flagged = spans.selectExpr("*", f"start > {prev_max_end} AS opens")
    runs = flagged.selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS run")
    merged = runs.groupBy("row", "run").agg(
        F.expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    return merged.groupBy("row").agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )

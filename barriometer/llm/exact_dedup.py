"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., "Extendible hashing", 1979).

Each text is keyed by its hash. The *directory* has a slot for each value of the first ``depth`` bits of a key, and
each slot points to the *bucket* that holds all keys sharing a prefix of at most that length. A bucket that exceeds
its capacity is split on its next bit; if it already uses all ``depth`` bits, the directory doubles first. Each task
(``owner``) processes a key range, compares texts byte by byte, and resolves hash collisions by chaining.

Keys and bucket ids are encoded with a leading sentinel 1 bit. Bucket 1 therefore holds all keys, bucket ``b`` splits
into ``2b`` and ``2b + 1``, and right-shifting a key gives its ancestor buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.sql import text
from barriometer.llm.tables import (
    TEXT,
    TextLookup,
    join_lookup,
    columns,
    drop_rows,
    materialize,
)
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.runtime import parallelism, scratch_folder, scratch_space
from barriometer.sources.files import qualify_path
from barriometer.sources.versions import current_version, new_version

# ``lower`` is much faster than ``translate`` and gives the same result for ASCII-only text.
_ASCII_LOWERCASE_TEXT = (
    f"if(length({TEXT}) = octet_length({TEXT}), lower({TEXT}), "
    f"translate({TEXT}, '{ascii_uppercase}', '{ascii_lowercase}'))"
)
# Buckets at this depth overflow instead of splitting, which caps the directory at 2^26 slots.
_MAX_DEPTH = 26
_DOUBLINGS_PER_PASS = 9
_PAGE_SCHEMA = "key bigint, text binary, page bigint, members array<bigint>"
_ENTRY_SCHEMA = f"bucket bigint, version string, chain int, head boolean, keep_id bigint, group_size bigint, {_PAGE_SCHEMA}"


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored in ``folder``, empty until the first insert.

    Texts are compared after lowercasing A-Z, with null treated as an empty string. ``bucket_bytes`` is the approximate
    bucket capacity. ``key_bits`` is the key length, which must not change for a given folder.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 16 << 20
    key_bits: int = 62

    def insert(self, docs: DataFrame) -> HashIndex:
        """Insert documents, rewriting only the affected buckets. An interrupted insert leaves the index unchanged."""
        rows = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"binary({_ASCII_LOWERCASE_TEXT}) AS text"
        )
        rows = rows.selectExpr("*", f"{self._key('text')} AS key")
        key_stats = materialize(
            rows.groupBy("key").agg(
                *columns("count(1) AS copies", "sum(length(text) + 64L) AS bytes")
            )
        )
        old_directory = self.directory()
        affected_buckets = self._buckets_of(key_stats, old_directory)
        existing_pages = self._entries(affected_buckets).select(
            "key", "text", "page", "members"
        )
        key_sizes = existing_pages.selectExpr(
            "key", "length(text) + 64L + 8 * size(members) AS bytes"
        )
        key_sizes = self._routed(
            key_sizes.union(key_stats.select("key", "bytes")), old_directory
        )
        with new_version(self.spark, self.folder) as folder:
            version = text(folder.rpartition("/")[2])
            buckets = TextLookup.of(
                self._split(
                    affected_buckets.table, key_sizes, _max_prefix_bits(old_directory)
                ),
                last="max(bucket)",
            )
            new_directory = self._repointed(
                old_directory, buckets.select("bucket", f"{version} AS version")
            )
            new_directory = _build_directory_lookup(
                materialize(new_directory, f"{folder}/directory")
            )
            pages = self._routed(
                self._pages(rows, key_stats, version).unionByName(existing_pages),
                new_directory,
            )
            materialize(self._chained(pages, buckets.rows), f"{folder}/buckets")
        return self

    def directory(self) -> Lookup:
        """Return a lookup from each ``slot`` to its ``bucket`` and the index ``version`` that last wrote the bucket."""
        if version := current_version(self.spark, self.folder):
            reader = self.spark.read.schema(
                "slot bigint, bucket bigint, version string"
            )
            return _build_directory_lookup(
                reader.parquet(f"{version.folder}/directory")
            )
        root = self.spark.range(1, 2, 1, 1).selectExpr(
            "id AS slot", "id AS bucket", "'' AS version"
        )
        return TextLookup(root, rows=1, bytes=64, summary={"last": 1})

    def entries(self) -> DataFrame:
        """Return all index pages. Each lists ``members`` for the text at position ``chain`` under its ``key``."""
        return self._entries(
            TextLookup.of(self.directory().table.select("bucket", "version").distinct())
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key`` for each inserted row.

        Exactly one row per duplicate group is kept: the one with the largest id, with nulls ranked lowest and ties
        broken arbitrarily.
        """
        with_digest = self.entries().selectExpr("*", "sha2(text, 256) AS text_sha256")
        return with_digest.selectExpr(
            "*", "posexplode(members) AS (place, doc_id)"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "head AND place = 0 AS kept",
            "text_sha256",
            "key",
        )

    def kept_rows(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, preserving all columns. The documents must already have been inserted."""
        duplicates = self.groups().groupBy(F.struct("doc_id", "key").alias("row_key"))
        duplicates = duplicates.agg(
            *columns("any(kept) AS keep_one", "every(kept) AS alone")
        ).where("NOT alone")
        row_key = f"struct(bigint(doc_id) AS doc_id, {self._key(f'binary({_ASCII_LOWERCASE_TEXT})')} AS key)"
        return drop_rows(docs, duplicates, row_key)

    def unseen_rows(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose text is not yet indexed, preserving all columns. Nothing is inserted.

        For incremental deduplication, insert only these rows; otherwise a later duplicate with a larger id is also kept.
        The result reflects the index at the time of the call and is unaffected by later inserts.
        """
        rows = docs.select(
            F.struct("*").alias("row"),
            F.expr(f"binary({_ASCII_LOWERCASE_TEXT}) AS probe"),
        )
        rows = rows.selectExpr("*", f"{self._key('probe')} AS key")
        keys = TextLookup.of(rows.select("key").distinct())
        indexed_texts = (
            self._entries(self._buckets_of(keys.table, self.directory()))
            .where("head")
            .select("key", "text")
        )
        candidate_texts = TextLookup.of(
            join_lookup(indexed_texts, keys, ["key"], "left_semi")
        )
        return lookup_join(
            rows, candidate_texts, ["key"], "left_anti", "probe = text"
        ).select("row.*")

    def _key(self, value_expr: str) -> str:
        return f"shiftrightunsigned(xxhash64({value_expr}), {64 - self.key_bits}) | {1 << self.key_bits}L"

    def _routed(self, rows: DataFrame, directory: Lookup) -> DataFrame:
        with_slot = rows.selectExpr(
            "*",
            f"shiftright(key, {self.key_bits - _max_prefix_bits(directory)}) AS slot",
        )
        return join_lookup(with_slot, directory, ["slot"], "left").drop("slot")

    def _buckets_of(self, keys: DataFrame, directory: Lookup) -> Lookup:
        return TextLookup.of(
            self._routed(keys, directory).select("bucket", "version").distinct()
        )

    def _entries(self, buckets: Lookup) -> DataFrame:
        """Read the pages of the given buckets, each from the version that last wrote it."""
        versions = [
            row.version
            for row in buckets.table.select("version").distinct().collect()
            if row.version
        ]
        root = qualify_path(self.spark, self.folder)
        pages = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(f"{root}/{version}/buckets" for version in versions)
        )
        return join_lookup(pages, buckets, ["bucket", "version"], "left_semi")

    def _split(self, buckets: DataFrame, key_sizes: DataFrame, depth: int) -> DataFrame:
        """Recursively split any of ``buckets`` that exceed capacity, and return the resulting leaf buckets."""
        max_split_depth = min(_MAX_DEPTH, self.key_bits) - 1
        # A single key cannot be split, so cap its size to stop one hot key from triggering a split by itself.
        capped_size_expr = f"sum(least(bytes, {self.bucket_bytes // 4})) AS bytes"
        while True:
            depth = min(depth + _DOUBLINGS_PER_PASS, max_split_depth)
            by_prefix = key_sizes.groupBy(
                "bucket", F.expr(f"shiftright(key, {self.key_bits - depth}) AS cell")
            )
            ancestors_expr = f"explode(transform(sequence(0, {depth}), up -> shiftright(cell, up))) AS prefix"
            prefixes = (
                by_prefix.agg(F.expr(capped_size_expr))
                .selectExpr("*", ancestors_expr)
                .where("prefix >= bucket")
            )
            totals = prefixes.groupBy("prefix").agg(F.sum("bytes").alias("bytes"))
            oversized = TextLookup.of(
                totals.where(f"bytes > {self.bucket_bytes}").select("prefix"),
                last="max(prefix)",
            )
            if depth == max_split_depth or _max_prefix_bits(oversized) < depth:
                child_buckets = oversized.table.selectExpr(
                    "explode(array(2 * prefix, 2 * prefix + 1))"
                )
                return (
                    buckets.select("bucket")
                    .union(child_buckets)
                    .subtract(oversized.table)
                )

    @staticmethod
    def _repointed(directory: Lookup, buckets: Lookup) -> DataFrame:
        """Double the directory until it can address every new bucket, then update the affected slots."""
        depth = max(_max_prefix_bits(directory), _max_prefix_bits(buckets))

        def expand_to_slots(df: DataFrame, prefix_col: str, is_new: bool) -> DataFrame:
            shift_expr = f"{depth + 1} - length(bin({prefix_col}))"
            slots_expr = f"explode(sequence(shiftleft({prefix_col}, {shift_expr}), shiftleft({prefix_col} + 1, {shift_expr}) - 1))"
            return df.selectExpr(
                f"{slots_expr} AS slot",
                f"struct({is_new} AS is_new, bucket, version) AS target",
            )

        mappings = expand_to_slots(directory.table, "slot", False).union(
            expand_to_slots(buckets.table, "bucket", True)
        )
        latest_mappings = mappings.groupBy("slot").agg(F.max("target").alias("target"))
        return latest_mappings.select("slot", "target.bucket", "target.version")

    def _pages(self, rows: DataFrame, key_stats: DataFrame, version: str) -> DataFrame:
        """Convert rows to pages of member ids. Hot keys are salted and pre-aggregated into pages of bounded size."""
        ids_per_page = max(1, self.bucket_bytes // 256)
        hot_keys = key_stats.where(f"copies > 1 AND bytes > {self.bucket_bytes // 64}")
        hot_keys = TextLookup.of(
            hot_keys.selectExpr("key", f"ceil(copies / {ids_per_page}) AS pages")
        )
        unsalted = (
            join_lookup(rows, hot_keys, ["key"], "left_anti") if hot_keys.rows else rows
        )
        pages = unsalted.selectExpr(
            "key", "text", f"xxhash64({version}) AS page", "array(doc_id) AS members"
        )
        if not hot_keys.rows:
            return pages
        page_expr = f"xxhash64({version}, pmod(xxhash64(doc_id, spark_partition_id()), pages)) AS page"
        salted = join_lookup(rows, hot_keys, ["key"]).selectExpr(
            "key", "text", page_expr, "array(doc_id) AS members"
        )
        return pages.union(
            salted.groupBy("key", "text", "page").agg(
                F.flatten(F.collect_list("members"))
            )
        )

    def _chained(self, pages: DataFrame, num_buckets: int) -> DataFrame:
        """Range-partition pages without splitting buckets, then group identical texts and chain hash collisions."""
        num_partitions = max(parallelism(self.spark), num_buckets)
        range_start_expr = "(bucket / pow(2, length(bin(bucket)) - 1) - 1)"
        partitioned = pages.selectExpr(
            "*", f"int({range_start_expr} * {num_partitions}) AS owner"
        ).repartitionById(num_partitions, "owner")
        merged = partitioned.groupBy(
            "key", "owner", "bucket", "version", "text", "page"
        ).agg(F.expr("sort_array(flatten(collect_list(members)), false) AS members"))
        chained = merged.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY key, owner ORDER BY text) - 1 AS chain",
        )
        group_window = (
            "PARTITION BY key, owner, chain ORDER BY members[0] DESC NULLS LAST, page"
        )
        unbounded_window = (
            f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return chained.selectExpr(
            "* EXCEPT (owner)",
            f"row_number() OVER ({group_window}) = 1 AS head",
            f"max(members[0]) OVER ({unbounded_window}) AS keep_id",
            f"sum(size(members)) OVER ({unbounded_window}) AS group_size",
        )


def index_documents(docs: DataFrame) -> HashIndex:
    """Build a new index of ``docs`` in shared storage."""
    return HashIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession, "hash-index")
    ).insert(docs)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. See :meth:`HashIndex.groups` for which row is kept."""
    with scratch_space(docs.sparkSession):
        return index_documents(docs).kept_rows(docs)


def _max_prefix_bits(lookup: Lookup) -> int:
    """Return the longest prefix length, in bits, of a slot or bucket lookup whose ``last`` summary is its maximum."""
    return (lookup.summary["last"] or 1).bit_length() - 1


def _build_directory_lookup(directory: DataFrame) -> Lookup:
    return TextLookup.of(directory, last="max(slot)")

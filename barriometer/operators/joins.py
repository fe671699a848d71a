"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from barriometer.functions.sql import quoted
from barriometer.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    materialize,
    materialize_with_metrics,
)

# Cap the number of salted keys to bound their broadcast size. Any remaining key holds under 1/4096 of
# the rows and is left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 4096
_SAMPLED_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics, for joining to larger tables."""

    table: DataFrame
    rows: int
    bytes: int
    summary: Mapping[str, Any] | None = None

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> Lookup:
        """Materialize and measure ``df``, computing extra SQL ``aggregates`` into ``summary`` in the same pass."""
        row_bytes_sql = " + ".join(
            _max_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
        )
        size_metrics = {
            "row_count": "count(1)",
            "bytes": f"coalesce(sum(16L + {row_bytes_sql}), 0)",
        }
        table, summary = materialize_with_metrics(df, **size_metrics, **aggregates)
        return cls(table, summary["row_count"], summary["bytes"], summary)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def select(self, *expressions: str) -> Lookup:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def where(self, condition: str) -> Lookup:
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, table=self.table.where(condition))


def lookup_join(
    facts: DataFrame,
    lookup: Lookup | DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
    add_keys: Callable[[DataFrame], DataFrame] = lambda facts: facts,
) -> DataFrame:
    """Join ``facts`` to a lookup table using the join keys ``on`` and the additional condition ``where``.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled, and hot keys
    are salted to spread their rows over as many tasks as needed. ``how`` is inner, left, left_semi or left_anti.
    If the fact keys are expensive to derive, pass that step as ``add_keys`` to keep hot key detection cheap.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    if lookup.fits_broadcast:
        return _join_on_keys(
            add_keys(facts), lookup.table.hint("broadcast"), on, how, where
        )
    return salted_join(facts, lookup.table, on, how, where, add_keys)


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
    add_keys: Callable[[DataFrame], DataFrame] = lambda facts: facts,
) -> DataFrame:
    """Run :func:`lookup_join` as a salted sort-merge join, skipping sizing for a lookup that grows with the facts."""
    facts, lookup_df = _add_salt(
        add_keys(facts),
        lookup_df,
        list(on),
        _detect_hot_keys(facts, list(on), add_keys),
    )
    return _join_on_keys(
        facts, lookup_df.hint("merge"), [*on, "_salt"], how, where
    ).drop("_salt")


def attach_measures(
    zones: DataFrame, tables: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left-join tables that have one row per key, preserving zones without measures."""
    return reduce(
        lambda joined, table: joined.join(table, list(on), "left"), tables, zones
    )


def outer_join_all(
    tables: Sequence[DataFrame], on: Sequence[str], fill: int | None = None
) -> DataFrame:
    """Full outer join tables that have one row per key. ``fill`` replaces nulls in numeric non-key columns."""
    joined = reduce(lambda left, right: left.join(right, list(on), "full"), tables)
    return (
        joined
        if fill is None
        else joined.fillna(fill, [name for name in joined.columns if name not in on])
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _join_on_keys(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, where: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        [
            *(f"{quoted(key)} = {alias}" for key, alias in key_aliases.items()),
            f"({where})",
        ]
    )
    return facts.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _detect_hot_keys(
    facts: DataFrame, keys: list[str], add_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Estimate each ``_hot_key`` and its salt bucket count ``_ways`` from a sample. All rows are still joined."""
    rows_per_task = ROWS_PER_TASK.of(facts.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    return materialize(
        add_keys(facts.sample(fraction, seed=0))
        .groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(1) / {fraction * rows_per_task})) AS _ways"))
        .where("_ways > 1")
        .orderBy(F.desc("_ways"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_hot_key"), "_ways")
    )


def _add_salt(
    facts: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. Hashing row values and the partition ID keeps it stable across task retries."""

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return joined.selectExpr("*", f"{salt_sql} AS _salt").drop("_hot_key", "_ways")

    hash_columns = [
        quoted(field.name)
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return (
        with_salt(
            facts,
            f"pmod(hash({', '.join(['spark_partition_id()', *hash_columns])}), coalesce(_ways, 1))",
        ),
        with_salt(lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"),
    )


def _max_bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression for an upper bound on a value's size in a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _max_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _max_bytes_sql(f"map_entries({value})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        item = f"_item{depth}"
        item_size = _max_bytes_sql(item, data_type.elementType, depth + 1)
        if item not in item_size:
            return f"24 + coalesce(bigint(array_size({value})) * ({item_size}), 0)"
        return f"24 + coalesce(aggregate({value}, 0L, (_bytes, {item}) -> _bytes + {item_size}), 0)"
    return "24" if isinstance(data_type, DecimalType) else "8"

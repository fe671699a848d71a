"""Duplicate detection for large collections of mostly unique hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barriometer.llm.kernels.arrays import (
    as_binary,
    group_by_bucket,
    to_bytes_and_offsets,
    mix64,
    pack_varints,
    duplicate_masks,
    text_chunks,
    unpack_varints,
)

_CHUNK_BYTES = 2 << 20


def find_duplicate_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    fields: Sequence[str],
    buckets: int,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``extract_entries`` to each chunk of ``docs`` and return entries whose 64-bit ``key`` is not globally unique.

    Entries have integer ``fields`` and are packed into one row per chunk and bucket for the shuffle. Each chunk sends
    only one entry per key to that key's hash bucket. The rest are known duplicates and are salted across buckets, so
    hot keys do not cause skew. Chunk boundaries are based on the byte size of the ``sized_by`` column.
    """

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES, sized_by):
            entries = extract_entries(chunk)
            keys = entries["key"].view(np.uint64)
            is_representative, is_duplicate = duplicate_masks(keys)
            salt = np.where(is_representative, 0, np.arange(1, len(keys) + 1)).astype(
                np.uint64
            )
            order, bucket_ids, offsets = group_by_bucket(
                mix64(keys + salt) % np.uint64(buckets), buckets
            )
            varint_columns = {
                name: pack_varints(entries[name][order], offsets) for name in fields
            }
            raw_columns = {
                "key": as_binary(keys[order], offsets),
                "known": as_binary(is_duplicate[order], offsets),
            }
            yield pa.record_batch(
                {"bucket": bucket_ids, **raw_columns, **varint_columns}
            )

    def select_duplicates(table: pa.Table) -> pa.Table:
        keys = to_bytes_and_offsets(table["key"])[0].view(np.int64)
        is_duplicate = duplicate_masks(keys)[1] | to_bytes_and_offsets(table["known"])[
            0
        ].view(bool)
        return pa.table(
            {
                "key": keys[is_duplicate],
                **{
                    name: unpack_varints(table[name])[0][is_duplicate]
                    for name in fields
                },
            }
        )

    # An entry's bucket depends on its chunk. Sorting keeps chunk boundaries deterministic across task retries.
    packed_entries = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        pack_entries,
        ", ".join(
            ["bucket bigint", *(f"{name} binary" for name in ("key", "known", *fields))]
        ),
    )
    return packed_entries.groupBy("bucket").applyInArrow(
        select_duplicates, ", ".join(f"{name} bigint" for name in ("key", *fields))
    )

"""Idempotent file writes from Spark tasks.

Each file is written to a hidden temporary path and then renamed to a name that is the same for every task attempt.
A retried or speculative task therefore overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext

from barriometer.kernels.batches import slices

DATASET_COLUMN = "_dataset"
CONTINUATION_MARKER = "+/+"
_MAX_NAME_LENGTH = 200
# Bytes passed to each prepare call, and bytes buffered before flushing a row group.
_PREPARED_BYTES = 1 << 20
_ROW_GROUP_BYTES = 8 << 20
# Characters that are locale-dependent or reserved in file systems, URIs or globs, plus Spark's hidden-file prefixes.
_UNSAFE_CHARS = r"""[^ -~]|[%+/\\:*?\[\]{}<>|"#=]|\A[._]"""


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def exists(uri: str) -> bool:
    """Check whether a file or directory exists at a fully qualified URI."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def safe_name(name: str) -> str:
    """Percent-encode a string as needed to give a non-hidden file name that is safe from path traversal.

    Names too long for a file system are split across subdirectories, keeping the suffix intact.
    """
    encoded = (
        re.sub(
            _UNSAFE_CHARS, lambda match: "%" + match[0].encode().hex("%").upper(), name
        )
        or "%"
    )
    end_offsets = reversed(range(len(encoded), 0, -_MAX_NAME_LENGTH))
    return CONTINUATION_MARKER.join(
        encoded[max(end - _MAX_NAME_LENGTH, 0) : end] for end in end_offsets
    )


@contextmanager
def published(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and move it to ``path`` once the write succeeds."""
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def write_contents(batches: Iterable[pa.RecordBatch], folder: str) -> None:
    """Write one file for each row of (path segments, content)."""
    filesystem, root = locate(folder)
    for batch in batches:
        for segments, content in zip(*(column.to_pylist() for column in batch.columns)):
            with published(
                filesystem, "/".join([root, *map(safe_name, segments)])
            ) as stream:
                stream.write(content)


def write_parquet(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    prepare: Callable[[str, pa.Table], pa.Table],
    compression: str,
) -> None:
    """Write this partition as one Parquet file, or one per subdirectory if rows are sorted by ``_dataset``."""
    filesystem, root = locate(folder)
    name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    for dataset, runs in groupby(
        chain.from_iterable(map(_split_by_dataset, batches)), key=lambda run: run[0]
    ):
        tables = (
            prepare(dataset, chunk)
            for _, table in runs
            for chunk in slices(table, _PREPARED_BYTES)
        )
        first = next(tables)
        path = (
            f"{root}/{name}"
            if dataset is None
            else f"{root}/{safe_name(dataset)}/{name}"
        )
        with published(filesystem, path) as sink, pq.ParquetWriter(
            sink, first.schema, compression=compression
        ) as writer:
            _write_row_groups(writer, chain([first], tables))


def expand_map_columns(
    table: pa.Table, column: str, map_index_by_key: dict[str, int]
) -> pa.Table:
    """Expand a struct of maps into one column per key, reading each key from the map at its given index."""
    maps = table[column].flatten()
    column_index = table.column_names.index(column)
    values = [
        pc.map_lookup(maps[map_index], key, "last")
        for key, map_index in map_index_by_key.items()
    ]
    names = [
        *table.column_names[:column_index],
        *map_index_by_key,
        *table.column_names[column_index + 1 :],
    ]
    return pa.table(
        [*table.columns[:column_index], *values, *table.columns[column_index + 1 :]],
        names,
    )


def _split_by_dataset(batch: pa.RecordBatch) -> Iterator[tuple[str | None, pa.Table]]:
    table = pa.table(batch)
    if DATASET_COLUMN not in table.column_names:
        yield None, table
        return
    runs = pc.run_end_encode(batch[DATASET_COLUMN])
    run_ends = runs.run_ends.to_pylist()
    for dataset, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
        yield dataset, table[start:end].drop_columns(DATASET_COLUMN)


def _write_row_groups(writer: pq.ParquetWriter, tables: Iterable[pa.Table]) -> None:
    """Buffer and write one row group at a time. Rows are copied because a column view retains its whole input batch."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table.take(np.arange(len(table))))
        buffered_bytes += table.nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            writer.write_table(pa.concat_tables(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        writer.write_table(pa.concat_tables(buffer))

"""Atomic, versioned table writes.

Each write goes to a new numbered folder under the table and becomes visible only once its commit marker exists.
Readers use the latest committed version. A rerun therefore replaces the previous output atomically, an interrupted
run leaves the previous output readable, and files are never deleted while being read.

An *append-only* table has its own marker file. Each of its folders is a batch, and readers load all committed batches.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

from barriometer.kernels.files import exists, locate, published
from barriometer.sources.files import qualify_path

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_APPENDED = "_APPENDED"
_UNFINISHED_RUN_FILE = "_unfinished_run.json"
_VERSION_FOLDER_PATTERN = r"v(\d{8})-\w+"


@dataclass(frozen=True)
class Version:
    """A committed table version and the label of the run or batch that wrote it."""

    folder: str
    label: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


@contextmanager
def new_version(
    spark: SparkSession, table: str, label: str = "", append: bool = False
) -> Iterator[str]:
    """Yield an output folder and, on success, commit it as the table's current version or as an appended batch."""
    table = qualify_path(spark, table)
    if append != exists(f"{table}/{_APPENDED}"):
        if not append or _folders(table):
            raise ValueError(f"{table} cannot be both appended to and replaced.")
        write_text_atomic(f"{table}/{_APPENDED}", "")
    next_version = (
        max(
            (
                int(re.match(_VERSION_FOLDER_PATTERN, name)[1])
                for name in _folders(table)
            ),
            default=0,
        )
        + 1
    )
    folder = f"{table}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    write_text_atomic(f"{folder}/{_COMMIT_MARKER}", label)


def iter_versions(spark: SparkSession, table: str) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    table = qualify_path(spark, table)
    filesystem, root = locate(table)
    for name in sorted(_folders(table), reverse=True):
        if filesystem.get_file_info(f"{root}/{name}/{_COMMIT_MARKER}").is_file:
            yield Version(
                f"{table}/{name}", read_text_file(f"{table}/{name}/{_COMMIT_MARKER}")
            )


def current_version(spark: SparkSession, table: str) -> Version | None:
    """Return the latest committed version, if any."""
    return next(iter_versions(spark, table), None)


def is_written(spark: SparkSession, table: str, label: str) -> bool:
    """Check whether the current version was committed with ``label``, so that a resumed run can skip the table."""
    version = current_version(spark, table)
    return version is not None and version.label == label


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the folder of a table's current version, or the qualified path itself if it is unversioned."""
    if version := current_version(spark, path):
        return version.folder
    path = qualify_path(spark, path)
    if _folders(path):
        raise FileNotFoundError(f"No write of {path} has finished.")
    return path


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return a table's current data folders, newest first. There is exactly one unless the table is append-only."""
    if exists(f"{qualify_path(spark, path)}/{_APPENDED}"):
        return [version.folder for version in iter_versions(spark, path)]
    return [resolve_table_path(spark, path)]


@contextmanager
def resumable_run(
    spark: SparkSession, root: str, job: Sequence[str], run_id: str | None = None
) -> Iterator[str]:
    """Yield the run ID for writes under ``root``: ``run_id``, that of an interrupted run of ``job``, or a new one."""
    state_path = f"{qualify_path(spark, root)}/{_UNFINISHED_RUN_FILE}"
    unfinished_run = (
        json.loads(read_text_file(state_path)) if exists(state_path) else {}
    )
    job = list(map(str, job))
    run_id = run_id or (
        unfinished_run["run_id"]
        if unfinished_run.get("job") == job
        else uuid.uuid4().hex
    )
    log.info(
        "%s run %s in %s",
        "Resuming" if run_id == unfinished_run.get("run_id") else "Starting",
        run_id,
        root,
    )
    write_text_atomic(state_path, json.dumps({"run_id": run_id, "job": job}))
    yield run_id
    write_text_atomic(state_path, "{}")


def write_text_atomic(path: str, text: str) -> None:
    """Write a small text file atomically."""
    with published(*locate(path)) as stream:
        stream.write(text.encode())


def read_text_file(path: str) -> str:
    """Read a small text file."""
    filesystem, file_path = locate(path)
    with filesystem.open_input_stream(file_path) as stream:
        return stream.read().decode()


def _folders(table: str) -> list[str]:
    filesystem, root = locate(table)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        return []
    names = (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(root))
    )
    return [name for name in names if re.fullmatch(_VERSION_FOLDER_PATTERN, name)]

"""Test that a kernel's memory usage, excluding its input, does not grow with batch size."""

import json
import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barriometer.kernels import mvt
from barriometer.kernels.batches import slices
from barriometer.operators.dissolve import outline_edges
from barriometer.operators.geometry import make_arrow_udf
from barriometer.operators.shapes import Shapes
from barriometer.runtime import small_batches
from barriometer.sources.files import for_each_partition
from tests.builders import box, point, polygon
from tests.compare import get_query_plan


def create_wide_rows_df(spark):
    return spark.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('x', 3000) || id AS value"
    )


@contextmanager
def allocating_under(most_bytes):
    # Trigger Arrow's lazy pandas import before tracing so it is not counted against the kernel.
    pa.array([0])
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < most_bytes
    finally:
        tracemalloc.stop()


def test_slices_preserve_rows_and_limit_bytes_with_consecutive_large_rows():
    values = pa.array([[1.0] * size for size in [5000, *[400] * 20, *[1] * 2000]])
    chunks = list(slices(values, 10_000))
    assert pa.concat_arrays(chunks) == values
    assert [len(chunk) for chunk in chunks if chunk.nbytes > 10_000] == [1]


def test_arrow_udf_splits_consecutive_large_rows_across_kernel_calls(spark):
    def get_slice_nbytes(values):
        return pa.array([values.nbytes] * len(values), pa.int64())

    df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "repeat('x', if(id < 40, 100000, 1)) AS value"
    )
    sizes = [
        size
        for (size,) in df.select(
            make_arrow_udf(get_slice_nbytes, "bigint")("value")
        ).collect()
    ]
    assert len(sizes) == 5000 and max(sizes) < 300_000


def test_dense_tile_encoding_uses_bounded_memory():
    features = pa.array(
        [
            [{**{f"rate_{n}": 0.5 for n in range(10)}, "drawing": b"\x09\x00\x00"}]
            * 20_000
        ]
    )
    with allocating_under(8 << 20):
        (part,) = mvt.encode_parts(
            features, pa.array([None], pa.int64()), "zones"
        ).to_pylist()
    assert part.count(b"\x22\x03\x09\x00\x00") == 20_000


def test_outline_edges_uses_one_python_worker_per_task(spark):
    rows = [(1, polygon(box(0, 0, 2, 2))), (1, polygon(box(1, 1, 3, 3)))]
    edges_df = outline_edges(
        Shapes.of(spark.createDataFrame(rows, "zone int, geometry binary"), ["zone"])
    )
    assert get_query_plan(edges_df).count("ArrowEvalPython") == 1
    assert edges_df.count() == 8


def test_partition_writer_receives_all_rows_in_small_batches(spark, tmp_path):
    def write_batch_sizes(batches, path):
        path.write_text(json.dumps([(len(batch), batch.nbytes) for batch in batches]))

    for_each_partition(
        create_wide_rows_df(spark), write_batch_sizes, path=tmp_path / "sizes"
    )
    row_counts, byte_sizes = zip(*json.loads((tmp_path / "sizes").read_text()))
    assert sum(row_counts) == 2000 and max(byte_sizes) < 1 << 20


def test_small_batches_restores_config_and_respects_explicit_batch_size(spark):
    def count_rows(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    def collect_batch_row_counts():
        return [
            size
            for (size,) in create_wide_rows_df(spark)
            .mapInArrow(count_rows, "size bigint")
            .collect()
        ]

    with small_batches(spark):
        assert len(collect_batch_row_counts()) > 1
    assert collect_batch_row_counts() == [2000]
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    try:
        with small_batches(spark):
            assert collect_batch_row_counts() == [2000]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture
def refuse_large_batches(monkeypatch):
    """Return a function that patches a module's `slices` to fail any task given a batch of 1 MiB or more."""

    def slice_with_size_check(batch, *args):
        assert batch.nbytes < 1 << 20
        return slices(batch, *args)

    return lambda module: monkeypatch.setattr(
        f"barriometer.{module}.slices", slice_with_size_check
    )

"""Test intermediate storage locations and concurrent step execution."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from barriometer.runtime import run_concurrently, run_folder, shared_folder


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = run_folder(spark, "job")
    second_path = run_folder(spark, "job")
    assert (
        spark.conf.get("spark.checkpoint.dir") in first_path
        and first_path != second_path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get_property(value):
        spark.sparkContext.setLocalProperty("step", value)
        barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, lambda: set_and_get_property("a"), lambda: set_and_get_property("b")
    ) == ["a", "b"]

import os
from pathlib import Path

import pytest

from barriometer.runtime import BROADCAST_BYTES, ROWS_PER_TASK, SITES_PER_CELL
from barriometer.session import build_session
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.brute_force.base import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(
        write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def smallest(data_dir):
    return Tables(data_dir / "sf0.001")


@pytest.fixture
def set_limits(spark):
    """Override size limits for one test, so that small inputs exercise the code paths meant for large ones."""
    limits = {
        "broadcast_bytes": BROADCAST_BYTES,
        "rows_per_task": ROWS_PER_TASK,
        "sites_per_cell": SITES_PER_CELL,
    }

    def apply_overrides(**overrides):
        for name, value in overrides.items():
            spark.conf.set(limits[name].key, value)

    yield apply_overrides
    for limit in limits.values():
        spark.conf.unset(limit.key)

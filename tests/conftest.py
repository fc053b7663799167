"""Shared fixtures: a local Spark session, sample data folders and fresh warehouses."""

import os
import uuid
from pathlib import Path

import pytest

from arpent import settings
from arpent.session import build_session
from arpent.storage.warehouse import ScratchWarehouse, Warehouse
from tests.odd_data import write_edge_case_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "arpent-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A small edge-case dataset with nulls, duplicates, ties and corrupt data."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request) -> str:
    """Run a test once on the sample data and once on the edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return ScratchWarehouse(spark)


@pytest.fixture
def lasting(spark, tmp_path) -> Warehouse:
    """A persistent warehouse under a user-specified root."""
    return Warehouse(spark, str(tmp_path), f"lasting_{uuid.uuid4().hex}")


@pytest.fixture(params=["warehouse", "lasting"])
def either_warehouse(request) -> Warehouse:
    """Run a test once on a scratch warehouse and once on a persistent one."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark):
    """Lower all size thresholds, so that small data uses the plans for large or skewed data."""
    thresholds = {
        settings.HOT_GROUP_ROWS: "3",
        settings.INLINE_KEYS: "0",
        settings.BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, thresholds):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request):
    """Run a test once with the default thresholds and once with those of ``at_scale``."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")

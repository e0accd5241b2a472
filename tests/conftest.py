"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tidemill import scratch
from tidemill.session import build_session
from tidemill.sources.locations import Location
from tidemill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession with an unusual time zone, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of sample tables used to test the built-in queries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    """Scratch directory for intermediate results, isolated from other tests and applications."""
    scratch_dir = Location(spark, str(tmp_path / "shared"))
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
    return scratch_dir

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import configure
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    # collect() returns timestamps in the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(sample_root, tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two sample sizes, edge-case data and empty tables."""
    return {
        "sample": str(sample_root / "sf0.01"),
        "large": str(sample_root / "sf0.1"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }

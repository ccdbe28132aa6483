import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from wardlight.operators.broadcasts import MAX_BROADCAST_BYTES_SETTING
from wardlight.operators.ordered import MIN_CHUNK_ROWS_SETTING
from wardlight.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session that forces the large-scale code paths on small inputs.

    Each key is split into chunks of a few rows, and size-based broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "3")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(str(tmp_path_factory.mktemp("awkward")))

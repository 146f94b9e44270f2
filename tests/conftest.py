"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallymill.session import build_session, settings
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, [])
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would on large data."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request, spark):
    """Yield each data directory. Edge-case data also uses shuffle joins and a DST time zone."""
    path = request.getfixturevalue(f"{request.param}_dir")
    edge_case_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, edge_case_conf if request.param == "odd" else {}):
        yield path

"""Shared fixtures for the Spark session and the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartloom.runtime.session import get_session
from tests.support import DuckDbClient


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder within TEST_DATA_DIR to run the queries on",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="treat every table as too large to broadcast",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, where the JVM's optimising compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn768m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    if request.config.getoption("--no-broadcast", default=False):
        spark_conf["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and AQE partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", default="sf0.01")
    )


@pytest.fixture(scope="session")
def sample_sql(sample) -> DuckDbClient:
    return DuckDbClient(sample)

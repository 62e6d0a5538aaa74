"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from labeltrail.operators.skew import HOT_ROWS_SETTING
from labeltrail.session import build_session
from labeltrail.sources.sizes import SMALL_INPUT_SETTING
from labeltrail.storage.tables import BUCKET_COUNT_SETTING, BUCKET_WIDTH_SETTING
from tests.builders import write_sources
from tests.messy import generate_extreme_tables, generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Force large-data code paths: disable small-input handling and broadcasts, and treat repeated keys as skewed."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set(HOT_ROWS_SETTING, "1")
    session.conf.set(BUCKET_WIDTH_SETTING, "1")
    session.conf.set(BUCKET_COUNT_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session", params=["spark", "splitting_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to the supplied dataset at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small source tables with many nulls, ties, duplicates and boundary values."""
    return write_sources(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def extreme(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to messy source tables that also contain each data type's minimum and maximum values."""
    return write_sources(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))

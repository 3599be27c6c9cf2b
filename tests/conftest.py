from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import dataset, write_dataset
from tickmood.session import build_session
from tickmood.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time; results must not depend on the time zone."""
    configs = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        # The suite runs thousands of tiny jobs, for which the JVM's optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tickmood-tests", "local[*]", configs)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else dataset(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))

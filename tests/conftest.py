"""Shared fixtures: a local SparkSession, test data directories, and a toggle that treats small groups as skewed."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.models.forest import Forest
from riskloom.queries.tables import load_stored_model
from riskloom.session import build_session
from tests.made_up import tiny_slices


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "riskloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving time to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def model(spark: SparkSession, small_data: str) -> Forest:
    return load_stored_model(spark, small_data)


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    with tiny_slices(spark):
        yield


@pytest.fixture(params=["whole", "sliced"])
def whole_or_sliced(request: pytest.FixtureRequest) -> None:
    if request.param == "sliced":
        request.getfixturevalue("sliced")

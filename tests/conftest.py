import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.helpers import configured
from zonecast.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving time to expose any conversion of wall-clock timestamps.
    session = local_session(
        cores=8, config={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs use large-scale code paths."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_empty_tables(tmp_path_factory.mktemp("empty"))

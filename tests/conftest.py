"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, write_tables
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    conf = {"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "3"}
    session = build_session(4, conf | {"spark.master": "local[4,2]"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-data code paths on small tables by disabling broadcasts and using tiny tasks."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test on both the small-data and large-data code paths."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with dirty data, hot keys and many ties."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))

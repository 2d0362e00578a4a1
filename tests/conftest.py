"""Shared fixtures for the Spark session and project directories."""

import os

import pytest

from limnery.runtime.session import build_session, session_settings
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests run the same plans on several projects, so a larger codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.default.parallelism": "4",
    }
    session = build_session(
        "local[*,2]", settings
    )  # Retry failed tasks once, to mimic a cluster.
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_dir():
    """A project with a few thousand captions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small project that is mostly edge cases."""
    return tables.write_project(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A project whose tables have no rows."""
    return tables.write_project(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in tables.ARROW_SCHEMAS}
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the standard and edge-case projects."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """An output folder that does not exist yet. The space checks that paths need no escaping."""
    return str(tmp_path / "job output")

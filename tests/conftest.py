"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from tests.banks import make_edge_case_tables, write_bank
from tierwise.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Use a zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _force_multi_task_shuffle(spark):
    """Simulate a cluster by forcing multiple partitions and shuffle joins, even on tiny inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


many_tasks = pytest.fixture(_force_multi_task_shuffle, name="many_tasks")
many_tasks_for_class = pytest.fixture(
    _force_multi_task_shuffle, name="many_tasks_for_class", scope="class"
)


@pytest.fixture(scope="session")
def sample_bank():
    """Return the path to the sample dataset of 3,000 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory):
    """Write tables for about 200 customers with many nulls, duplicates, ties and malformed values."""
    return write_bank(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())

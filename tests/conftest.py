"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from statmirror.session import build_session
from tests.support import awkward
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Timestamps are timezone-naive, so a time zone with DST must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_generated_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def generated_dir():
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir():
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    original = {}

    def override(name, value):
        original.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override
    for name, value in original.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

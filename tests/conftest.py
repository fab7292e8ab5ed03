"""Shared fixtures for the Spark session and input table directories."""

import os
import uuid
from contextlib import ExitStack

import pytest

from spinlake.session import local_session, session_setting
from spinlake.storage.lake import Lake
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = local_session(cores=4, memory="4g", **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins so joins are planned as they would be on large data."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for `tmp_path` that only Hadoop can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))

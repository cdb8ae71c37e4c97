"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest

from riskloom.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cpus=8, shuffle_partitions=8, app="riskloom-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riskloom-test-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")

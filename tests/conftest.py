import os
import tempfile

import pytest

from ledgerlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("ledgerlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-run-")

import os
import tempfile

import pytest

from curbside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="curbside-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="curbside-test-")

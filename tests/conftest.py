import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from lodestar.session import build_session

    session = build_session(
        "local[4]",
        "lodestar-tests",
        {"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder; a cluster names a shared one instead.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lodestar-scratch-")

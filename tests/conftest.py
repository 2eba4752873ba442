import os
import tempfile

import pytest

from tillwise.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run locally, so a fresh local folder stands in for the shared checkpoint folder.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

import os
import sys

import pytest

from revledger.session import build_session

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="revledger-tests",
        spark_sql_shuffle_partitions="8",
        spark_driver_memory="6g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]

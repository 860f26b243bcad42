import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from gridiron.session import build_session


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="gridiron-tests-")
    session = build_session("local[4]", app_name="gridiron-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridiron-run-")

import os
import tempfile

import pytest

from apptally.session import build_session

TABLES = ("install_messages", "install_events", "window_counts", "stats_writes",
          "stats_envelopes", "countries")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="apptally-tests-")
    s = build_session("local[4]", "apptally-tests", shuffle_partitions=8, conf={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.streaming.checkpointLocation": os.path.join(scratch, "streams"),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    p = os.path.join(data_root, "odd")
    if not os.path.isdir(p):
        pytest.skip("no odd tables")
    return p

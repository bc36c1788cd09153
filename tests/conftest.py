import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """Folder of one test export set under TEST_DATA_DIR (sf0.001, sf0.01, odd ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from salescope.session import build_session
    work = tempfile.mkdtemp(prefix="salescope-test-")
    session = build_session(
        "salescope-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

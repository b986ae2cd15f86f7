import os
import shutil
import tempfile

import pytest

from tarn.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tarn-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the environment sets it; otherwise
    # checkpoint_root gives this local session a fresh temporary folder.
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    path = tempfile.mkdtemp(prefix="tarn-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def odd():
    return os.path.join(data_root(), "odd")

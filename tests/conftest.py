import os
import tempfile

import pytest

from mixgrid.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mixgrid-test-")
    session = build_session(
        master="local[*]",
        app_name="mixgrid-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
            "spark.mixgrid.store": os.path.join(scratch, "store"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")

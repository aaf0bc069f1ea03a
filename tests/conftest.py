import os
import tempfile

import pytest

from shoplens.session import build_session

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        master="local[4]",
        app_name="shoplens-tests",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "shared"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def empty(spark):
    """Every shop table with its schema and no rows."""
    from shoplens.sources.tables import SCHEMAS

    folder = tempfile.mkdtemp(prefix="shoplens-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="shoplens-case-")

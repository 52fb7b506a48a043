import os
from dataclasses import replace

import pytest

from shoptide.operators import joins, skew
from shoptide.session import build_session
from shoptide.streaming.warehouse import Warehouse
from tests.support.topics import Inbox


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoptide-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Neither UTC nor the shop's time zone, and has a DST transition within the test data.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "input")


@pytest.fixture
def warehouse(spark, inbox, tmp_path) -> Warehouse:
    """Return a warehouse that replays the messages sent to ``inbox``."""
    return Warehouse(
        spark, inbox.path, str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def live(warehouse) -> Warehouse:
    """Return the same warehouse in live mode, with lateness limits enforced."""
    return replace(warehouse, live=True)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew and broadcast thresholds so small inputs exercise large-scale code paths."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)

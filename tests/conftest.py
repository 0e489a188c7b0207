"""Shared fixtures: one local Spark session, and table folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=8, app_name="tillroll-tests",
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/catalog", "spark.driver.memory": "6g"},
    )
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request) -> str:
    """A folder of the shop's tables: the smallest scale, and the copy with nulls and repeats."""
    path = f"{data_root()}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def small_folder() -> str:
    path = f"{data_root()}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path

"""Shared fixtures: one local Spark session and the folder of test tables.

Tables are read from the folder named by the ``TEST_DATA_DIR`` environment
variable, which holds the scale folders ``sf0.001``, ``sf0.01``, ``sf0.1``
and the small ``odd`` copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidyfeeds.session import build_session

    scratch = tempfile.mkdtemp(prefix="tidyfeeds-test-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request, data_dir) -> str:
    """A folder of landing tables: the smallest scale and the odd copy."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path

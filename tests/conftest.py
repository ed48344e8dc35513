"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository root.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [REPO, *[p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]])
    if REPO not in sys.path:
        sys.path.insert(0, REPO)
    from paceworks.session import build_session
    session = build_session("local[4]", app_name="paceworks-tests", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

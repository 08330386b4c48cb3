"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

from eventflat.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="eventflat-tests",
        master="local[4]",
        spark__sql__shuffle__partitions="8",
        spark__sql__session__timeZone="UTC",
        spark__checkpoint__dir=tempfile.mkdtemp(prefix="eventflat-tests-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def work_dir(tmp_path):
    return str(tmp_path)

"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from kindred.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="kindred-test-")
        session.sparkContext.setCheckpointDir(path)
        session.conf.set("spark.checkpoint.dir", path)
    yield session
    session.stop()

"""Shared fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with nulls, copies and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loglens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "loglens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Jobs use the shared folder the session names (spark.checkpoint.dir); a
    # local session without one gets a private scratch folder from shared_dir.
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="loglens-case-")


@pytest.fixture()
def cluster_folder(spark, monkeypatch, scratch_dir) -> str:
    """The shared folder as a URI, in a session that jobs take for one on a cluster."""
    # The address is made up for the test; nothing connects to it.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    folder = f"file://{scratch_dir}/shared"
    monkeypatch.setattr("loglens.session.shared_dir", lambda _: folder)
    return folder

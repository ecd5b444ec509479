"""Shared Spark session and corpus folders for the tests.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` corpora (and ``odd``, a small copy
with nulls, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark import the package from the same checkout.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from matchsheet.session import build_session

    session = build_session("local[4]", app_name="matchsheet-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_corpus() -> str:
    return data_dir("odd")

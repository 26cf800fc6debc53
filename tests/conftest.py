"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pricelake.session import build_session

    scratch = tempfile.mkdtemp(prefix="pricelake-test-")
    session = build_session("local[8]", 8, "pricelake-tests",
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import sf_dir

    return sf_dir("sf0.01")

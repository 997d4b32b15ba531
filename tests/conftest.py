from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from claimlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="claimlens-test-")
    session = build_session(
        master="local[4]",
        app_name="claimlens-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds the sf0.001, sf0.01, sf0.1 and odd tables")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    s = build_session("ledgerlens-tests", "local[4]", 8, checkpoint_dir=tempfile.mkdtemp(prefix="ledgerlens-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    from tests.oracle import duck

    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.oracle import duck

    return duck(odd_dir)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-case-")

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

build_session = __import__("cadence.session", fromlist=["build_session"]).build_session
oracle = __import__("oracle")


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", "cadence-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    return oracle.duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return oracle.duck(odd)

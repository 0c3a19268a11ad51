import os

import pytest

from courtbook.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "courtbook-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"

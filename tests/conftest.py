import os

import pytest

from concord.session import build_session


def data_root(scale: str) -> str:
    """Folder of one test-data scale, from TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="concord-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")

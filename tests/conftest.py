import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from aerolake.session import build_session  # noqa: E402

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="aerolake-tests", shuffle_partitions=4, driver_memory="6g")
    yield s


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="aerolake-scratch-")

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))



def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and odd/)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from feedrelay.session import build_session
    session = build_session("local[8]", app_name="feedrelay-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)

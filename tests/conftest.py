import os
import tempfile

import pytest

from nunatak.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, partitions=4, app="nunatak-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nunatak-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="nunatak-test-")

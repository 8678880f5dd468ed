import os
import tempfile

import pytest

from demandcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="demandcast-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    alt = os.path.join(data_root, "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd-rows copy of the tables")

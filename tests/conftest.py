import os
import tempfile

import pytest

from tripseq.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="tripseq-tests", cores=8, partitions=8,
                      work_dir=tempfile.mkdtemp(prefix="tripseq-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")

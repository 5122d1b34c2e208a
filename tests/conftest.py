import tempfile

import pytest

from sparkrec.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A local session has no shared folder, so the tests name their own.
    session = local_session(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ckpt", cores=4, shuffle_partitions=4)
    yield session
    session.stop()

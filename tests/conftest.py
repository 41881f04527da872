import os

import pytest

from airshed.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("airshed-tests", cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 of the landed tables."""
    return os.environ["TEST_DATA_DIR"]

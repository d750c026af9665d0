import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from txnrisk.session import local_session

    return local_session(cores=4, shuffle_partitions=4, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_dir):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables beside the scale factors")
    return path

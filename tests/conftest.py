import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from gymstar.session import build_session, shared_folder
    s = build_session("local[4]", "gymstar-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    shared_folder(s)
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def wh(spark, sf_dir):
    from gymstar import Warehouse
    return Warehouse(spark, sf_dir)


@pytest.fixture(scope="session")
def con(sf_dir):
    from oracle import duck
    return duck(sf_dir)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gymstar-test-")

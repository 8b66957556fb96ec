import os
import tempfile

import pytest

from chairside.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="chairside-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chairside-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables(spark):
    from chairside.sources.tables import Tables

    return Tables(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(spark):
    from chairside.sources.tables import Tables

    return Tables(spark, os.path.join(data_root(), "odd"), strict=False)

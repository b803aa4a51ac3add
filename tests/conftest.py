import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from clickpulse.session import build_session, checkpoint_root
from clickpulse.sources.tables import ddl


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", shuffle_partitions=8, app="clickpulse-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = str(tmp_path_factory.mktemp("checkpoints"))
        s.sparkContext.setCheckpointDir(d)
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def shop(spark, tmp_path):
    """A function that writes tables given as rows and returns their folder."""
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, ddl(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def result(df):
    """A result's rows in a fixed order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order(offset, text, partition=0):
    """A record of the order topic whose value is ``text``."""
    return ("order_detail", partition, offset, None, None if text is None else bytearray(text.encode()), None)

import os
import tempfile

import pytest

from latelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="latelens-tests-")
    s = build_session("local[4]", "latelens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "latelens.output.dir": f"{scratch}/outputs",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")

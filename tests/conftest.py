import os
import tempfile

import pytest

from retentio.session import OUTPUT_DIR_CONF, local_session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(
        "*", shuffle_partitions=8, app_name="retentio-tests",
        extra={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            OUTPUT_DIR_CONF: f"{scratch}/out",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)

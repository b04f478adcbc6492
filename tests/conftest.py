import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    # A zone far from UTC, so any dependence on the session time zone shows up.
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Seoul",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidewater-case-")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]

import os
import tempfile

import pytest

from posttrends.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "posttrends-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def feed_frame(spark, values, received=None, archive="c000/posts_test"):
    """A feed_lines frame from raw values; line ids follow list order."""
    import datetime as dt

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i, value in enumerate(values):
        at = received[i] if received else base + dt.timedelta(seconds=i)
        rows.append((i, archive, at, value))
    return spark.createDataFrame(rows, "line_id bigint, archive_file string, received_at timestamp, value string")

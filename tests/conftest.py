import json
import os
import tempfile

import pytest

from ticklake import schemas as S
from ticklake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def page(poll_id, endpoint, page_no, body, fetched_at="2024-05-01 00:00:00"):
    import datetime as dt

    text = body if isinstance(body, str) else json.dumps(body)
    return (poll_id, endpoint, page_no, dt.datetime.fromisoformat(fetched_at), text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, S.LANDED_PAGES)

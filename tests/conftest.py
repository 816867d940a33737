import datetime as dt
import json
import os

import pytest

from vaultline.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="vaultline-tests", shuffle_partitions=8, driver_memory="6g")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


FEED_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
BASE_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def record(topic, offset, op="c", before=None, after=None, ts_ms=None, key=None, wrap=False, partition=0,
           raw_value=None):
    """A change record as the broker delivers it (made up for the tests)."""
    ts_ms = ts_ms if ts_ms is not None else 1704067200000 + offset * 1000
    env = {"before": before, "after": after, "source": {"ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms + 5}
    if wrap:
        env = {"schema": {"type": "struct"}, "payload": env}
    value = raw_value if raw_value is not None else json.dumps(env).encode()
    key = key if key is not None else json.dumps({"id": offset}).encode()
    return (topic, partition, offset, BASE_TS + dt.timedelta(seconds=offset), key, value)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)

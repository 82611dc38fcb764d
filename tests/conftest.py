import math
import os
import tempfile
import time

import duckdb
import pytest

from hothouse.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

INPUTS = ("landed_readings", "feed_messages", "sensor_report", "crm_customers")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "hothouse-tests", 8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


def duck_over(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=repr)


def assert_same(df, con, sql):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want

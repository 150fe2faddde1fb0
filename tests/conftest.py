"""Shared fixtures: one local Spark session, the data folders and a DuckDB
helper that evaluates reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from noctua.session import local_session

TABLES = ["ticket_landing", "send_audit", "outage_reports", "geography"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="noctua-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        "noctua-tests", cores=4, shuffle_partitions=8,
        warehouse=os.path.join(scratch, "warehouse"),
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_rows(sql, root)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        assert normalise(got) == normalise(want)

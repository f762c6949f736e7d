from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from tickmart.session import build_session

TABLES = ["price_history", "vendor_bars", "listings", "landing_files", "landing_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tickmart-tests",
        shuffle_partitions=4,
        conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickmart-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(microsecond=0)
    if isinstance(value, list):
        return tuple(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, tolerance: dict[int, float] | None = None):
    """Rows equal as multisets; ``tolerance`` maps a column index to an absolute slack."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    tolerance = tolerance or {}
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in tolerance and x is not None and y is not None:
                assert abs(float(x) - float(y)) <= tolerance[i] + 1e-12, (ra, re_)
            else:
                assert x == y, (i, ra, re_)

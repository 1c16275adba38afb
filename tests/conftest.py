"""Shared fixtures: one local Spark session and the sample snapshot folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from ledgerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="ledgerlake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over views named after the parquet tables of ``root``."""
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            path = os.path.join(root, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("n", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, int):
        return ("n", decimal.Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", decimal.Decimal(repr(round(value, 9))).normalize())
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]):
    """Same column names and the same multiset of rows."""
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"columns {gcols} != {wcols}"
    g = Counter(tuple(canon(v) for v in r) for r in grows)
    w = Counter(tuple(canon(v) for v in r) for r in wrows)
    missing = str(list((w - g).elements())[:3])[:1500]
    extra = str(list((g - w).elements())[:3])[:1500]
    assert g == w, f"{len(grows)} vs {len(wrows)} rows; missing {missing}; extra {extra}"

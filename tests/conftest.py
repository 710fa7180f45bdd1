"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from blotter.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="blotter-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="blotter-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset with floats rounded, for order-free comparison."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(data_dir: str, sql: str, tables=("crime_reports", "report_feed", "offence_rules", "report_lines")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()

"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from lotwise.session import build_session

TABLES = ("vehicle_listings", "listing_revisions", "market_regions", "campaign_contacts")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lotwise-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def cell(value) -> str:
    """A comparable text form of one result cell (floats to 6 places, UTC times)."""
    if value is None or value is pd.NaT or value is pd.NA:
        return "None"
    if isinstance(value, float) and math.isnan(value):
        return "None"
    if isinstance(value, datetime.date):
        ts = pd.Timestamp(value)
        if ts.tz is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (bool, np.bool_)):
        return str(bool(value))
    if isinstance(value, (int, float, np.integer, np.floating)):
        return repr(round(float(value), 6))
    if isinstance(value, (list, tuple, np.ndarray)):
        return str([cell(v) for v in value])
    return str(value)


def canonical(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows as text, sorted, so that row order does not matter."""
    text = pd.DataFrame({c: [cell(v) for v in frame[c].astype(object)] for c in frame.columns})
    return text.sort_values(list(text.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = pd.concat([a, b]).drop_duplicates(keep=False)
    assert diff.empty, f"rows differ:\n{diff.head(10).to_string()}"

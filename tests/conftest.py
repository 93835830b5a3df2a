"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from tally.session import build_session, shared_root

TABLES = ("purchase_rows", "request_lines", "log_files", "measurements", "documents", "chat_snapshots")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tally-tests", spark__sql__shuffle__partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    shared_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con

"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the raw tables registered under their names."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from salesmart.session import build_session

RAW_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
              "erp_loc_a101", "erp_px_cat_g1v2", "extract_files")


def data_dir(name: str) -> str:
    """A folder of the test data, taken from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, "salesmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows_of(df, skip=("dwh_create_date", "seconds")):
    cols = [c for c in df.columns if c not in skip]
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def sql_rows(con, sql, cols):
    out = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted((tuple(norm(v) for v in r) for r in out), key=_key)


def assert_matches_sql(df, folder, sql, ordered_by=None):
    """The DataFrame equals the SQL's result as a bag of rows (timestamps of
    the load and durations excluded)."""
    cols, got = rows_of(df)
    exp = sql_rows(duck(folder), sql, cols)
    assert len(got) == len(exp)
    assert got == exp
    if ordered_by:
        seq = [tuple(r[c] for c in ordered_by) for r in df.select(*ordered_by).collect()]
        con_seq = [tuple(r) for r in duck(folder).execute(
            f"SELECT {', '.join(ordered_by)} FROM ({sql})").fetchall()]
        assert seq == con_seq


@pytest.fixture
def load_ts():
    return dt.datetime(2025, 3, 15, 6, 0, 0)

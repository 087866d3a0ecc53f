"""Shared fixtures: one local Spark session, the test tables, and DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from fleetsync.session import local_session

TABLES = (
    "fleet_vehicle", "fleet_brand", "fleet_model", "fleet_modality", "fleet_body_type", "fleet_group",
    "status_history", "fleet_status", "stats_attempts", "telemetry_history",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every fleet table of a folder registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return ("",)
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, (bool, np.bool_)):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(float(v), 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("v", pd.Timestamp(v).to_pydatetime())
    return ("v", v)


class Expected:
    """Rows and column names of an expected result."""

    def __init__(self, columns, rows):
        self.columns, self.rows = list(columns), [tuple(r) for r in rows]


def duck_rows(tables: str, sql: str) -> Expected:
    """Run reference SQL on DuckDB; NULL and NaN stay distinct."""
    cur = duck(tables).execute(sql)
    return Expected([d[0] for d in cur.description], cur.fetchall())


def frame_rows(df: pd.DataFrame) -> Expected:
    """Rows of a pandas frame; NaN in float columns is NaN, missing objects are NULL."""
    rows = [tuple(None if (v is None or v is pd.NaT or v is pd.NA) else v for v in rec)
            for rec in df.itertuples(index=False)]
    return Expected(df.columns, rows)


def assert_same(spark_df, expected, columns: list[str] | None = None) -> None:
    """The Spark result equals the expected rows as a multiset, columns in order."""
    if isinstance(expected, pd.DataFrame):
        exp = frame_rows(expected)
    elif hasattr(expected, "collect"):
        exp = Expected(expected.columns, expected.collect())
    else:
        exp = expected
    got = spark_df.collect()
    cols = columns or spark_df.columns
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert list(exp.columns) == list(cols), (exp.columns, cols)
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    e = sorted(tuple(_norm(v) for v in r) for r in exp.rows)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)

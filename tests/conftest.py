"""Shared fixtures: a local Spark session, landing folders and a DuckDB reference runner.

The folder holding the sf0.001, sf0.01 and sf0.1 landing folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from repopulse.sources.landed import LANDED_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="repopulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("repopulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(landed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = f"{landed_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def canonical_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_canon(v) for v in r) for r in df.collect()]
    return list(df.columns), sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    frame = pd.DataFrame.from_records(cur.fetchall(), columns=cols, coerce_float=False)
    rows = [tuple(_canon(v) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return cols, sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, con, sql: str) -> None:
    cols_a, rows_a = spark_rows(df)
    cols_b, rows_b = duck_rows(con, sql)
    assert cols_a == cols_b, (cols_a, cols_b)
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    for a, b in zip(rows_a, rows_b):
        assert a == b, (a, b)

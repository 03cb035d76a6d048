"""Shared fixtures: a local Spark session, the table folders and a DuckDB connection."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("tweets", "tweet_lines", "tweet_labels", "lexicon", "stop_words", "datasets")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("postlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, name + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None = 6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return v if digits is None else round(v, digits)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict(recursive=False).items()))
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _order(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 6) if isinstance(x, float) else x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int | None = 6) -> list[tuple]:
    """The rows in a fixed order, floats rounded to ``digits`` places unless that is None."""
    return sorted((tuple(_norm(x, digits) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)), key=_order)


def _same(a, b) -> bool:
    """Equality with a relative tolerance for floats, so that small shares are compared as well."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-13)
    return a == b


def assert_same_rows(spark_df, duck_sql: str, tables_dir: str) -> None:
    """The Spark result equals the DuckDB check query, as a multiset of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns, None)
    con = duck_for(tables_dir)
    want_pdf = con.execute(duck_sql).df()
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    want = rows_of(want_pdf, columns, None)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
